"""Session helpers: building a session, finding the shared work folder, writing
intermediate tables there.

Every job that persists a result (a cleaned posts table, a features table, a
stream's checkpoint) writes under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage; the library only picks
a folder of its own when the session runs in local mode and the setting is
unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "textlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    ``master`` and ``shuffle_partitions`` are only set when given, so a
    cluster's own settings win when this runs under spark-submit.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session with neither set gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; "
                "written tables and stream checkpoints go there")
        folder = tempfile.mkdtemp(prefix="textlens-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused location for one written table."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Reading back cuts the lineage: later stages scan the columnar file (with
    pruning and pushdown) instead of recomputing the plan, and a lost executor
    costs a re-read, not a recompute.
    """
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)
