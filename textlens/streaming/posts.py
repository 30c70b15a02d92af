"""Streaming jobs over posts that arrive as appended Parquet files.

Lexicons and stop words are static tables joined to each micro-batch.

* :func:`start_post_sentiment` computes each post's feature row. A post's row
  depends only on that post, so every micro-batch is processed with batch
  semantics inside ``foreachBatch`` and written to its own ``batch_id=<n>``
  folder. After a failure Spark re-runs an uncommitted batch with the same id
  and the same input, and the overwrite of that folder replaces any partial
  output: no post is lost or written twice.
* :func:`start_post_classes` predicts each post's label in the same way, with a
  saved classifier.
* :func:`start_label_word_counts` keeps running counts per (label, word) in
  Spark's state store (``update`` mode), checkpointed for restart. Each batch
  appends the keys it changed, with their new totals, to its own
  ``batch_id=<n>`` folder; the current table is the latest total per key
  (:func:`read_label_word_counts`).

Checkpoints and outputs go under the session's shared work folder unless
paths are given.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textlens.operators import text as text_ops
from textlens.operators.sentiment import sentiment_features
from textlens.session import new_table_path

POSTS_SCHEMA = "post_id bigint, statement string, status string"
BATCH_COLUMN = "batch_id"


def read_posts_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts appended as Parquet files under ``path`` (a folder or file glob)."""
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select("post_id", "statement", "status")


def _batch_folder(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def start_post_sentiment(posts: DataFrame, stop_words: DataFrame, profile: DataFrame,
                         output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the feature stream; rows land under ``output``."""
    stop = stop_words.select("word").distinct()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        features = sentiment_features(text_ops.clean_posts(batch), stop, profile)
        features.write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    writer = posts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_post_sentiment(spark: SparkSession, output: str) -> DataFrame:
    """The rows that a stream with a row per post has written so far."""
    return spark.read.parquet(output).drop(BATCH_COLUMN)


def start_post_classes(posts: DataFrame, stop_words: DataFrame, profile: DataFrame, model_path: str,
                       output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that predicts every post's label with a saved sentiment classifier.

    Rows of ``post_id, label, prediction, probability`` land under ``output``. Each
    depends on its own post alone, so a repeated batch writes the same rows again.
    """
    stop, model = stop_words.select("word").distinct(), PipelineModel.load(model_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = model.transform(sentiment_features(text_ops.clean_posts(batch), stop, profile))
        scored.select("post_id", "label", F.col("predicted_label").alias("prediction"),
                      F.array_max(vector_to_array("probability")).alias("probability")
                      ).write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    writer = posts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_label_word_counts(posts: DataFrame, stop_words: DataFrame, output: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the running-count stream; changed totals land under ``output``."""
    clean = text_ops.clean_posts(posts)
    tokens = text_ops.tokenize_posts(clean, stop_words.select("word").distinct())
    counts = tokens.groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_label_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """``label, word, n``: the latest total of every key (null label kept)."""
    log = spark.read.parquet(output)
    latest = log.groupBy("label", "word").agg(
        F.max_by("n", BATCH_COLUMN).cast("bigint").alias("n"))
    return latest


def stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh output and checkpoint folders for one stream."""
    base = new_table_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"
