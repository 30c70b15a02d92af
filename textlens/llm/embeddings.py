"""Near-duplicate embeddings: k-means cells, blocked cosine products, one kept per group."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.components import components
from textlens.session import write_table
from textlens.sources.tables import read_table

MIN_COSINE = 0.9
#: The cells' centres are fitted on at most so many distinct vectors.
FIT_VECTORS = 16_384
MAX_CELLS = 4096
#: Cells in which a vector is compared, its own included. Of pairs of random vectors
#: with a cosine of exactly 0.9, the hardest to meet, 12 of 112 cells find 99.9 %.
VISITED_CELLS = 12
#: Vectors on either side of one blocked product.
BLOCK_VECTORS = 2048


def unit_rows(vectors: list[bytes]) -> np.ndarray:
    """Packed vectors as rows of length one."""
    rows = np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_centres(rows: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: centres of length one that no further pass moves much.

    Starts from the first distinct rows. A centre that loses all its rows stays.
    """
    centres, before = rows[:cells].copy(), -np.inf
    while True:
        scores = rows @ centres.T
        nearest = scores.argmax(axis=1)
        fit = scores[np.arange(len(rows)), nearest].mean()
        if fit - before < 1e-3:
            return centres
        before = fit
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)


def border_distances(rows: np.ndarray, home: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each row's distance to the border between its own cell and every other."""
    scores = rows @ centres.T
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
    return (scores[np.arange(len(rows)), home][:, None] - scores) / apart[home]


def _packed(vectors: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = []
            for vector in batch["embedding"]:
                values = np.array([] if vector is None else vector, dtype="<f8")
                good = len(values) and np.isfinite(values).all() and values.any()
                packed.append(values.tobytes() if good else None)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].array, "vector": packed,
                "key": [p and blake2b(p, digest_size=16).digest() for p in packed]})

    return vectors.select("vec_id", "embedding").mapInPandas(
        pack, "vec_id bigint, vector binary, key binary")


def _dealt_to_cells(classes: DataFrame, centres: np.ndarray, reach: float | None) -> DataFrame:
    """Each vector in its own cell, and as a visitor in other cells where it may meet links.

    Without a ``reach`` it visits the ``VISITED_CELLS`` whose centres are nearest. With
    one it visits all cells whose border is within reach: of two vectors with a
    cosine of at least ``MIN_COSINE`` in different cells, one lies within half their
    distance of the border between the cells, so no link can be missed.
    """
    shared = classes.sparkSession.sparkContext.broadcast(centres)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres = shared.value
        for batch in batches:
            length = batch["vector"].str.len()
            for size, same in batch.groupby(length):
                if size != centres.shape[1] * 8:
                    yield same.assign(cell=-int(size), home=-int(size), visits=b"")
                    continue
                for at in range(0, len(same), 1024):
                    some = same.iloc[at:at + 1024]
                    rows = unit_rows(some["vector"].tolist())
                    scores = rows @ centres.T
                    home = scores.argmax(axis=1)
                    if reach is None:
                        last = min(VISITED_CELLS, len(centres))
                        visited = scores >= np.partition(scores, -last, axis=1)[:, [-last]]
                    else:
                        visited = border_distances(rows, home, centres) <= reach
                    row, cell = np.nonzero(visited)
                    packed = np.array([v.tobytes() for v in np.packbits(visited, axis=1)], dtype=object)
                    yield some.iloc[row].assign(cell=cell, home=home[row], visits=packed[row])

    return classes.select("key", "vector", "n").mapInPandas(
        deal, "key binary, vector binary, n bigint, cell int, home int, visits binary")


def block_links(rows: np.ndarray, home: np.ndarray, visits: list[bytes], cell: int,
                side: np.ndarray | None) -> np.ndarray:
    """Which pairs of rows are links that this cell and block have to count.

    Only vectors at home in the cell are compared with all others in it. Two vectors
    that visit each other's cells would meet twice, and count in the first cell.
    """
    hosts, linked = np.flatnonzero(home == cell), np.zeros((len(rows), len(rows)), dtype=bool)
    linked[hosts] = rows[hosts] @ rows.T >= MIN_COSINE
    if side is not None:
        linked &= side[:, None] != side
    before = np.flatnonzero(home < cell)
    if len(before) and len(hosts):
        visited = np.unpackbits(np.frombuffer(b"".join(visits[k] for k in hosts), np.uint8).reshape(len(hosts), -1),
                                axis=1)
        linked[np.ix_(hosts, before)] &= visited[:, home[before]] == 0
    np.fill_diagonal(linked, False)
    return linked | linked.T


def group_heads(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the first row of its connected group."""
    head = np.full(len(linked), -1)
    for first in range(len(linked)):
        if head[first] < 0:
            reached = np.zeros(len(linked), dtype=bool)
            reached[first] = True
            fresh = reached.copy()
            while fresh.any():
                fresh = linked[fresh].any(axis=0) & ~reached
                reached |= fresh
            head[reached] = first
    return head


def embedding_groups(vectors: DataFrame, exact: bool = False) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id, embedding``) with its group of near copies.

    Returns ``vec_id, n_links, component_id, kept``. Vectors are linked when their
    cosine, in double precision, is at least 0.9. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest ``vec_id`` that links lead to,
    and ``kept`` marks the row that bears it.

    Vectors that are null, empty or zero, or that hold a null or non-finite
    component, link with nothing and are kept; so are vectors of different length
    with each other. Null ids take part but never name a group that has an id.

    Vectors are compared in the cells nearest to them, which can miss a few links
    close to 0.9 in large tables of unrelated vectors. With ``exact`` they visit every
    cell that could hold a link; in many dimensions that is a large part of all cells.

    Equal vectors are one class before anything is compared. A crowded cell is
    dealt into blocks, and each pair of blocks is a task of its own that returns
    a count and one link per vector, not its pairs.
    """
    spark = vectors.sparkSession
    packed = write_table(_packed(vectors), "packed_vectors")
    classes = write_table(packed.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.min("vec_id").alias("head_id"),
        F.count("*").alias("n")), "vector_classes")
    sample = [r["vector"] for r in classes.orderBy("key").select("vector").limit(FIT_VECTORS).collect()]
    usual = max((len(v) for v in sample), key=[len(v) for v in sample].count) if sample else 8
    sample = [v for v in sample if len(v) == usual]
    cells = min(MAX_CELLS, int(np.ceil(np.sqrt(max(classes.count(), 1)) / 2)))
    centres = spherical_centres(unit_rows(sample), cells) if sample else np.ones((1, 1))
    reach = float(np.sqrt(2 - 2 * MIN_COSINE) / 2 + 1e-9) if exact else None

    dealt = write_table(_dealt_to_cells(classes, centres, reach), "vector_cells")
    blocks = write_table(dealt.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks")), "vector_blocks")
    dealt = (dealt.join(blocks, "cell")
             .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        cell, split = group["cell"].iloc[0], group["low"].iloc[0] != group["high"].iloc[0]
        linked = block_links(unit_rows(group["vector"].tolist()), group["home"].to_numpy(),
                             group["visits"].tolist(), cell, group["block"].to_numpy() if split else None)
        some = linked.any(axis=1)
        key = group["key"].to_numpy()
        return pd.DataFrame({"key": key, "head": key[group_heads(linked)],
                             "links": linked @ group["n"].to_numpy()})[some]

    found = write_table(dealt.groupBy("cell", "low", "high").applyInPandas(
        compare, "key binary, head binary, links bigint"), "vector_links")
    heads = classes.select("key", "head_id", (F.col("n") - 1).alias("copies"))
    linked = components(found, "key", "head").join(
        heads.select(F.col("key").alias("node"), "head_id"), "node")
    smallest = linked.groupBy("component").agg(F.min("head_id").alias("component_id"))
    grouped = linked.join(smallest, "component").select(F.col("node").alias("key"), "component_id")
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    named = write_table(
        heads.join(grouped, "key", "left").join(counts, "key", "left").select(
            "key", (F.col("copies") + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "head_id").alias("component_id")), "vector_names")
    rows = packed.select("vec_id", "key")
    alone = rows.where("key is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                             F.col("vec_id").alias("component_id"))
    return (rows.join(named, "key").select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))
