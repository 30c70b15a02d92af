"""Importance resampling: draw the documents that look most like a target collection."""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.session import write_table
from textlens.sources.tables import read_table

BUCKETS = 10_000
#: Bytes of a text that are cut into words at once.
PIECE_BYTES = 1 << 20
#: Once so few rows can hold the cutoff, they are sorted instead of halved again.
SORTED_ROWS = 10_000
#: Letters, digits and all that is not ASCII make up words; A-Z are lowered.
_LETTERS = bytes(b if chr(b).isalnum() or b > 0x7F else 0x20 for b in range(256)).lower()
#: Documents are drawn in this order, ascending.
KEY = ("order_score", "order_id", "order_text")


def feature_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and buckets of the runs of one to three words that end in them, by pieces of a text.

    A run's bucket is the CRC-32 of its words, joined by spaces, modulo 10,000.
    """
    data, at, before = (text or "").encode("utf-8", "replace").translate(_LETTERS), 0, []
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        words = before + data[at:end].split()
        following = [b" " + word for word in words]
        single = list(map(crc32, words))
        double = list(map(crc32, following[1:], single))
        triple = list(map(crc32, following[2:], double))
        old = len(before)
        runs = single[old:] + double[max(old - 1, 0):] + triple[max(old - 2, 0):]
        yield len(words) - old, np.array(runs, dtype=np.int64) % BUCKETS
        at, before = end, words[-2:]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``text`` of a table.

    Tasks add up their own texts first, so no more than 10,000 numbers leave a task
    or reach Spark's driver.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, buckets in feature_buckets(text):
                    total += np.bincount(buckets, minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    sums = texts.select("text").mapInPandas(add, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a bucket's log frequency is greater in the target, each count plus one."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([np.floor(1000 * log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Each document as ``row``, with its ``n_words, n_features, weight``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                found = [(n, len(b), int(shared.value[b].sum())) for n, b in feature_buckets(text)]
                rows.append(tuple(map(sum, zip(*found))) or (0, 0, 0))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    weigh.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    found = F.pandas_udf(weigh, "n_words bigint, n_features bigint, weight bigint")("text")
    return docs.select(F.struct(*docs.columns).alias("row"), found.alias("found")).select("row", "found.*")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the document's id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0 ** 32)))


def _key(values: tuple[int, ...]) -> Column:
    return F.struct(*[F.lit(v).cast("bigint").alias(name) for name, v in zip(KEY, values)])


def _sorted(keys: np.ndarray) -> np.ndarray:
    return keys[np.lexsort(keys[:, 2::-1].T)]


def cutoff_key(keys: DataFrame, k: int) -> tuple[int, int, int]:
    """The ``k``-th smallest row of ``keys``, which holds the three integers of ``KEY``.

    Every task returns the median of its remaining keys and their number. The median
    of these medians, weighted by the numbers, has about a quarter of all remaining
    keys or more on either side, so counting the keys below it rules out that many.
    Only medians reach Spark's driver, until the last few keys can be sorted.
    """
    def medians(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = _sorted(np.concatenate([np.zeros((0, 3), np.int64), *(b.to_numpy(np.int64) for b in batches)]))
        if len(found):
            yield pd.DataFrame([[*found[(len(found) - 1) // 2], len(found)]], columns=[*KEY, "n"])

    key, low, high, left = F.struct(*KEY), F.lit(True), F.lit(True), keys.count()
    while left > SORTED_ROWS:
        schema = ", ".join(f"{name} bigint" for name in (*KEY, "n"))
        middle = _sorted(np.array(keys.where(low & high).mapInPandas(medians, schema).collect(), np.int64))
        pivot = tuple(middle[np.searchsorted(middle[:, 3].cumsum(), (left + 1) // 2), :3].tolist())
        below, equal = keys.where(low & high).agg(
            F.count_if(key < _key(pivot)), F.count_if(key == _key(pivot))).first()
        if below < k <= below + equal:
            return pivot
        if k <= below:
            high, left = key < _key(pivot), below
        else:
            low, left, k = key > _key(pivot), left - below - equal, k - below - equal
    return tuple(_sorted(np.array(keys.where(low & high).collect(), np.int64))[k - 1].tolist())


def _ranked(drawn: DataFrame) -> DataFrame:
    """``drawn`` with its place in the order of ``KEY``: sorted by ranges, each counting on from those before."""
    parts = int(drawn.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = write_table(drawn.repartitionByRange(parts, *KEY).withColumn("part", F.spark_partition_id()), "drawn")
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    first = (dealt.groupBy("part").agg(F.count("*").alias("n"))
             .select("part", F.coalesce(before, F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*KEY))
    return dealt.withColumn("place", place).join(first, "part").withColumn("rank", F.col("first") + F.col("place"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
             seed: int = 42) -> DataFrame:
    """Draw ``percent`` of ``docs`` (``doc_id, text``), likelier the more they look like ``target`` (``text``).

    A document's ``weight`` sums, over all runs of one to three words, how much more
    frequent the run's bucket is in the target, as a logarithm in thousandths. Adding
    Gumbel noise gives its ``score``, and taking the highest scores is a draw without
    replacement in proportion to the weights' exponentials.

    Returns every document with all its columns, ``n_features, weight, score`` and
    ``rank``: 1, 2, 3 and so on for the drawn ones, best first, else null. Columns of
    these names are replaced. Only documents of ``min_words`` or more can be drawn.
    Equal scores are ordered by id, null first, then by a hash of the text; of equal
    rows as many are drawn as there is room for. A null or empty text has no features
    and weight 0. An empty target is one that prefers nothing; an empty table stays
    empty.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = write_table(
        _weighed(docs, gains).withColumn("score", F.col("weight") + _noise(seed))
        .withColumns({"order_score": -F.col("score"), "order_text": F.xxhash64("row.text"),
                      "order_id": F.coalesce(F.col("row.doc_id").cast("bigint"), F.lit(-2 ** 63))}), "scored_documents")
    able = F.col("n_words") >= min_words
    k = percent * scored.where(able).count() // 100
    taken = F.lit(False)
    if k:
        taken = able & (F.struct(*KEY) <= _key(cutoff_key(scored.where(able).select(*KEY), k)))
    rank = F.when(F.col("rank") <= k, F.col("rank")).alias("rank")
    added = ["n_features", "weight", "score"]
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in (*added, "rank")]
    drawn = _ranked(scored.where(taken)).select(*kept, *added, rank)
    return drawn.union(scored.where(~taken).select(*kept, *added, F.lit(None).cast("bigint")))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 5 % of all documents by their likeness to the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                    read_table(spark, data_dir, "benchmark")).drop("text")
