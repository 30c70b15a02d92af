"""Near-duplicate documents by SetSketch registers, confirmed on full word sets.

A document is the set of its distinct five-word windows. Its sketch holds, for
each of many hash functions, the smallest hash over that set, truncated to an
exponentially spaced scale. Sketches of parts merge by taking the larger
register, and similar sets agree in many registers.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from textlens.llm.components import components
from textlens.llm.hashing import distinct, mix, shingle_set
from textlens.session import write_table
from textlens.sources.tables import read_table

WINDOW_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
#: 32 bands of 4 registers miss a pair of similarity 0.75 with probability 5e-6.
REGISTERS, BAND_REGISTERS = 128, 4
#: Register scale: base, rate and largest value, for sets of up to 1e18 windows.
BASE, RATE, TOP = 1.001, 20.0, 65534
#: Estimates err by 0.04 (one standard deviation). Pairs above this one stay
#: together until their full sets are compared.
MIN_ESTIMATE = 0.55
#: Sketches of one bucket that a task takes from either side (256 bytes each).
BLOCK_SKETCHES = 2048
#: Windows that one task compares at once (8 bytes each).
BLOCK_WINDOWS = 1 << 20

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def registers_of(windows: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(windows), 1024):
        np.minimum(least, (windows[at:at + 1024, None] * _FACTORS).min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP + 1).astype(np.uint16)


def bands_of(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of neighbouring registers."""
    rows = registers.astype(np.uint64).reshape(-1, BAND_REGISTERS)
    packed = (rows << (np.arange(BAND_REGISTERS, dtype=np.uint64) * np.uint64(16))).sum(
        axis=1, dtype=np.uint64)
    return mix(packed + _FACTORS[:len(rows)]).view(np.int64)


def estimate_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray,
                        n_right: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches.

    ``left`` and ``right`` hold one sketch per row, ``n_left`` and ``n_right``
    the sizes of the sets. The likelihood depends on how many registers are
    larger on either side; it is concave, so bisection of its slope finds the top.
    """
    u = n_left / (n_left + n_right)
    v = 1 - u
    above, below = (left > right).sum(axis=1), (left < right).sum(axis=1)
    equal = left.shape[1] - above - below

    def share(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = share(u - v * j), share(v - u * j)
        return (above * np.log(p) + below * np.log(q)
                + equal * np.log(np.maximum(1 - p - q, 1e-12)))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(20):
        middle = (low + high) / 2
        rises = likelihood(middle + 1e-6) > likelihood(middle - 1e-6)
        low, high = np.where(rises, middle, low), np.where(rises, high, middle)
    return (low + high) / 2


def sketch_groups(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each sketch, the index of the first one of its group.

    Groups are the connected components of estimates of ``MIN_ESTIMATE`` or more.
    The search spreads from one sketch at a time over those not yet reached.
    """
    group = np.full(len(registers), -1)
    left = np.arange(len(registers))
    for first in range(len(registers)):
        if group[first] >= 0:
            continue
        group[first], frontier = first, [first]
        while frontier:
            left = left[group[left] < 0]
            if not len(left):
                return group
            at = frontier.pop()
            # Registers agree about as often as windows, so half the limit rules out no link.
            equal = np.count_nonzero(registers[left] == registers[at], axis=1)
            near = left[equal >= REGISTERS * MIN_ESTIMATE / 2]
            if len(near):
                own = np.broadcast_to(registers[at], (len(near), REGISTERS))
                near = near[estimate_similarity(registers[near], own, sizes[near],
                                                np.full(len(near), sizes[at])) >= MIN_ESTIMATE]
            group[near] = first
            frontier.extend(near.tolist())
    return group


def similar_groups(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set, the index of the first set of its group.

    Groups are the connected components of exact Jaccard similarity. The search
    spreads from one set at a time over the sets not yet reached, whose windows
    are indexed again each time their number has halved.
    """
    sizes = np.array([len(s) for s in sets])
    group = np.full(len(sets), -1)
    left = np.arange(len(sets))
    indexed = 0
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        group[first], frontier = first, [first]
        while frontier:
            left = left[group[left] < 0]
            if not len(left):
                return group
            if not indexed or len(left) * 2 <= indexed:
                indexed, members = len(left), left
                windows = np.concatenate([sets[i] for i in members])
                owner = np.repeat(np.arange(len(members)), sizes[members])
                order = np.argsort(windows, kind="stable")
                windows, owner = windows[order], owner[order]
            own = sets[at := frontier.pop()]
            start, stop = np.searchsorted(windows, own), np.searchsorted(windows, own, "right")
            count = stop - start
            places = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owner[places], minlength=len(members))
            union = sizes[members] + sizes[at] - common
            near = members[(100 * common >= min_percent * union) & (group[members] < 0)]
            group[near] = first
            frontier.extend(near.tolist())
    return group


def _sketches(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                windows = shingle_set(text, WINDOW_WORDS)
                if len(windows):
                    registers = registers_of(windows)
                    rows.append((len(windows), blake2b(windows.tobytes(), digest_size=16).digest(),
                                 registers.tobytes(), bands_of(registers)))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers", "bands"])
            yield pd.concat([batch[["doc_id", "text_key"]], out], axis=1)

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInPandas(
        sketch, "doc_id bigint, text_key bigint, n_shingles bigint, set_key binary, registers binary, "
                "bands array<bigint>")


def _first_row() -> Column:
    """The row of a group with the smallest id, which is null only if all are, then the smallest text key."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))


def _estimate(left: pd.Series, right: pd.Series, n_left: pd.Series, n_right: pd.Series) -> pd.Series:
    if left.empty:
        return pd.Series([], dtype=float)
    a, b = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (left, right))
    return pd.Series(estimate_similarity(a, b, n_left.to_numpy(float), n_right.to_numpy(float)))


def _bucket_links(rows: DataFrame, rejected: DataFrame, side: DataFrame) -> DataFrame:
    """Links between the classes of buckets that their head does not represent.

    ``rejected`` has the members (``band, set_key``) unlike their bucket's head. They
    are compared with all members of the bucket, block by block, so a few of them
    in the bucket of a very common text cost one more row per member.
    """
    marked = rows.join(rejected.withColumn("apart", F.lit(True)), ["band", "set_key"], "left")
    blocks = write_table(
        marked.groupBy("band").agg(F.count("apart").alias("n_apart"), F.count("*").alias("n"))
        .where("n_apart > 0 and n > 2")
        .select("band", F.ceil(F.col("n_apart") / BLOCK_SKETCHES).cast("int").alias("apart_blocks"),
                F.ceil(F.col("n") / BLOCK_SKETCHES).cast("int").alias("blocks")), "open_buckets")
    order = F.xxhash64("set_key")
    members = marked.join(blocks, "band").withColumns({
        "low": F.pmod(order, F.col("apart_blocks")).cast("int"),
        "high": F.pmod(order, F.col("blocks")).cast("int")})

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    dealt = (members.select("band", "set_key", each("apart_blocks").alias("low"), "high")
             .union(members.where("apart and blocks > 1")
                    .select("band", "set_key", "low", each("blocks").alias("high"))))

    def compare(found: pd.DataFrame) -> pd.DataFrame:
        found = found.drop_duplicates("set_key")
        registers = np.frombuffer(b"".join(found["registers"]), np.uint16).reshape(len(found), -1)
        group = sketch_groups(registers, found["n_shingles"].to_numpy(float))
        keys = found["set_key"].to_numpy()
        linked = group != np.arange(len(group))
        return pd.DataFrame({"set_key": keys[linked], "head": keys[group[linked]]})

    return (dealt.join(side, "set_key").groupBy("band", "low", "high")
            .applyInPandas(compare, "set_key binary, head binary"))


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """Groups of classes whose sketches look alike: ``set_key, cluster``.

    Each bucket of equal band registers compares its members with one of them,
    its head. This links all members of most buckets. Members unlike the head are
    then compared with all others of the bucket.
    """
    rows = classes.select("set_key", F.explode("bands").alias("band"))
    drawn = F.struct(F.xxhash64("band", "set_key"), F.col("set_key").alias("key"))
    heads = write_table(rows.groupBy("band").agg(F.min(drawn)["key"].alias("head"),
                                                 F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "sketch_buckets")
    pairs = rows.join(heads, "band").where("head <> set_key").groupBy("head", "set_key").agg(
        F.collect_list("band").alias("bands"))
    side = classes.select("set_key", "registers", "n_shingles")
    pairs = pairs.join(side, "set_key").join(
        side.select(F.col("set_key").alias("head"), F.col("registers").alias("head_registers"),
                    F.col("n_shingles").alias("n_head")), "head")
    estimate = pandas_udf(_estimate, "double")
    judged = write_table(pairs.select(
        "set_key", "head", "bands", (estimate("registers", "head_registers", "n_shingles", "n_head")
                                     >= MIN_ESTIMATE).alias("alike")), "sketch_pairs")
    rejected = judged.where("not alike").select(F.explode("bands").alias("band"), "set_key")
    alike = judged.where("alike").select("set_key", "head").union(_bucket_links(rows, rejected, side))
    return components(alike, "set_key", "head").select(
        F.col("node").alias("set_key"), F.col("component").alias("cluster"))


def _confirmed_links(docs: DataFrame, classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links that join exactly the classes of one component: ``node, head``.

    A cluster is compared by one task if its windows fit one block. A larger one
    is dealt into blocks, and each pair of blocks is a task of its own.
    """
    members = clusters.join(classes.select("set_key", "head_id", "head_text", "n_shingles"), "set_key")
    blocks = write_table(members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_WINDOWS).cast("int").alias("blocks")), "sketch_blocks")
    members = (members.join(blocks, "cluster")
               .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")))
    texts = docs.select(F.col("doc_id").alias("head_id"), F.xxhash64("text").alias("head_text"), "text")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    dealt = (members.join(texts, members["head_id"].eqNullSafe(texts["head_id"])
                          & (members["head_text"] == texts["head_text"]))
             .select("cluster", "set_key", "block", "text", F.explode(others).alias("other"))
             .select("cluster", "set_key", "text", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = {}
        for key, text in zip(rows["set_key"], rows["text"]):
            if key not in found:
                windows = shingle_set(text, WINDOW_WORDS)
                if blake2b(windows.tobytes(), digest_size=16).digest() == key:
                    found[key] = windows
        keys = sorted(found)
        group = similar_groups([found[k] for k in keys], MIN_SIMILARITY_PERCENT)
        return pd.DataFrame({"node": keys, "head": [keys[g] for g in group]})

    return dealt.groupBy("cluster", "low", "high").applyInPandas(compare, "node binary, head binary")


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, group`` of every row; rows without words have no group."""
    sketches = write_table(_sketches(docs), "sketches")
    classes = write_table(
        sketches.where("set_key is not null").groupBy("set_key").agg(
            _first_row().alias("head"), F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"), F.first("bands").alias("bands"))
        .withColumns({"head_id": F.col("head.doc_id"), "head_text": F.col("head.text_key")}).drop("head"),
        "sketch_classes")
    clusters = write_table(_candidate_groups(classes), "sketch_clusters")
    links = components(_confirmed_links(docs, classes, clusters), "node", "head")
    heads = classes.select("set_key", "head_id")
    linked = links.join(heads, links["node"] == heads["set_key"])
    smallest = linked.groupBy("component").agg(F.min("head_id").alias("component_id"))
    grouped = linked.join(smallest, "component").select("set_key", "component", "component_id")
    named = write_table(
        heads.join(grouped, "set_key", "left")
        .select("set_key", F.coalesce("component", "set_key").alias("group"),
                F.coalesce("component_id", "head_id").alias("component_id")), "sketch_names")
    rows = sketches.select("doc_id", "text_key", "n_shingles", "set_key")
    columns = ["doc_id", "text_key", "n_shingles", "component_id", "group"]
    alone = rows.where("set_key is null").withColumns(
        {"component_id": F.col("doc_id"), "group": F.lit(None).cast("binary")})
    return rows.join(named, "set_key").select(*columns).union(alone.select(*columns))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``) with its group of near copies.

    Returns ``doc_id, n_shingles, component_id, kept``. Documents are linked when
    the Jaccard similarity of their sets of five-word windows, A-Z in lower case,
    is at least 0.75. ``component_id`` is the smallest ``doc_id`` that links lead
    to, and ``kept`` marks the row that bears it.

    Texts of one to four words are one window. A null text, or one without words,
    has no window, links with nothing and is kept. Null ids take part like any
    other, but never name a group that has an id. Rows that repeat an id and its
    text are in one group and all marked alike. Other columns are ignored.

    Equal sets are one class before anything is compared, so a text copied over a
    third of the table costs one row per task.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: one row of every group of :func:`near_duplicates`.

    Keeps all columns. A group's row is the one with the smallest id, or any of equal
    texts if no row has an id. Rows without words are in no group and stay, but for
    exact repeats.
    """
    grouped = write_table(_grouped(docs).select("doc_id", "text_key", "group"), "document_groups")
    first = grouped.where("group is not null").groupBy("group").agg(_first_row().alias("first"))
    stays = write_table(first.select("first.doc_id", "first.text_key").union(
        grouped.where("group is null").select("doc_id", "text_key")).distinct(), "kept_documents")
    rest = docs.join(stays, docs["doc_id"].eqNullSafe(stays["doc_id"])
                     & (F.xxhash64(docs["text"]) == stays["text_key"]), "left_semi")
    return rest.dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
