"""Passages that occur in several places, found by paragraph MinHash and cut but once.

Repeated passages rarely begin and end with a line, so paragraphs are cut where the
words themselves say so. Of every ten neighbouring runs of ``SEED_WORDS`` words, the
one with the smallest hash is a seed, so two texts that share 21 words in a row
share a seed. A paragraph is the ``PARAGRAPH_WORDS`` words that begin, or end, with
a seed that occurs twice or more. Every passage of 50 words holds one.

The MinHashes of a paragraph's words form several bands. Paragraphs that share a
band are compared on their full texts, and matching neighbours make up a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.llm.components import components
from textlens.llm.hashing import long_windows_of, mix, windows_of, words_of
from textlens.session import write_table
from textlens.sources.tables import read_table

WINDOW_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
#: Shorter repeats, such as set phrases and licence lines, are left alone.
MIN_PASSAGE_WORDS = 50
SEED_WORDS, SPACING = 12, 10
PARAGRAPH_WORDS = MIN_PASSAGE_WORDS - SPACING + 1
#: Paragraphs with one changed word share a band with probability 0.96, and a passage
#: of 50 words has three or four of them.
BANDS, BAND_HASHES = 2, 3
#: Words that either text may have between two equal runs of one passage.
MAX_GAP_WORDS = 32

_FACTORS = mix(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
#: Places whose paragraphs are hashed at once.
BLOCK_PLACES = 4096
#: Most slots of 64 bits that tell which texts are wanted; they take some 30 MB.
MAX_SLOTS = 1 << 20


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` neighbouring values."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (size - width)], values[size - width:]) if width < size else values


def seed_starts(windows: np.ndarray) -> np.ndarray:
    """The first words of a text's seeds, given the hashes of its runs of ``SEED_WORDS``."""
    size = min(SPACING, len(windows))
    least = _sliding(windows, size, np.minimum)
    edge = np.zeros(size - 1, dtype=np.uint64)
    highest = _sliding(np.concatenate((edge, least, edge)), size, np.maximum)
    return np.flatnonzero(highest == windows)


def band_keys(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of the paragraphs that begin or end with the seeds at ``starts``.

    Returns the keys and the start of the seed that each belongs to. Equal keys mean
    equal seeds on the same side, and most likely similar words in the rest.
    """
    rest = np.arange(PARAGRAPH_WORDS - SEED_WORDS)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    seeds = windows_of(words, SEED_WORDS)
    for side, shift in enumerate((SEED_WORDS, -len(rest))):
        whole = starts[(starts + shift >= 0) & (starts + shift + len(rest) <= len(words))]
        for at in range(0, len(whole), BLOCK_PLACES):
            own = whole[at:at + BLOCK_PLACES]
            others = words[(own + shift)[:, None] + rest]
            least = np.stack([(others * factor).min(axis=1) for factor in _FACTORS])
            for band in range(BANDS):
                key = seeds[own] + np.uint64(2 * band + side)
                for hashes in least[band * BAND_HASHES:(band + 1) * BAND_HASHES]:
                    key = mix(key) + hashes
                keys.append(mix(key))
                owners.append(own)
    return np.concatenate(keys), np.concatenate(owners)


def _equal_run(left: np.ndarray, right: np.ndarray) -> int:
    """How many values two arrays share from the start."""
    size, done = min(len(left), len(right)), 0
    while done < size:
        stop = min(size, max(64, done * 2))
        differs = np.flatnonzero(left[done:stop] != right[done:stop])
        if len(differs):
            return done + int(differs[0])
        done = stop
    return size


def _runs_after(words: np.ndarray, others: np.ndarray, at: int, other: int) -> list[tuple]:
    """Further equal runs behind a place where two texts part: both starts and the length."""
    runs, reach = [], MAX_GAP_WORDS + WINDOW_WORDS
    while min(len(words) - at, len(others) - other) >= WINDOW_WORDS:
        mine = windows_of(words[at:at + reach], WINDOW_WORDS)
        its = windows_of(others[other:other + reach], WINDOW_WORDS)
        skip, other_skip = np.nonzero(mine[:, None] == its)
        if not len(skip):
            break
        nearest = np.argmin(skip + other_skip)
        at, other = at + int(skip[nearest]), other + int(other_skip[nearest])
        n = _equal_run(words[at:], others[other:])
        runs.append((at, other, n))
        at, other = at + n, other + n
    return runs


def _alike_spans(runs: list[tuple]) -> list[tuple]:
    """The spans of a chain of equal runs that are long and similar enough.

    The similarity is the Jaccard similarity of the word windows of both sides,
    those in equal runs being common. Spans can overlap, but none holds another.
    """
    start, other, n = np.array(runs).T
    common = np.concatenate(([0], np.cumsum(n - WINDOW_WORDS + 1)))
    gaps = (start[1:] - (start + n)[:-1]) + (other[1:] - (other + n)[:-1]) + 2 * (WINDOW_WORDS - 1)
    apart = np.concatenate(([0], np.cumsum(gaps)))
    scale = 100 - MIN_SIMILARITY_PERCENT
    ends = scale * common[1:] - MIN_SIMILARITY_PERCENT * apart
    begins = scale * common[:-1] - MIN_SIMILARITY_PERCENT * apart
    spans, last = [], -1
    for k in range(len(runs)):
        far = k + int(np.flatnonzero(ends[k:] >= begins[k])[-1])
        first, end = int(start[k]), int(start[far] + n[far])
        if far > last and end - first >= MIN_PASSAGE_WORDS:
            spans.append((first, end))
            last = far
    return spans


def shared_spans(words: np.ndarray, others: np.ndarray, places: list[tuple[int, int]]) -> list[tuple]:
    """Spans of ``words`` that repeat in ``others``, from pairs of seed starts.

    Each seed is extended both ways over equal words, and across small gaps to the
    next ones. Returns first and last word, the latter not included, of spans of 50
    words or more that are 75 % alike.
    """
    spans, covered, walked = set(), 0, {}
    for at, other in sorted(places):
        end, other_end = at + SEED_WORDS, other + SEED_WORDS
        if end <= max(covered, walked.get(at - other, 0)) or not np.array_equal(
                words[at:end], others[other:other_end]):
            continue
        before = _equal_run(words[:at][::-1], others[:other][::-1])
        after = _equal_run(words[end:], others[other_end:])
        first, other_first = at - before, other - before
        back = _runs_after(words[:first][::-1], others[:other_first][::-1], 0, 0)
        runs = [(first - a - n, other_first - b - n, n) for a, b, n in reversed(back)]
        runs.append((first, other_first, before + SEED_WORDS + after))
        runs += _runs_after(words, others, end + after, other_end + after)
        for a, b, n in runs:
            walked[a - b] = max(walked.get(a - b, 0), a + n)
        for span in _alike_spans(runs):
            spans.add(span)
            if span[0] <= at:
                covered = max(covered, span[1])
    return sorted(spans)


def open_windows(words: np.ndarray, others: np.ndarray, at: int, other: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of 50 words around a seed of ``words`` that ``others`` lacks at its own.

    Returns their hashes and first words. A third text may share such a run.
    """
    around = MIN_PASSAGE_WORDS - SEED_WORDS
    first, last = max(at - around, 0), min(at, len(words) - MIN_PASSAGE_WORDS)
    mine = words[first:at + MIN_PASSAGE_WORDS]
    its = others[max(other - around, 0):other + MIN_PASSAGE_WORDS]
    if last < first or np.array_equal(mine, its):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(first, last + 1)
    end, other_end = at + SEED_WORDS, other + SEED_WORDS
    if np.array_equal(words[at:end], others[other:other_end]):
        left = _equal_run(words[first:at][::-1], others[max(other - around, 0):other][::-1])
        right = _equal_run(words[end:end + around], others[other_end:other_end + around])
        is_open = (starts < at - left) | (starts + MIN_PASSAGE_WORDS > end + right)
    else:
        is_open = np.ones(len(starts), dtype=bool)
    keys = long_windows_of(words[first:last + MIN_PASSAGE_WORDS], MIN_PASSAGE_WORDS).view(np.int64)
    return keys[is_open], starts[is_open]


def outer_places(words: np.ndarray, others: np.ndarray, places: list[tuple[int, int]]) -> list[tuple]:
    """The first and last of the places in each equal run.

    A run of 50 words that holds a place between them and leaves the equal run holds
    one of these too.
    """
    kept, last = [], None
    for at, other in sorted(places, key=lambda p: (p[0] - p[1], p[0])):
        if last and last[0] - last[1] == at - other and np.array_equal(
                words[last[0]:at + SEED_WORDS], others[last[1]:other + SEED_WORDS]):
            if last != first:
                kept.pop()
        else:
            first = (at, other)
        last = (at, other)
        kept.append(last)
    return kept


def _text_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return words_of((text or "").encode("utf-8", "replace").lower())


def _seeds(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, text in zip(batch["row"], batch["text"]):
        words = _text_words(text)[0]
        if len(words) >= MIN_PASSAGE_WORDS:
            windows = windows_of(words, SEED_WORDS)
            starts = seed_starts(windows)
            yield row, windows[starts], starts


def _bands(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, text, starts in zip(batch["row"], batch["text"], batch["starts"]):
        yield row, *band_keys(_text_words(text)[0], np.sort(np.asarray(starts, dtype=np.int64)))


def _colliding(rows: DataFrame, keys_of: Callable[[pd.DataFrame], Iterator[tuple]]) -> DataFrame:
    """Pairs of places with the same key: ``row, start, head, head_start``.

    ``keys_of`` gives the row, keys and places of each text of a batch. The head is
    the key's first place in order of ``row``. Places of one batch that share a key
    are paired at once and only the first goes on, so a passage in a third of all
    texts costs one shuffled row per batch.
    """
    names = ["key", "row", "start", "head", "head_start"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(keys.view(np.int64), np.full(len(keys), row), starts) for row, keys, starts in keys_of(batch)]
            if not sum(len(keys) for keys, _, _ in parts):
                continue
            key, row, start = (np.concatenate(p) for p in zip(*parts))
            order = np.lexsort((start, row, key))
            key, row, start = key[order], row[order], start[order]
            first = np.concatenate(([True], key[1:] != key[:-1]))
            head = np.flatnonzero(first)[np.cumsum(first) - 1]
            found = pd.DataFrame({"key": key, "row": row, "start": start})
            found["head"] = pd.array(row[head], "Int64")
            found["head_start"] = pd.array(start[head], "Int64")
            found.loc[first, ["head", "head_start"]] = pd.NA
            found.loc[~first, "key"] = found["row"]
            found = pd.concat([found[first], found[~first].drop_duplicates()])[names]
            # Rows of one text side by side compress better in the shuffle.
            yield found.sort_values("row", kind="stable")

    found = rows.mapInPandas(find, "key bigint, row bigint, start int, head bigint, head_start int")
    place = F.struct("row", "start")
    head = F.min(F.when(F.col("head").isNull(), place)).over(Window.partitionBy("key"))
    return (found.withColumn("met", head)
            .select("row", "start", F.coalesce("head", "met.row").alias("head"),
                    F.coalesce("head_start", "met.start").alias("head_start"))
            .where("row <> head or start <> head_start"))


def _texts_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``row`` is in the written table ``wanted``, and about an eighth of the others.

    A join on ``row`` drops the rest. Every wanted key sets one of some eight bits that it
    has on average. Only these bits are broadcast, so most texts that no join needs are
    never shuffled, however many are wanted.
    """
    slots = F.lit(max(1, min(MAX_SLOTS, wanted.count() // 8)))
    slot, bit = F.pmod(F.shiftright("row", 6), slots), F.expr("shiftleft(1L, cast(row & 63 as int))")
    bits = wanted.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    return (rows.join(F.broadcast(bits), slot == F.col("slot"))
            .where(F.col("bits").bitwiseAND(bit) != 0).select(rows.columns))


def _alike_paragraphs(rows: DataFrame) -> DataFrame:
    """Pairs of places whose paragraphs share a band: ``row, start, head, head_start``."""
    ends = F.array(F.struct("row", "start"),
                   F.struct(F.col("head").alias("row"), F.col("head_start").alias("start")))
    places = write_table(_colliding(rows, _seeds).select(F.inline(ends)).groupBy("row").agg(
        F.collect_set("start").alias("starts")), "passage_seeds")
    return _colliding(_texts_of(rows, places.select("row")).join(places, "row"), _bands)


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _confirmed(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Passages confirmed on the words of both texts, and open windows where none was.

    ``places`` has pairs of seeds as :func:`_colliding` returns them. A passage
    has ``first_byte`` to ``n_words``; an open window has ``window`` and ``start``.
    """
    # Both word numbers of a place share one integer: arrays of those reach Python as they are.
    place = F.shiftleft(F.col("start").cast("bigint"), 32).bitwiseOR(F.col("head_start").cast("bigint"))
    pairs = write_table(places.groupBy("row", "head").agg(F.collect_set(place).alias("places")), "passage_pairs")
    heads = _texts_of(rows, pairs.select(F.col("head").alias("row"))).select(
        F.col("row").alias("head"), F.col("doc_id").alias("first_doc_id"), F.col("text").alias("head_text"))
    ids = ["row", "head", "doc_id", "first_doc_id"]
    spans, windows = ["first_byte", "end_byte", "n_words"], ["window", "start"]

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, beside = [], []
            for r in batch.astype({"doc_id": "Int64", "first_doc_id": "Int64"}).itertuples():
                words, first, end = _text_words(r.text)
                others = words if r.row == r.head else _text_words(r.head_text)[0]
                start, head_start = np.divmod(np.asarray(r.places, dtype=np.int64), 1 << 32)
                places = list(zip(start.tolist(), head_start.tolist()))
                found = shared_spans(words, others, places)
                out += [(r.row, r.head, r.doc_id, r.first_doc_id, first[a], end[b - 1], b - a, None, None)
                        for a, b in found]
                apart = [p for p in places if not any(a <= p[0] < b for a, b in found)]
                for a, b in outer_places(words, others, apart):
                    beside.append((r.row, *open_windows(words, others, a, b)))
                    beside.append((r.head, *open_windows(others, words, b, a)))
            yield pd.DataFrame(out, columns=ids + spans + windows, dtype=object)
            if beside:
                row, window, at = zip(*beside)
                near = pd.DataFrame({"row": np.repeat(row, [len(w) for w in window]),
                                     "window": np.concatenate(window), "start": np.concatenate(at)})
                yield near.drop_duplicates().reindex(columns=ids + spans + windows).astype("Int64")

    texts = pairs.join(_texts_of(rows, pairs.select("row")), "row").join(heads, "head")
    schema = ", ".join(f"{name} bigint" for name in ids + spans + windows)
    return write_table(texts.mapInPandas(confirm, schema).distinct(), "passage_places")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (``doc_id, text``) of 50 words or more that stand elsewhere too.

    Returns one row per passage and place to remove it from: ``row, doc_id,
    first_doc_id, first_byte, end_byte, n_words, component``. Words are compared
    with A-Z in lower case. ``first_doc_id`` has the same passage and comes first
    in order of ``row``, a hash of id and text; there it stays, unless a third
    document before it has it too. Bytes count in the UTF-8 text. ``component``
    names the cluster of documents that repeated passages connect.

    A passage may differ in a few words, as long as its five-word windows are 75 %
    alike. Paragraphs are compared with the first one of each band. Where that holds
    only a piece of the passage, texts that share 50 words are found by those very words.

    A passage repeated within one document is found as well. Null and short texts
    have no passages. Null ids are allowed. Rows that repeat both id and text
    count as one document.
    """
    rows = docs.select(_row_key(docs).alias("row"), "doc_id", "text")
    found = _confirmed(rows, _alike_paragraphs(rows.select("row", "text")))
    windows = found.where("window is not null").select("window", "row", "start").distinct()
    heads = write_table(
        windows.groupBy("window").agg(F.min(F.struct("row", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "passage_windows")
    missed = windows.join(heads, "window").select(
        "row", "start", F.col("first.row").alias("head"), F.col("first.start").alias("head_start"))
    more = _confirmed(rows, missed.where("row <> head or start <> head_start"))
    spans = write_table(found.union(more).where("window is null").drop("window", "start").distinct(),
                        "passage_spans")
    clusters = write_table(components(spans, "row", "head"), "passage_clusters")
    return (spans.join(clusters, spans["row"] == clusters["node"], "left")
            .select("row", "doc_id", "first_doc_id", "first_byte", "end_byte", "n_words",
                    F.coalesce("component", "row").alias("component")))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut out of all documents but the first.

    Keeps all columns; ``n_chars``, if there, counts the new text. Documents without
    repeated passages keep their text unchanged. A document of which no word is left
    is dropped.
    """
    cuts = write_table(repeated_passages(docs).groupBy("row").agg(
        F.collect_set(F.struct("first_byte", "end_byte")).alias("passage_cuts")), "passage_cuts")

    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, cuts):
            if spans is None:
                out.append(text)
                continue
            data, parts, at = text.encode("utf-8", "replace"), [], 0
            for first, end in sorted((s["first_byte"], s["end_byte"]) for s in spans):
                parts.append(data[at:max(first, at)])
                at = max(at, end)
            rest = b"".join([*parts, data[at:]])
            out.append(rest.decode() if rest.split() else None)
        return pd.Series(out, dtype=object)

    marked = docs.withColumn("passage_row", _row_key(docs))
    marked = marked.join(cuts, marked["passage_row"] == cuts["row"], "left")
    new = F.when(F.col("passage_cuts").isNull(), F.col("text")).otherwise(
        F.pandas_udf(cut, "string")("text", "passage_cuts"))
    marked = marked.withColumn("passage_text", new).where("passage_cuts is null or passage_text is not null")
    fresh = {"text": F.col("passage_text"),
             "n_chars": F.when(F.col("passage_cuts").isNull(), F.col("n_chars"))
             .otherwise(F.char_length("passage_text").cast("bigint")) if "n_chars" in docs.columns else None}
    return marked.select(*(fresh[c].alias(c) if c in fresh else docs[c] for c in docs.columns))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents repeat passages of others, and in which document each stays."""
    return repeated_passages(read_table(spark, data_dir, "documents")).drop("row")
