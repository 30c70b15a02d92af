"""Near-copy groups equal those of a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, empty, odd_documents, prose
from textlens.llm.components import components
from textlens.llm.hashing import words_of
from textlens.llm.near_duplicates import (_candidate_groups, estimate_similarity, keep_one_of_each_group,
                                          near_duplicates, registers_of)


def documents() -> list[tuple]:
    rows = []
    for base in range(12):
        words = prose(100 + base, 30 + 25 * base)
        for edits in range(6):
            text = list(words)
            for k in range(edits * base // 4):
                text[(k * 37 + edits * 11) % len(text)] = f"edit{edits}x{k}"
            rows.append((len(rows), " ".join(text).upper() if edits == 3 else " ".join(text)))
    rows += [(200 + k, rows[k][1]) for k in range(0, 60, 7)]
    return [(i, t, "en", "a", len(t), "r") for i, t in rows] + odd_documents()


def expected(rows: list[tuple]) -> list[tuple]:
    def windows(text):
        w = (text or "").lower().split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets, group = [windows(r[1]) for r in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
           for g in set(group)}
    return sorted(((r[0], len(s), ids[g], r[0] == ids[g]) for r, s, g in zip(rows, sets, group)), key=str)


def test_groups_match_all_pairs(spark):
    rows = documents()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_near_copies_meet_in_a_bucket_of_other_texts(spark):
    rng = np.random.default_rng(6)
    sets = [rng.integers(0, 2 ** 64, 400, dtype=np.uint64) for _ in range(30)]
    sets += [np.concatenate((s[:380], t[:20])) for s, t in zip(sets[:5], sets[5:])]
    rows = [(bytes([k]), 400, registers_of(s).tobytes(), [1, 2]) for k, s in enumerate(sets)]
    classes = spark.createDataFrame(rows, "set_key binary, n_shingles bigint, registers binary, bands array<bigint>")
    found = {r.set_key[0]: r.cluster[0] for r in _candidate_groups(classes).collect()}
    assert found == {k: k % 30 for k in [*range(5), *range(30, 35)]}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert near_duplicates(kept).groupBy("component_id").count().where(
        "count > 1 and component_id is not null and component_id <> 904").count() == 0
    assert near_duplicates(empty(spark)).count() == 0


def test_null_and_repeated_ids_keep_one_copy_and_all_other_texts(spark):
    copy, *others = (" ".join(prose(k, 40)) for k in range(5))
    rows = [(1, copy), (7, copy), (None, copy), (7, others[0]), (None, others[1]), (None, others[2]),
            (None, others[2] + " end"), (8, others[3]), (None, None), (9, "")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = sorted(((r.doc_id, r.text) for r in kept if not (r.text or "").startswith(others[2])), key=str)
    assert found == sorted([(1, copy), (7, others[0]), (None, others[1]), (8, others[3]), (None, None), (9, "")], key=str)
    assert len(kept) == len(found) + 1


def test_estimate_is_close_and_sketches_merge():
    windows = np.random.default_rng(3).integers(0, 2 ** 64, 3000, dtype=np.uint64)
    left, right = windows[:2400], windows[600:]
    a, b = registers_of(left), registers_of(right)
    assert np.array_equal(np.maximum(a, b), registers_of(windows))
    size = np.array([2400.0])
    assert abs(estimate_similarity(a[None], b[None], size, size)[0] - 0.6) < 0.15


def test_long_texts_are_hashed_by_whole_words():
    words = [b"ab", b"x" * 2_500_000, *(b"w%d" % k for k in range(300_000)), b"y" * 1_100_000]
    single = [words_of(w)[0][0] for w in words[:50] + words[-1:]]
    for space in (b" ", b"\r", b"\v", b"\f"):
        data = space.join(words)
        hashes, start, end = words_of(data)
        assert [data[a:b] for a, b in zip(start, end)] == words
        assert [*hashes[:50], hashes[-1]] == single


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (None, 3)]
    found = components(spark.createDataFrame(links, "a int, b int"), "a", "b")
    assert {r.node: r.component for r in found.collect()} == (
        {k: 0 for k in range(41)} | {k: 100 for k in range(100, 150)})
    assert components(spark.range(0).select("id", F.col("id").alias("b")), "id", "b").count() == 0
