"""Weights, scores and draws equal those of a plain loop over all documents."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import SCHEMA, empty, odd_documents, prose
from textlens.llm import importance
from textlens.llm.importance import KEY, cutoff_key, resample


def features(text: str | None) -> tuple[int, list[int]]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(docs: list[tuple], target: list[str]) -> list[tuple]:
    found = [features(d[1]) for d in docs]
    s, t = Counter(b for _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    total_s, total_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in s}
    rows = []
    for (i, *_), (words, runs) in zip(docs, found):
        weight = sum(gain[b] for b in runs)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([i, len(runs), weight, score, None, words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] or 0))
    for rank, row in enumerate(able[:5 * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("sorted_rows, piece", [(10_000, 1 << 20), (20, 40)])
def test_same_as_a_plain_loop(spark, monkeypatch, sorted_rows, piece):
    monkeypatch.setattr(importance, "SORTED_ROWS", sorted_rows)
    monkeypatch.setattr(importance, "PIECE_BYTES", piece)
    docs = [(k, ("É1 " if k % 3 else "The, Same-") + " ".join(prose(k % 300, 5 + k % 60)), None, None, k, "r")
            for k in range(700)] + odd_documents()
    target = [" ".join(prose(k, 50)) for k in range(9)] + ["", None]
    table = spark.createDataFrame(docs, SCHEMA).repartition(5)
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == [*table.columns, "n_features", "weight", "score", "rank"]
    rows = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, rows), key=str) == expected(docs, target)


def test_cutoff_among_many_equal_keys(spark, monkeypatch):
    monkeypatch.setattr(importance, "SORTED_ROWS", 3)
    rnd = np.random.default_rng(2)
    keys = [(int(x), 0, 0) for x in rnd.integers(0, 9, 300)] + [(4, 1, k % 2) for k in range(200)]
    table = spark.createDataFrame(keys, ", ".join(f"{name} bigint" for name in KEY)).repartition(7)
    for k in (1, 250, 400, 500):
        assert cutoff_key(table, k) == sorted(keys)[k - 1]


def test_equal_rows_and_a_clashing_column(spark):
    text = " ".join(prose(3, 30))
    docs = spark.createDataFrame([(1, text, "x")] * 100, "doc_id bigint, text string, weight string")
    found = resample(docs, docs.limit(0)).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5] and len(found) == 100
    assert found[0].asDict().keys() == {"doc_id", "text", "n_features", "weight", "score", "rank"}


def test_empty_table(spark):
    assert resample(empty(spark), empty(spark)).count() == 0
