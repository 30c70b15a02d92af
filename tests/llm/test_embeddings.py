"""Links and groups of vectors equal those of all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from textlens.llm import embeddings
from textlens.llm.embeddings import embedding_groups


def vectors() -> list[tuple]:
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(12, 16))
    near = [c + rnd.normal(size=16) * s for c in centres for s in np.linspace(0.05, 0.6, 30)]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(near)]
    rows += [(1000 + k, rows[3 * k][1]) for k in range(40)]
    nan, inf = float("nan"), float("inf")
    return rows + [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [nan] * 16), (2004, [None] * 16),
                   (2005, [inf] + [1.0] * 15), (2006, [1.0, 2.0]), (2007, [2.0, 4.0]), (None, rows[0][1])]


def expected(rows: list[tuple]) -> list[tuple]:
    def unit(v):
        v = np.array(v if v else [np.nan], dtype=float)
        return v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else None

    units, group, links = [unit(r[1]) for r in rows], list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            u, v = units[a], units[b]
            if u is not None and v is not None and len(u) == len(v) and u @ v >= 0.9:
                links[a], links[b] = links[a] + 1, links[b] + 1
                group = [group[b] if g == group[a] else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
           for g in set(group)}
    return sorted(((r[0], n, ids[g], r[0] == ids[g]) for r, n, g in zip(rows, links, group)), key=str)


@pytest.mark.parametrize("exact", [False, True])
def test_groups_match_all_cosines(spark, monkeypatch, exact):
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert sorted(map(tuple, embedding_groups(table, exact).collect()), key=str) == expected(rows)
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 16)
    assert sorted(map(tuple, embedding_groups(table, exact).collect()), key=str) == expected(rows)


def test_recall_of_hard_links(spark):
    rnd = np.random.default_rng(9)
    rows = rnd.normal(size=(16_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = rnd.normal(size=(2000, 64))
    aside -= (aside * rows[:2000]).sum(axis=1, keepdims=True) * rows[:2000]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = np.linspace(0.9001, 0.95, 2000)[:, None]
    rows = np.concatenate([rows, cosine * rows[:2000] + np.sqrt(1 - cosine ** 2) * aside])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id bigint, embedding array<double>")
    found = embedding_groups(table).where("vec_id >= 16000 AND component_id = vec_id - 16000").count()
    assert found >= 0.99 * 2000


def test_empty_table(spark):
    assert embedding_groups(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
