"""Hard negatives equal those of all inner products, with and without clusters to skip."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from textlens.llm import hard_negatives as module
from textlens.llm.hard_negatives import WindowSearch, cover_tree, hard_negatives, raised

SCHEMA = "vec_id bigint, label int, embedding array<double>, rank string"


def rows(clusters: int, spread: float, n: int = 600) -> list[tuple]:
    rnd = np.random.default_rng(clusters)
    centres = rnd.normal(size=(clusters, 8))
    made = [(k, int(rnd.integers(4)), [float(x) for x in centres[k % clusters] + rnd.normal(size=8) * spread], "")
            for k in range(n)]
    made += [(n + k, k % 3, made[7][2], "") for k in range(60)]
    nan, inf = float("nan"), float("inf")
    return made + [made[5], (5, 9, made[9][2], ""), (None, 1, made[0][2], ""), (2000, None, made[0][2], ""),
                   (2050, 1, None, ""), (2100, 1, [nan] * 8, ""), (2150, 1, [None] * 8, ""),
                   (2200, 1, [inf] * 8, ""), (2250, 1, [0.0] * 8, ""), (2300, 1, [1.0, 2.0], ""),
                   (2301, 1, [1.0, 1.0], ""), (2302, 2, [1.0, 0.9], ""), (2350, 1, [1e9] * 8, "")]


def expected(table: list[tuple]) -> list[tuple]:
    kept = {}
    for i, label, vector, _ in sorted(table, key=str):
        if None in (i, label, vector) or None in vector or not np.isfinite(vector).all() or max(vector) > 1e8:
            continue
        row = (label, [int(np.floor(256 * x)) for x in vector])
        kept[i] = min(kept.get(i, row), row)
    out = []
    for a, (label, vector) in kept.items():
        if a % 50:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in kept.items()
                        if i != a and len(v) == len(vector))
        for s, p, _ in [x for x in scores if x[2] == label][:5]:
            fits = [x for x in scores if x[2] != label and -50 * s <= -100 * x[0] <= -95 * s][:3]
            out += [(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("clusters, spread", [(1, 1.0), (12, 0.05)])
def test_same_as_all_products(spark, monkeypatch, clusters, spread):
    table = rows(clusters, spread)
    vectors = spark.createDataFrame(table, SCHEMA)
    want = expected(table)
    assert len(want) > 50
    assert sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect())) == want
    monkeypatch.setattr(module, "BLOCK_VALUES", 900)
    assert sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect())) == want


def test_radii_cover_all_rows_and_far_cells_are_skipped(monkeypatch):
    rnd = np.random.default_rng(3)
    vectors = np.floor(np.repeat(rnd.normal(size=(20, 6)) * 900, 200, axis=0) + rnd.normal(size=(4000, 6)) * 9)
    points = raised(vectors)
    cells, tree = [], [cover_tree(points)]
    while tree:
        cells.append(tree.pop())
        tree += cells[-1].inner
    assert len(cells) > 20
    for cell in cells:
        assert np.linalg.norm(points[cell.rows] - points[cell.centre], axis=1).max() <= cell.radius
        assert not cell.inner or sorted(np.concatenate([c.rows for c in cell.inner])) == sorted(cell.rows)
    scored = []
    whole = WindowSearch._score
    monkeypatch.setattr(WindowSearch, "_score", lambda self, rows, windows: (
        scored.append(len(rows) * len(windows)), whole(self, rows, windows)))
    table = pd.DataFrame({"vec_id": range(4000), "label": 1, "vector": list(vectors)})
    anchors = table.iloc[::500].set_axis(["anchor_id", "anchor_label", "anchor_vector"], axis=1)
    search = WindowSearch(table, anchors, 5, True)
    search.search(np.arange(8), np.full(8, -np.inf), np.full(8, np.inf))
    assert sum(scored) < 0.2 * 8 * 4000


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
