"""Hard negatives: rows that are nearly as close to an anchor as its own kind, but of another label."""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.session import write_table

#: Components are rounded down to multiples of 1/256, so scores are whole numbers
#: that do not depend on the order of summation.
SCALE = 256
#: Scores of rounded vectors up to this length stay exact in double precision.
MAX_LENGTH = 2.0 ** 26
#: Vector components in a block of rows, which is the unit that one task searches.
BLOCK_VALUES = 1 << 19
#: Cells are only split while the parts hold so many rows on average.
CELL_ROWS = 32
#: Rows and windows scored at once.
SCORED_ROWS, SCORED_WINDOWS = 512, 2048


class Cell(NamedTuple):
    """A node of the tree: ``rows`` lie within ``radius`` of the row ``centre``."""

    centre: int
    radius: float
    rows: np.ndarray
    inner: list[Cell]


def raised(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that gives all of them the greatest length."""
    squares = (vectors ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)])


def cover_tree(points: np.ndarray) -> Cell:
    """A cover tree of points of equal length.

    The centres of a level are picked farthest first until every row is within half
    its parent's radius, so they are at least that far apart. Copies, and rows that
    would need a centre for every few of them, stay together in one leaf.
    """
    square = 2 * (points[0] @ points[0])
    unsure = 1e-7 * np.sqrt(square)

    def distances(rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(square - 2 * (points[rows] @ points[centre]), 0))

    def grow(rows: np.ndarray, centre: int, apart: np.ndarray) -> Cell:
        radius = apart.max()
        leaf = Cell(centre, radius + unsure, rows, [])
        if len(rows) <= CELL_ROWS or radius <= unsure:
            return leaf
        centres, owner = [centre], np.zeros(len(rows), dtype=int)
        while apart.max() > radius / 2:
            if len(centres) * CELL_ROWS >= len(rows):
                return leaf
            centres.append(rows[apart.argmax()])
            fresh = distances(rows, centres[-1])
            closer = fresh < apart
            apart, owner[closer] = np.where(closer, fresh, apart), len(centres) - 1
        return leaf._replace(inner=[grow(rows[owner == k], c, apart[owner == k])
                                    for k, c in enumerate(centres) if (owner == k).any()])

    everything = np.arange(len(points))
    return grow(everything, 0, distances(everything, 0))


class WindowSearch:
    """The ``k`` best rows of one block for each window of scores.

    A window belongs to an anchor and takes scores from ``low`` to ``high``. With
    ``same`` only rows of the anchor's label count, and never the anchor itself;
    without it only rows of other labels. Ties go to the smaller id.
    """

    def __init__(self, rows: pd.DataFrame, anchors: pd.DataFrame, k: int, same: bool):
        self.vectors, self.ids = np.stack(rows["vector"].tolist()), rows["vec_id"].to_numpy()
        self.anchors = np.stack(anchors["anchor_vector"].tolist())
        self.anchor_ids = anchors["anchor_id"].to_numpy()
        labels = pd.factorize(pd.concat([rows["label"], anchors["anchor_label"]]))[0]
        self.labels, self.anchor_labels = labels[:len(rows)], labels[len(rows):]
        self.k, self.same = k, same

    def search(self, owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Window, row id and score of all that was found. ``owner`` is each window's anchor."""
        self.owner, self.high, self.floor = owner, high, low.copy()
        self.found = (np.zeros(0, int), np.zeros(0, self.ids.dtype), np.zeros(0))
        self.points = raised(self.vectors)
        self.square = self.points[0] @ self.points[0]
        heap, order = [], count()
        self._add(heap, order, cover_tree(self.points), np.arange(len(owner)))
        while heap:
            _, _, cell, windows, most = heappop(heap)
            windows = windows[most >= self.floor[windows]]
            if len(windows) and cell.inner:
                for part in cell.inner:
                    self._add(heap, order, part, windows)
            elif len(windows):
                self._score(cell.rows, windows)
        return self.found

    def _add(self, heap: list, order: count, cell: Cell, windows: np.ndarray) -> None:
        """Put a cell in the queue for the windows that its rows can reach, the most promising first.

        Rows of the cell are within its radius of the centre, so their distance to an
        anchor, and with it their score, is bounded on both sides.
        """
        anchors = self.anchors[self.owner[windows]]
        centre = anchors @ self.vectors[cell.centre]
        squares = (anchors ** 2).sum(axis=1)
        apart = np.sqrt(np.maximum(squares + self.square - 2 * centre, 0))
        near = np.minimum(cell.radius, apart)
        unsure = 0.5 + 1e-9 * np.sqrt(squares * self.square)
        most = centre + near * apart - near ** 2 / 2 + unsure
        least = centre - cell.radius * apart - cell.radius ** 2 / 2 - unsure
        reached = (most >= self.floor[windows]) & (least <= self.high[windows])
        if reached.any():
            heappush(heap, (-most[reached].max(), next(order), cell, windows[reached], most[reached]))

    def _score(self, rows: np.ndarray, windows: np.ndarray) -> None:
        for first in range(0, len(windows), SCORED_WINDOWS):
            some = windows[first:first + SCORED_WINDOWS]
            used, place = np.unique(self.owner[some], return_inverse=True)
            at, step = 0, SCORED_ROWS // 8
            while at < len(rows):
                part = rows[at:at + step]
                at, step = at + step, SCORED_ROWS
                scores = self.anchors[used] @ self.vectors[part].T
                fits = (self.anchor_labels[used][:, None] == self.labels[part]) == self.same
                fits &= self.anchor_ids[used][:, None] != self.ids[part]
                scores = np.where(fits, scores, np.nan)[place]
                window, row = np.nonzero((scores >= self.floor[some][:, None])
                                         & (scores <= self.high[some][:, None]))
                if len(window):
                    self._keep_best(some[window], self.ids[part[row]], scores[window, row])

    def _keep_best(self, *more: np.ndarray) -> None:
        window, ids, scores = map(np.concatenate, zip(self.found, more))
        order = np.lexsort((ids, -scores, window))
        window, ids, scores = window[order], ids[order], scores[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        best = rank < self.k
        last = rank == self.k - 1
        self.floor[window[last]] = scores[last]
        self.found = window[best], ids[best], scores[best]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, one per id, components scaled and rounded."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < MAX_LENGTH / SCALE))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .select("vec_id", "label", scaled.alias("vector")).where(square < MAX_LENGTH ** 2))
    return (rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def _blocks(rows: DataFrame, vector: str) -> int:
    values = rows.agg(F.sum(F.size(vector))).first()[0] or 0
    return values // BLOCK_VALUES + 1


def _best(rows: DataFrame, anchors: DataFrame, k: int, same: bool, low: int, high: int) -> DataFrame:
    """The ``k`` best rows for each anchor, or for each of its ``positives`` where it has them.

    Every block of anchors meets every block of rows in a task of its own, which
    returns at most ``k`` rows for each window.
    """
    blocks, anchor_blocks = _blocks(rows, "vector"), _blocks(anchors, "anchor_vector")

    def dealt(df: DataFrame, key: str, vector: str, own: str, n: int, other: str, others: int) -> DataFrame:
        return (df.withColumn("size", F.size(vector)).withColumn(own, F.pmod(F.xxhash64(key), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")))
                .groupBy("size", "block", "anchor_block"))

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        if rows.empty or anchors.empty:
            return pd.DataFrame(columns=columns)
        windows = pd.DataFrame({"owner": np.arange(len(anchors)), "positive": anchors["positives"].array})
        windows = windows.explode("positive", ignore_index=True)
        owner = windows["owner"].to_numpy(int)
        if same:
            positive = score = pd.Series(pd.NA, windows.index, "Int64")
            limits = np.full((2, len(owner)), [[-np.inf], [np.inf]])
        else:
            positive, score = (windows["positive"].map(lambda p: p[name]).astype("int64")
                               for name in ("vec_id", "score"))
            limits = np.array([-(-score * low // 100), score * high // 100], dtype=float)
        window, ids, scores = WindowSearch(rows, anchors, k, same).search(owner, *limits)
        return pd.DataFrame(dict(zip(columns, (
            anchors["anchor_id"].to_numpy()[owner[window]], positive.array[window], score.array[window],
            ids, scores.astype("int64")))))

    found = (dealt(rows, "vec_id", "vector", "block", blocks, "anchor_block", anchor_blocks)
             .cogroup(dealt(anchors, "anchor_id", "anchor_vector", "anchor_block", anchor_blocks, "block", blocks))
             .applyInPandas(search, "anchor_id bigint, positive_id bigint, positive_score bigint, "
                                    "vec_id bigint, score bigint"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id, label, embedding``) that ``anchors`` selects.

    A score is the inner product of two vectors, each component scaled by 256 and
    rounded down. The ``positives`` best other rows of an anchor's label are its
    positives. For each of them the ``negatives`` best rows of other labels are
    returned whose score is ``low`` to ``high`` percent of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Equal scores are ordered by id.

    Rows with a null id, label, vector or component or a non-finite component take
    no part, nor do vectors longer than 262,144, whose scores would not be exact.
    Vectors are compared with those of their own size. Of rows that share an id one
    counts, the first by label and vector. An empty table has no negatives. Other
    columns are ignored.
    """
    rows = write_table(whole_vectors(vectors), "whole_vectors")
    chosen = rows.where(anchors).select(*[F.col(old).alias(new) for old, new in (
        ("vec_id", "anchor_id"), ("label", "anchor_label"), ("vector", "anchor_vector"))])
    alone = F.lit(None).cast("array<struct<vec_id:bigint,score:bigint>>")
    near = write_table(_best(rows, chosen.withColumn("positives", alone), positives, True, low, high)
                       .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")),
                       "anchor_positives")
    return _best(rows, chosen.join(near, "anchor_id"), negatives, False, low, high).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
