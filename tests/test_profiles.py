"""Box statistics, histogram bins and score bands at their edges."""

from __future__ import annotations

import pytest

from textlens.operators import profiles


def _values(spark, values, label="a"):
    return spark.createDataFrame([(i, label, float(v)) for i, v in enumerate(values)],
                                 "post_id bigint, label string, x double")


def test_box_stats_example(spark):
    stats, outliers = profiles.box_stats(_values(spark, [1, 2, 3, 4, 5, 100]), "x")
    r = stats.first()
    assert (r.q1, r.median, r.q3) == pytest.approx((2.25, 3.5, 4.75))
    assert (r.lower_whisker, r.upper_whisker, r.outliers, r.posts) == (1.0, 5.0, 1, 6)
    assert [(o.x, o.side) for o in outliers.collect()] == [(100.0, "high")]


def test_box_stats_constant_group_has_no_outliers(spark):
    r = profiles.box_stats(_values(spark, [0, 0, 0]), "x")[0].first()
    assert (r.q1, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (0, 0, 0, 0, 0)


def test_histogram_example(spark):
    h = profiles.histogram(_values(spark, [0, 1, 2, 3, 4]), "x", bins=3)
    got = sorted((r.bin, r.center, r["count"]) for r in h.collect())
    assert got == [(0, 0.0, 2), (1, 2.0, 2), (2, 4.0, 1)]


def test_histogram_keeps_empty_bins_for_every_label(spark):
    df = _values(spark, [0, 4]).unionByName(_values(spark, [4], "b"))
    h = profiles.histogram(df, "x", bins=3)
    got = sorted((r.label, r.bin, r["count"]) for r in h.collect())
    assert got == [("a", 0, 1), ("a", 1, 0), ("a", 2, 1), ("b", 0, 0), ("b", 1, 0), ("b", 2, 1)]


def test_histogram_constant_column_is_one_bin(spark):
    h = profiles.histogram(_values(spark, [3, 3]), "x", bins=40)
    assert [(r.bin, r.center, r["count"]) for r in h.collect()] == [(0, 3.0, 2)]


def test_bands_close_on_the_right(spark):
    values = [-11, -10, -5, -2, 0, 0.5, 2, 5, 10, 10.5]
    b = profiles.band_counts(_values(spark, values), "x")
    got = sorted((r.band_index, r.band, r.posts) for r in b.collect())
    assert got == [(1, "<= -10", 2), (2, "-10 to -5", 1), (3, "-5 to -2", 1), (4, "-2 to 0", 1),
                   (5, "0 to 2", 2), (6, "2 to 5", 1), (7, "5 to 10", 1), (8, ">= 10", 1)]
