"""Per-label summaries of sentiment features: means, box statistics, histograms
and score bands.

All of them aggregate by label, combining partially in each task, so even a
label holding a third of all posts costs one partial row per task. Per-label
results (a handful of rows) are joined back where needed; adaptive execution
broadcasts them.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.stats import chi_square_upper_tail
from textlens.functions.text import BAND_EDGES, BAND_LABELS, score_band_index, score_band_label
from textlens.operators.joins import join_null_safe
from textlens.session import write_table


def mean_by_label(features: DataFrame, value: str, name: str) -> DataFrame:
    """``label, posts, <name>, position``; position 1 is the lowest mean."""
    means = features.groupBy("label").agg(F.count(F.lit(1)).alias("posts"),
                                          F.avg(value).alias(name))
    return means.withColumn("position",
                            F.rank().over(Window.orderBy(F.asc(name))).cast("int"))


def length_profile(clean: DataFrame, length: str = "word_count", by: str = "label") -> DataFrame:
    """``by, posts, mean_words, q1, median, q3, min_words, max_words``: how long
    the posts of each group are.

    Quartiles are exact and interpolate linearly between order statistics.
    Lengths are first counted per (group, length), so each group's quartiles
    come from a table with one row per distinct length, which stays small
    however many posts a group holds.
    """
    hist = clean.groupBy(by, length).agg(F.count(F.lit(1)).alias("_n"))
    v = F.col(length)
    stats = hist.groupBy(by).agg(
        F.sum("_n").alias("posts"),
        (F.sum(v * F.col("_n")) / F.sum("_n")).alias("mean_words"),
        F.percentile(v, [0.25, 0.5, 0.75], F.col("_n")).alias("_q"),
        F.min(v).alias("min_words"), F.max(v).alias("max_words"))
    return stats.select(by, F.col("posts").cast("bigint"), F.col("mean_words").cast("double"),
                        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                        F.col("_q")[2].alias("q3"), F.col("min_words").cast("int"),
                        F.col("max_words").cast("int"))


def emotion_means(features: DataFrame, emotions, value_name: str = "mean_count") -> DataFrame:
    """Long form ``label, emotion, <value_name>``: mean of each ``nrc_`` column."""
    means = features.groupBy("label").agg(
        *[F.avg(f"nrc_{e}").alias(e) for e in emotions])
    return means.unpivot(["label"], list(emotions), "emotion", value_name)


def emotion_profile(features: DataFrame, emotions=("anger", "fear", "joy", "sadness")) -> DataFrame:
    """Mean count per label and emotion, ranked within each emotion (lowest 1)."""
    long = emotion_means(features, emotions, "mean_count")
    w = Window.partitionBy("emotion").orderBy(F.asc("mean_count"))
    return long.withColumn("position", F.rank().over(w).cast("int"))


def box_stats(df: DataFrame, value: str, by: str = "label") -> tuple[DataFrame, DataFrame]:
    """Box-plot statistics per group, and the outlier rows.

    Quartiles interpolate linearly between order statistics. Values are first
    counted per (group, value); quartiles, whiskers and outlier counts all come
    from that table, which has one row per distinct value, not per row, so the
    statistics never join the full table back to its group. Sentiment sums are
    integers, so that table stays small at any scale. Outliers lie strictly
    beyond 1.5 IQR from the box; whiskers reach the most extreme non-outliers
    and never end inside the box. Only the outlier listing reads the rows
    again. The fences, one row per group, are written first, so that Spark
    broadcasts them by their real size instead of shuffling the rows by group.
    """
    hist = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("_n"))
    q = hist.groupBy(by).agg(
        F.sum("_n").alias("posts"),
        F.percentile(value, [0.25, 0.5, 0.75], F.col("_n")).alias("_q"))
    q = q.select(by, "posts", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    q = write_table(q, "box_fences")
    fences = q.select(by, "_lo", "_hi")
    v = F.col(value)
    outside = (v < F.col("_lo")) | (v > F.col("_hi"))
    edges = join_null_safe(hist, fences, by).groupBy(by).agg(
        F.min(F.when(~outside, v)).alias("_min_in"),
        F.max(F.when(~outside, v)).alias("_max_in"),
        F.sum(F.when(outside, F.col("_n")).otherwise(F.lit(0))).alias("outliers"))
    stats = join_null_safe(q, edges, by).select(
        by, F.col("posts").cast("bigint"), "q1", "median", "q3",
        F.least("q1", "_min_in").alias("lower_whisker"),
        F.greatest("q3", "_max_in").alias("upper_whisker"),
        F.col("outliers").cast("bigint"))
    outliers = join_null_safe(df, fences, by).where(outside).select(
        "post_id", by, value, F.when(v < F.col("_lo"), "low").otherwise("high").alias("side"))
    return stats, outliers


def histogram(df: DataFrame, value: str, bins: int = 40, by: str = "label") -> DataFrame:
    """Counts per group in ``bins`` equal-width bins shared by all groups.

    width = (max - min) / (bins - 1); bin = ceil((x - min) / width - 0.5), so bin
    0 is centred on the minimum and bins close on the right. Every group gets
    every bin, empty ones with count 0. A constant column gives one bin.
    """
    rng = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    lo = rng.select(F.col("lo").cast("double")).scalar()
    hi = rng.select(F.col("hi").cast("double")).scalar()
    n_bins = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    width = (hi - lo) / F.lit(bins - 1)
    x = F.col(value).cast("double")
    bin_of = F.when(hi > lo, F.ceil((x - lo) / width - 0.5)).otherwise(F.lit(0)).cast("int")
    counts = df.groupBy(by, bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.select(by).distinct().select(
        by, F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("bin"))
    full = join_null_safe(grid, counts, [by, "bin"], "left")
    center = F.when(hi > lo, lo + F.col("bin") * width).otherwise(lo)
    return full.select(by, "bin", center.alias("center"),
                       F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def band_counts(df: DataFrame, value: str, by: str = "label", edges=BAND_EDGES,
                labels=BAND_LABELS) -> DataFrame:
    """Rows per group and right-closed score band; empty cells omitted."""
    idx = score_band_index(value, edges)
    counts = df.groupBy(by, idx.alias("band_index")).agg(F.count(F.lit(1)).alias("posts"))
    return counts.select(by, "band_index", score_band_label("band_index", labels).alias("band"),
                         "posts")


def predictor_tests(features: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Does a predictor differ between labels? A Kruskal-Wallis rank test for each.

    Returns ``predictor, posts, effect, statistic, df, p_value``. ``effect`` is the
    share of the ranks' variance that lies between labels. It is null, like what
    follows from it, with one label or one value. Posts without a label take no part.

    Posts are first counted by predictor, value and label; ranks come from those counts,
    so no task orders all posts.
    """
    values = features.where("label is not null").select("label", *[F.col(p).cast("double").alias(p) for p in predictors])
    counts = write_table(values.unpivot(["label"], list(predictors), "predictor", "value")
                         .groupBy("predictor", "value", "label").agg(F.count("*").alias("n")), "value_counts")
    whole = Window.partitionBy("predictor")
    below = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    # Ranks are counted from their middle, (N + 1) / 2.
    ranks = (counts.groupBy("predictor", "value").agg(F.sum("n").alias("same"))
             .withColumn("posts", F.sum("same").over(whole))
             .withColumn("rank", F.coalesce(F.sum("same").over(below), F.lit(0)) + (F.col("same") - F.col("posts")) / 2))
    by_label = counts.join(ranks, ["predictor", "value"]).groupBy("predictor", "posts", "label").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("rank")).alias("sum"),
        F.sum(F.col("n") * F.col("rank") * F.col("rank")).alias("squares"))
    tests = by_label.groupBy("predictor", "posts").agg(
        (F.count("*") - 1).cast("int").alias("df"),
        F.try_divide(F.sum(F.col("sum") * F.col("sum") / F.col("n")), F.sum("squares")).alias("ratio"))
    tests = tests.withColumn("effect", F.when(F.col("df") > 0, F.col("ratio")))

    @F.pandas_udf("double")
    def upper_tail(statistic: pd.Series, df: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(x) else chi_square_upper_tail(x, k) for x, k in zip(statistic, df)], dtype=float)

    statistic = (F.col("posts") - 1) * F.col("effect")
    return tests.select("predictor", "posts", "effect", statistic.alias("statistic"), "df",
                        F.when(statistic.isNotNull(), upper_tail(statistic, F.col("df"))).alias("p_value"))
