"""Classifier evaluation from ``(model, prediction, label)`` rows.

Spark reduces the scored rows to class-by-class counts per model (a partial
aggregation, so the shuffle carries at most classes² rows per task and model);
every metric derives from those counts. Distribution tails and quantiles are
computed in a pandas UDF over the per-model totals, one row per model.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.functions import stats


def distinct_scored(scored: DataFrame) -> DataFrame:
    """One row per (model, post_id) with a known label.

    Repeated rows of one (model, post_id) are exact copies, so keeping any one
    is exact.
    """
    return (scored.dropDuplicates(["model", "post_id"])
            .where(F.col("label").isNotNull())
            .select("model", "post_id", "prediction", "label"))


def _classes(rows: DataFrame) -> DataFrame:
    preds = rows.select("model", F.col("prediction").alias("class"))
    actual = rows.select("model", F.col("label").alias("class"))
    return preds.union(actual).distinct()


def confusion_counts(rows: DataFrame) -> DataFrame:
    """``model, predicted, actual, count`` over each model's class grid, zeros
    included. The grid is the model's classes paired with themselves by an
    equi-join on model: classes² rows per model, exactly the output size."""
    counts = rows.groupBy("model", F.col("prediction").alias("predicted"),
                          F.col("label").alias("actual")).agg(F.count(F.lit(1)).alias("n"))
    classes = _classes(rows)
    grid = (classes.withColumnRenamed("class", "predicted")
            .join(classes.withColumnRenamed("class", "actual"), "model"))
    full = grid.join(counts, ["model", "predicted", "actual"], "left")
    return full.select("model", "predicted", "actual",
                       F.coalesce("n", F.lit(0)).cast("bigint").alias("count"))


def confusion_table(counts: DataFrame, labels) -> DataFrame:
    """Wide confusion matrix: a row per model and predicted class, a column per
    given actual label (named lower case, spaces as underscores)."""
    names = {lab: lab.lower().replace(" ", "_") for lab in labels}
    wide = (counts.groupBy("model", "predicted").pivot("actual", list(labels))
            .agg(F.sum("count")))
    return wide.select("model", "predicted",
                       *[F.coalesce(F.col(f"`{lab}`"), F.lit(0)).cast("bigint").alias(names[lab])
                         for lab in labels])


def _margins(counts: DataFrame) -> DataFrame:
    """Per model and class: TP, predicted total, actual total."""
    pred = counts.groupBy("model", F.col("predicted").alias("class")).agg(
        F.sum("count").alias("pred_total"))
    act = counts.groupBy("model", F.col("actual").alias("class")).agg(
        F.sum("count").alias("actual_total"))
    tp = counts.where(F.col("predicted") == F.col("actual")).select(
        "model", F.col("predicted").alias("class"), F.col("count").alias("tp"))
    return pred.join(act, ["model", "class"]).join(tp, ["model", "class"])


def model_totals(counts: DataFrame) -> DataFrame:
    """``model, n, correct, pe, nir_count, k`` from confusion counts."""
    m = _margins(counts)
    return m.groupBy("model").agg(
        F.sum("pred_total").cast("bigint").alias("n"),
        F.sum("tp").cast("bigint").alias("correct"),
        F.sum(F.col("pred_total").cast("double") * F.col("actual_total")).alias("_pp"),
        F.max("actual_total").cast("bigint").alias("nir_count"),
        F.count(F.lit(1)).alias("k"),
    ).withColumn("pe", F.try_divide(F.col("_pp"), F.col("n").cast("double") * F.col("n")))


def accuracy_kappa(counts: DataFrame) -> DataFrame:
    """``model, n, correct, accuracy, kappa``; kappa is null when pe = 1."""
    t = model_totals(counts)
    acc = F.try_divide(F.col("correct").cast("double"), F.col("n"))
    kappa = F.when(F.col("pe") != 1.0, F.try_divide(acc - F.col("pe"), 1.0 - F.col("pe")))
    return t.select("model", "n", "correct", acc.alias("accuracy"), kappa.alias("kappa"))


@F.pandas_udf(T.StructType([T.StructField("lower", T.DoubleType()),
                            T.StructField("upper", T.DoubleType())]))
def _interval(correct: pd.Series, n: pd.Series) -> pd.DataFrame:
    bounds = [stats.clopper_pearson(int(x), int(m)) if m > 0 else (None, None)
              for x, m in zip(correct, n)]
    return pd.DataFrame(bounds, columns=["lower", "upper"])


def accuracy_interval(counts: DataFrame) -> DataFrame:
    """``model, n, correct, lower, upper``: exact 95% Clopper-Pearson bounds."""
    t = model_totals(counts).select("model", "n", "correct")
    return t.withColumn("_ci", _interval("correct", "n")).select(
        "model", "n", "correct", F.col("_ci.lower").alias("lower"),
        F.col("_ci.upper").alias("upper"))


def evaluation_report(counts: DataFrame) -> DataFrame:
    """``model, n, correct, accuracy, accuracy_lower, accuracy_upper, kappa``."""
    ak = accuracy_kappa(counts)
    ci = accuracy_interval(counts).select("model", "lower", "upper")
    return ak.join(ci, "model").select(
        "model", "n", "correct", "accuracy", F.col("lower").alias("accuracy_lower"),
        F.col("upper").alias("accuracy_upper"), "kappa")


def metrics_summary(counts: DataFrame) -> DataFrame:
    """Long ``model, metric, value``: accuracy, its bounds and kappa."""
    wide = evaluation_report(counts)
    return wide.unpivot(["model"], ["accuracy", "accuracy_lower", "accuracy_upper", "kappa"],
                        "metric", "value")


def class_metrics(counts: DataFrame) -> DataFrame:
    """One-against-rest quality per model and class; zero denominators give null."""
    m = _margins(counts)
    n = F.sum("pred_total").over(Window.partitionBy("model"))
    m = m.withColumn("_n", n)
    tp = F.col("tp").cast("double")
    fn = F.col("actual_total") - F.col("tp")
    fp = F.col("pred_total") - F.col("tp")
    tn = F.col("_n") - F.col("tp") - fn - fp
    sens = F.try_divide(tp, tp + fn)
    spec = F.try_divide(tn.cast("double"), tn + fp)
    ppv = F.try_divide(tp, tp + fp)
    npv = F.try_divide(tn.cast("double"), tn + fn)
    out = m.select(
        "model", "class", sens.alias("sensitivity"), spec.alias("specificity"),
        ppv.alias("ppv"), npv.alias("npv"),
        F.try_divide((tp + fn), F.col("_n")).alias("prevalence"),
        F.try_divide(tp, F.col("_n")).alias("detection_rate"),
        F.try_divide((tp + fp), F.col("_n")).alias("detection_prevalence"))
    out = out.withColumn("balanced_accuracy", (F.col("sensitivity") + F.col("specificity")) / 2)
    f1 = F.try_divide(2 * F.col("ppv") * F.col("sensitivity"), F.col("ppv") + F.col("sensitivity"))
    return out.withColumn("f1", f1)


@F.pandas_udf(T.DoubleType())
def _binom_tail(x: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
    return pd.Series([stats.binomial_upper_tail(int(a), int(b), float(c)) if b > 0 else None
                      for a, b, c in zip(x, n, p)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _chi2_tail(stat: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([stats.chi_square_upper_tail(float(s), float(d))
                      if pd.notna(s) and d > 0 else None for s, d in zip(stat, df)],
                     dtype="float64")


def baseline_tests(counts: DataFrame) -> DataFrame:
    """No-information rate with its p-value, and the symmetry (McNemar) test.

    The symmetry statistic pairs each cell with its transpose (an equi-join of
    the class grid on itself, k² rows per model) and sums over pairs i < j.
    With two classes and unequal off-diagonal cells the numerator is
    (|difference| - 1)². A zero pair denominator makes the statistic null.
    """
    t = model_totals(counts)
    nir = F.col("nir_count") / F.col("n")
    t = t.select("model", "n", "correct", "k", nir.alias("nir"))
    a = counts.alias("a")
    b = counts.alias("b")
    pairs = a.join(b, (F.col("a.model") == F.col("b.model"))
                   & (F.col("a.predicted") == F.col("b.actual"))
                   & (F.col("a.actual") == F.col("b.predicted"))
                   & (F.col("a.predicted") < F.col("a.actual")))
    pairs = pairs.select(F.col("a.model").alias("model"), F.col("a.count").alias("cij"),
                         F.col("b.count").alias("cji"))
    pairs = pairs.join(t.select("model", "k"), "model")
    diff = F.abs(F.col("cij") - F.col("cji")).cast("double")
    num = F.when((F.col("k") == 2) & (diff > 0), (diff - 1) * (diff - 1)).otherwise(diff * diff)
    den = (F.col("cij") + F.col("cji")).cast("double")
    sym = pairs.groupBy("model").agg(
        F.sum(F.try_divide(num, den)).alias("_s"),
        F.count_if(den == 0).alias("_zero"))
    out = t.join(sym, "model", "left")
    df = (F.col("k") * (F.col("k") - 1) / 2).cast("int")
    symmetry = F.when(F.col("_zero") == 0, F.col("_s"))
    out = out.select("model", "nir", _binom_tail("correct", "n", "nir").alias("nir_p_value"),
                     symmetry.alias("symmetry"), df.alias("symmetry_df"))
    return out.withColumn(
        "symmetry_p_value",
        F.when(F.col("symmetry").isNotNull(), _chi2_tail("symmetry", "symmetry_df")))


def paired_tests(rows: DataFrame) -> DataFrame:
    """Is one of two models right significantly more often on the posts both scored?

    One row per pair of models that share a post, with the number of posts by who
    was right and the exact two-sided p-value of "both are right equally often".
    Posts meet once per pair of models, never with each other.
    """
    right = rows.select("post_id", "model", F.col("prediction").eqNullSafe(F.col("label")).alias("right"))
    a = right.select("post_id", F.col("model").alias("model_a"), F.col("right").alias("a"))
    b = right.select("post_id", F.col("model").alias("model_b"), F.col("right").alias("b"))
    both = a.join(b, "post_id").where("model_a < model_b")
    is_a, is_b = F.col("a"), F.col("b")
    counts = both.groupBy("model_a", "model_b").agg(
        F.count("*").alias("posts"), F.count_if(is_a & is_b).alias("both_right"),
        F.count_if(is_a & ~is_b).alias("only_a_right"), F.count_if(is_b & ~is_a).alias("only_b_right"),
        F.count_if(~is_a & ~is_b).alias("both_wrong"))
    larger = F.greatest("only_a_right", "only_b_right")
    tail = _binom_tail(larger, F.col("only_a_right") + F.col("only_b_right"), F.lit(0.5))
    return counts.withColumn("p_value", F.least(F.lit(1.0), F.coalesce(2 * tail, F.lit(1.0))))
