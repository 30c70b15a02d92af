"""How good predicted class probabilities are: calibration and ROC curves.

Both take ``model, class, probability, is_class`` rows from :func:`judged`, each
saying how likely a model found a class for a post and whether it was right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.session import write_table

#: Thresholds are dealt by their log odds in steps of 1/64, so that even
#: probabilities crowded near 0 or 1 spread over many groups.
ODDS_STEPS = 64
EDGE_STEP = 1_000_000


def _labelled(probabilities: DataFrame, scored: DataFrame) -> DataFrame:
    rows = (probabilities.where(F.col("probability").between(0.0, 1.0))
            .dropDuplicates(["post_id", "model", "class"]))
    return rows.join(scored.select("post_id", "model", "label"), ["post_id", "model"])


def judged(probabilities: DataFrame, scored: DataFrame) -> DataFrame:
    """``model, class, probability, is_class``, one row per post, model and class.

    ``scored`` has one labelled row per post and model. Probabilities without such
    a row, or that are null, NaN or outside 0 to 1, are dropped.
    """
    return (_labelled(probabilities, scored)
            .select("model", "class", "probability",
                    (F.col("label") == F.col("class")).cast("int").alias("is_class")))


def calibration(rows: DataFrame, bins: int = 10) -> DataFrame:
    """``model, class, bin, n, mean_probability, observed_share``.

    Equally wide bins, numbered from 1 and closed on the right; the first also
    holds 0. Bins without rows are left out.
    """
    above = [F.when(F.col("probability") > k / bins, 1).otherwise(0) for k in range(1, bins)]
    return (rows.groupBy("model", "class", sum(above, F.lit(1)).alias("bin"))
            .agg(F.count("*").alias("n"), F.avg("probability").alias("mean_probability"),
                 F.avg("is_class").alias("observed_share")))


def _odds_step():
    p = F.col("probability")
    return (F.when(p <= 0, -EDGE_STEP).when(p >= 1, EDGE_STEP)
            .otherwise(F.floor(F.log(p / (1 - p)) * ODDS_STEPS).cast("int")))


def roc_curve(rows: DataFrame) -> DataFrame:
    """One row per model, class and distinct probability, with the area under the curve.

    Columns ``model, class, threshold, true_positives, false_positives,
    sensitivity, false_positive_rate, auc``. Equal probabilities of a positive and
    a negative count half in ``auc``. Without positives or without negatives, the
    ratios that need them are null.

    Running totals are taken over groups of neighbouring thresholds first, then
    within each group, so no task orders all probabilities of a class.
    """
    counts = write_table(
        rows.groupBy("model", "class", "probability").agg(
            F.sum("is_class").alias("pos"), F.sum(1 - F.col("is_class")).alias("neg"))
        .withColumn("step", _odds_step()), "roc_counts")
    whole = Window.partitionBy("model", "class")
    higher = whole.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = (counts.groupBy("model", "class", "step").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
             .select("model", "class", "step",
                     F.coalesce(F.sum("p").over(higher), F.lit(0)).alias("pos_above"),
                     F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("neg_above"),
                     F.sum("p").over(whole).alias("all_pos"), F.sum("n").over(whole).alias("all_neg")))
    within = Window.partitionBy("model", "class", "step").orderBy(F.desc("probability"))
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = write_table(
        counts.join(steps, ["model", "class", "step"])
        .withColumn("true_positives", F.col("pos_above") + F.sum("pos").over(so_far))
        .withColumn("false_positives", F.col("neg_above") + F.sum("neg").over(so_far)), "roc_curve")
    beaten = F.col("all_neg") - F.col("false_positives") + F.col("neg") / 2
    pairs = F.first("all_pos").cast("double") * F.first("all_neg")
    areas = curve.groupBy("model", "class").agg(
        F.try_divide(F.sum(F.col("pos") * beaten), pairs).alias("auc"))
    return curve.join(areas, ["model", "class"]).select(
        "model", "class", F.col("probability").alias("threshold"), "true_positives", "false_positives",
        F.try_divide("true_positives", "all_pos").alias("sensitivity"),
        F.try_divide("false_positives", "all_neg").alias("false_positive_rate"), "auc")


def suspect_labels(probabilities: DataFrame, scored: DataFrame) -> DataFrame:
    """Posts whose label a model doubts, with the class it suggests instead.

    A class's threshold is its mean probability over the posts labelled with it. A post
    is suspect if another class is more probable than its label and reaches its own
    threshold. The most probable such class is suggested, ties going to the first by
    name. Posts without a probability for their own label are left out.
    """
    rows = _labelled(probabilities, scored)
    own = F.col("class") == F.col("label")
    thresholds = rows.where(own).groupBy("model", "class").agg(F.avg("probability").alias("threshold"))
    other = ~own & (F.col("probability") >= F.col("threshold") - 1e-9)
    best = F.min(F.when(other, F.struct((-F.col("probability")).alias("negative"), "class", "threshold")))
    posts = rows.join(thresholds, ["model", "class"], "left").groupBy("model", "post_id", "label").agg(
        best.alias("best"), F.max(F.when(own, F.col("probability"))).alias("label_probability"))
    return (posts.withColumn("suggested_probability", -F.col("best.negative"))
            .where("suggested_probability > label_probability")
            .select("model", "post_id", "label", F.col("best.class").alias("suggested"), "suggested_probability",
                    "label_probability", F.col("best.threshold").alias("threshold")))
