"""Jobs that evaluate stored model predictions (the ``scored_posts`` table).

Each reduces the scored rows to per-model confusion counts first; every
report is then computed from those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import evaluation as ops
from textlens.operators import probabilities
from textlens.sources.tables import read_class_probabilities, read_scored_posts

# The seven labels shown as columns of the wide confusion table.
CONFUSION_COLUMNS = ("Normal", "Depression", "Suicidal", "Anxiety", "Bipolar", "Stress",
                     "Personality disorder")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.confusion_counts(ops.distinct_scored(read_scored_posts(spark, data_dir)))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir)


def confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.confusion_table(_counts(spark, data_dir), CONFUSION_COLUMNS)


def accuracy_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.accuracy_kappa(_counts(spark, data_dir))


def accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.accuracy_interval(_counts(spark, data_dir))


def evaluate_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.evaluation_report(_counts(spark, data_dir))


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.metrics_summary(_counts(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.class_metrics(_counts(spark, data_dir))


def baseline_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.baseline_tests(_counts(spark, data_dir))


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.paired_tests(ops.distinct_scored(read_scored_posts(spark, data_dir)))


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return probabilities.judged(read_class_probabilities(spark, data_dir),
                                ops.distinct_scored(read_scored_posts(spark, data_dir)))


def calibration_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class probabilities beside how often the class really occurs."""
    return probabilities.calibration(_judged(spark, data_dir))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A worklist for relabelling: posts of which a model is confident otherwise."""
    return probabilities.suspect_labels(read_class_probabilities(spark, data_dir),
                                        ops.distinct_scored(read_scored_posts(spark, data_dir)))


def roc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ROC curve of each class against the rest, per model."""
    return probabilities.roc_curve(_judged(spark, data_dir))


_COUNTS_CTE = """
rows AS (SELECT DISTINCT ON (model, post_id) model, post_id, prediction, label
         FROM scored_posts WHERE label IS NOT NULL),
classes AS (SELECT DISTINCT model, prediction AS class FROM rows
            UNION SELECT DISTINCT model, label FROM rows),
cells AS (SELECT model, prediction AS predicted, label AS actual, count(*) AS n
          FROM rows GROUP BY ALL),
counts AS (
  SELECT p.model, p.class AS predicted, a.class AS actual, coalesce(c.n, 0) AS count
  FROM classes p JOIN classes a ON p.model = a.model
  LEFT JOIN cells c ON c.model = p.model AND c.predicted = p.class AND c.actual = a.class
),
margins AS (
  SELECT model, class,
         (SELECT sum(count) FROM counts c WHERE c.model = k.model AND c.predicted = k.class) AS pred_total,
         (SELECT sum(count) FROM counts c WHERE c.model = k.model AND c.actual = k.class) AS actual_total,
         (SELECT sum(count) FROM counts c WHERE c.model = k.model AND c.actual = k.class
                                           AND c.predicted = k.class) AS tp
  FROM classes k
)"""

CONFUSION_COUNTS_SQL = f"WITH {_COUNTS_CTE} SELECT * FROM counts"

CONFUSION_TABLE_SQL = f"""WITH {_COUNTS_CTE}
SELECT model, predicted,
       {", ".join(f"sum(count) FILTER (WHERE actual = '{c}')::BIGINT AS {c.lower().replace(' ', '_')}"
                  for c in CONFUSION_COLUMNS)}
FROM counts GROUP BY model, predicted"""

ACCURACY_KAPPA_SQL = f"""WITH {_COUNTS_CTE},
t AS (SELECT model, sum(pred_total)::BIGINT AS n, sum(tp)::BIGINT AS correct,
             sum(pred_total * actual_total)::DOUBLE / (sum(pred_total)::DOUBLE ^ 2) AS pe
      FROM margins GROUP BY model)
SELECT model, n, correct, correct / n AS accuracy,
       CASE WHEN pe <> 1 THEN (correct / n - pe) / (1 - pe) END AS kappa
FROM t"""

CLASS_METRICS_SQL = f"""WITH {_COUNTS_CTE},
m AS (SELECT model, class, tp::DOUBLE AS tp, (actual_total - tp)::DOUBLE AS fn,
             (pred_total - tp)::DOUBLE AS fp,
             (sum(pred_total) OVER (PARTITION BY model))::DOUBLE AS n FROM margins),
r AS (SELECT model, class, tp, fn, fp, n - tp - fn - fp AS tn, n FROM m),
s AS (
  SELECT model, class,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS ppv,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv,
         CASE WHEN n > 0 THEN (tp + fn) / n END AS prevalence,
         CASE WHEN n > 0 THEN tp / n END AS detection_rate,
         CASE WHEN n > 0 THEN (tp + fp) / n END AS detection_prevalence
  FROM r)
SELECT *, (sensitivity + specificity) / 2 AS balanced_accuracy,
       CASE WHEN ppv + sensitivity > 0 THEN 2 * ppv * sensitivity / (ppv + sensitivity) END AS f1
FROM s"""

PAIRED_MODEL_TEST_SQL = """
WITH r AS (SELECT DISTINCT ON (model, post_id) model, post_id, prediction = label AS ok
           FROM scored_posts WHERE label IS NOT NULL),
c AS (SELECT a.model AS model_a, b.model AS model_b, count(*) AS posts,
             count(*) FILTER (WHERE a.ok AND b.ok) AS both_right,
             count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a_right,
             count(*) FILTER (WHERE b.ok AND NOT a.ok) AS only_b_right,
             count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS both_wrong
      FROM r a JOIN r b ON a.post_id = b.post_id AND a.model < b.model GROUP BY ALL),
terms AS (SELECT model_a, model_b, only_a_right + only_b_right AS d,
                 unnest(range(0, least(only_a_right, only_b_right) + 1)) AS i FROM c),
tails AS (SELECT model_a, model_b,
                 sum(exp(lgamma(d + 1) - lgamma(i + 1) - lgamma(d - i + 1) - d * ln(2))) AS tail
          FROM (SELECT * FROM terms WHERE d > 0) GROUP BY ALL)
SELECT c.*, least(1.0, coalesce(2 * tail, 1.0))::DOUBLE AS p_value
FROM c LEFT JOIN tails USING (model_a, model_b)"""

_JUDGED_CTE = """
scored AS (SELECT DISTINCT ON (model, post_id) model, post_id, label
           FROM scored_posts WHERE label IS NOT NULL),
judged AS (SELECT p.model, p.class, p.probability, (s.label = p.class)::INTEGER AS is_class
           FROM (SELECT DISTINCT * FROM class_probabilities) p JOIN scored s USING (model, post_id)
           WHERE p.probability BETWEEN 0 AND 1 AND NOT isnan(p.probability))"""

CALIBRATION_BY_CLASS_SQL = f"""WITH {_JUDGED_CTE},
edges AS (SELECT i::INTEGER AS bin, (i - 1) / 10 AS low, i / 10 AS high FROM range(1, 11) t(i))
SELECT model, class, bin, count(*) AS n, avg(probability) AS mean_probability,
       avg(is_class) AS observed_share
FROM judged JOIN edges ON probability <= high AND (probability > low OR (bin = 1 AND probability = 0))
GROUP BY ALL"""

ROC_BY_CLASS_SQL = f"""WITH {_JUDGED_CTE},
t AS (SELECT model, class, probability AS threshold, sum(is_class) AS pos, sum(1 - is_class) AS neg
      FROM judged GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY model, class) AS p, sum(neg) OVER (PARTITION BY model, class) AS n
      FROM t WINDOW w AS (PARTITION BY model, class ORDER BY threshold DESC))
SELECT model, class, threshold, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
       tp / nullif(p, 0) AS sensitivity, fp / nullif(n, 0) AS false_positive_rate,
       sum(pos * (n - fp + neg / 2)) OVER (PARTITION BY model, class) / nullif(p * n, 0) AS auc
FROM c"""

SUSPECT_LABELS_SQL = """
WITH scored AS (SELECT DISTINCT ON (model, post_id) model, post_id, label FROM scored_posts WHERE label IS NOT NULL),
r AS (SELECT model, post_id, label, class, probability FROM (SELECT DISTINCT * FROM class_probabilities)
      JOIN scored USING (model, post_id) WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)),
t AS (SELECT model, class, avg(probability) AS threshold FROM r WHERE class = label GROUP BY ALL)
SELECT r.model, r.post_id, r.label, r.class AS suggested, r.probability AS suggested_probability,
       o.probability AS label_probability, threshold
FROM r JOIN t USING (model, class) JOIN r o ON o.model = r.model AND o.post_id = r.post_id AND o.class = r.label
WHERE r.probability > o.probability AND r.probability >= threshold - 1e-9
QUALIFY row_number() OVER (PARTITION BY r.model, r.post_id ORDER BY r.probability DESC, r.class) = 1"""
