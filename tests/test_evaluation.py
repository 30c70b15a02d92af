"""Evaluation from a hand-made confusion matrix, plus the awkward cases."""

from __future__ import annotations

import pytest
from textlens.operators import evaluation as ev
from textlens.operators import probabilities

# Rows: predicted class; columns: actual a, b, c.
MATRIX = {"a": (5, 1, 0), "b": (2, 6, 1), "c": (1, 0, 4)}


def _scored(spark, matrix=MATRIX, model="m", classes=("a", "b", "c")):
    rows, pid = [], 0
    for pred, counts in matrix.items():
        for actual, n in zip(classes, counts):
            for _ in range(n):
                rows.append((pid, model, pred, actual))
                pid += 1
    return spark.createDataFrame(rows, "post_id bigint, model string, prediction string, "
                                       "label string")


@pytest.fixture(scope="module")
def counts(spark):
    return ev.confusion_counts(ev.distinct_scored(_scored(spark)))


def test_confusion_counts_include_zero_cells(counts):
    got = {(r.predicted, r.actual): r["count"] for r in counts.collect()}
    assert len(got) == 9 and got[("a", "c")] == 0 and got[("b", "b")] == 6
    assert sum(got.values()) == 20


def test_accuracy_kappa_and_interval(counts):
    r = ev.evaluation_report(counts).first()
    assert (r.n, r.correct) == (20, 15)
    assert r.accuracy == pytest.approx(0.75)
    assert r.kappa == pytest.approx(0.621212, abs=1e-6)
    assert r.accuracy_lower == pytest.approx(0.508954, abs=1e-6)
    assert r.accuracy_upper == pytest.approx(0.913429, abs=1e-6)
    summary = {x.metric: x.value for x in ev.metrics_summary(counts).collect()}
    assert set(summary) == {"accuracy", "accuracy_lower", "accuracy_upper", "kappa"}


def test_class_metrics(counts):
    rows = {r["class"]: r for r in ev.class_metrics(counts).collect()}
    assert [rows[c].sensitivity for c in "abc"] == pytest.approx([0.625, 0.857143, 0.8], abs=1e-6)
    assert [rows[c].specificity for c in "abc"] == pytest.approx([0.916667, 0.769231, 0.933333],
                                                                 abs=1e-6)
    a = rows["a"]
    assert a.ppv == pytest.approx(5 / 6)
    assert a.prevalence == pytest.approx(8 / 20)
    assert a.f1 == pytest.approx(2 * (5 / 6) * 0.625 / (5 / 6 + 0.625))


def test_baseline_tests(counts):
    r = ev.baseline_tests(counts).first()
    assert r.nir == pytest.approx(0.4)
    assert r.nir_p_value == pytest.approx(0.001612, abs=1e-6)
    assert r.symmetry == pytest.approx(2.333333, abs=1e-6)
    assert r.symmetry_df == 3
    assert r.symmetry_p_value == pytest.approx(0.506165, abs=1e-6)


def test_repeated_rows_count_once_and_null_labels_drop(spark):
    df = _scored(spark, {"a": (2, 1), "b": (0, 1)}, classes=("a", "b"))
    extra = spark.createDataFrame([(0, "m", "a", "a"), (99, "m", "a", None)],
                                  "post_id bigint, model string, prediction string, label string")
    counts = ev.confusion_counts(ev.distinct_scored(df.unionByName(extra)))
    assert sum(r["count"] for r in counts.collect()) == 4


def test_never_predicted_class_and_two_class_symmetry(spark):
    counts = ev.confusion_counts(ev.distinct_scored(
        _scored(spark, {"a": (3, 4)}, classes=("a", "b"))))
    rows = {r["class"]: r for r in ev.class_metrics(counts).collect()}
    assert rows["b"].sensitivity == 0.0 and rows["b"].ppv is None and rows["b"].f1 is None
    r = ev.baseline_tests(counts).first()
    assert r.symmetry == pytest.approx((4 - 0 - 1) ** 2 / 4)


def test_all_correct_and_single_class(spark):
    counts = ev.confusion_counts(ev.distinct_scored(_scored(spark, {"a": (4,)}, classes=("a",))))
    r = ev.evaluation_report(counts).first()
    assert (r.accuracy, r.accuracy_upper, r.kappa) == (1.0, 1.0, None)
    assert r.accuracy_lower == pytest.approx(0.025 ** (1 / 4))
    b = ev.baseline_tests(counts).first()
    assert b.nir == 1.0 and b.nir_p_value == pytest.approx(1.0)


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "post_id bigint, model string, prediction string, "
                                      "label string")
    counts = ev.confusion_counts(ev.distinct_scored(empty))
    assert counts.count() == 0
    assert ev.evaluation_report(counts).count() == 0


def test_paired_test_is_exact(spark):
    right = [(k, "a", "x", "x") for k in range(3)] + [(k, "b", "y", "x") for k in range(3)]
    wrong = [(k, "a", "y", "x") for k in range(3, 15)] + [(k, "b", "x", "x") for k in range(3, 15)]
    rows = spark.createDataFrame(right + wrong, "post_id bigint, model string, prediction string, label string")
    found = ev.paired_tests(rows).collect()
    assert [tuple(r)[:7] for r in found] == [("a", "b", 15, 0, 3, 12, 0)]
    assert found[0].p_value == pytest.approx(0.03515625, rel=1e-12)


def test_equal_probabilities_count_half_in_the_area(spark):
    rows = spark.createDataFrame([("m", "c", p, y) for p, y in ((0.9, 1), (0.4, 1), (0.4, 0), (0.1, 0))]
                                 + [("m", "d", 1.0, 1), ("m", "d", 0.0, 1)],
                                 "model string, class string, probability double, is_class int")
    curve = {(r["class"], r.threshold): r for r in probabilities.roc_curve(rows).collect()}
    assert {r.auc for k, r in curve.items() if k[0] == "c"} == {0.875}
    assert (curve["c", 0.4].true_positives, curve["c", 0.4].false_positives) == (2, 1)
    assert curve["d", 0.0].sensitivity == 1 and curve["d", 0.0].auc is None
