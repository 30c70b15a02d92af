"""Reports that set labels against each other: words, negations and predictors."""

from __future__ import annotations

import pytest

from textlens.operators import profiles, sentiment, terms, text
from textlens.plans.sentiment import predictor_tests_by_label


def test_contrast_example(spark):
    tokens = [(k, label, "sad" if k < n else f"other{k % 7}") for label, n in (("a", 30), ("b", 10)) for k in range(1000)]
    found = terms.label_contrasts(spark.createDataFrame(tokens, "post_id bigint, label string, word string")).collect()
    row = next(r for r in found if r.word == "sad")
    assert (row.label_a, row.label_b, row.leans_to, row.n_a, row.n_b, row["rank"]) == ("a", "b", "a", 30, 10, 1)
    assert row.z == pytest.approx(3.013349, abs=1e-6)


def test_only_the_next_word_is_negated(spark):
    # Made-up posts.
    posts = spark.createDataFrame([
        (1, "I am not happy about all this", "a"), (2, "DON\u2019T happy days come for us", "a"),
        (3, "not very happy about all this", "b"), (4, "happy days are here again", "b"),
        (5, "nothing scored stands in here, not", "b"), (6, "' ' ' ' ' '", None)],
        "post_id bigint, statement string, status string")
    stop_words = spark.createDataFrame([("not",), ("about",)], "word string")
    scores = spark.createDataFrame([("happy", 3), ("not", -1)], "word string, value int")
    found = sentiment.negation_effect(text.clean_posts(posts), stop_words, scores).collect()
    assert {tuple(r) for r in found} == {("a", 2, 2, 2, 3.0, -3.0), ("b", 3, 2, 0, 2.0, 2.0), (None, 1, 0, 0, 0.0, 0.0)}


def test_rank_test_example_and_undefined_cases(spark):
    rows = [("a", 1, 5), ("a", 1, 5), ("a", 2, 5), ("b", 2, 5), ("b", 3, 5), ("b", 3, 5), (None, 9, 9)]
    features = spark.createDataFrame(rows, "label string, x bigint, same bigint")
    found = {r.predictor: r for r in profiles.predictor_tests(features, ["x", "same"]).collect()}
    x = found["x"]
    assert (x.posts, x.df) == (6, 1)
    assert (x.effect, x.statistic, x.p_value) == pytest.approx((0.666667, 3.333333, 0.067889), abs=1e-6)
    assert tuple(found["same"])[1:] == (6, None, None, 1, None)
    alone = profiles.predictor_tests(features.where("label = 'a'"), ["x"]).first()
    assert tuple(alone)[1:] == (3, None, None, 0, None)


def test_a_predictor_and_its_logarithm_are_equally_strong(spark, data_root):
    found = {r.predictor: tuple(r)[1:] for r in predictor_tests_by_label(spark, f"{data_root}/sf0.001").collect()}
    assert len(found) == 16
    assert found["afinn_score"] == pytest.approx(found["log_afinn"])
    assert all(0 <= effect <= 1 and 0 <= p <= 1 for _, effect, _, _, p in found.values() if effect is not None)
