"""A seven-post corpus with every cleaning rule in it, worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textlens.functions.text import keep_letters, strip_mentions_hashtags, word_count
from textlens.operators import profiles, sentiment, terms, text

STOP = ["a", "again", "and", "is", "it", "the", "what", "with"]
NOISE = ("dont",)
SCORES = [("sad", -2), ("tired", -1), ("panic", -4), ("attack", -1), ("happy", 3), ("good", 2)]

# Invented posts for the test; the handle and URL are made up.
POSTS = [
    (0, "I’m SAD, sad and tired today http://x.co/a @josé_x #blue", "low"),
    (1, "Panic attack again; dont sleep, panic attack!", "low"),
    (2, "Happy 'sunny' day with good friends today", "high"),
    (3, "it is what it is", "high"),
    (4, "far too short 123 456", "high"),
    (5, None, "low"),
    (6, "Awwww café tables near the river", "high"),
]


@pytest.fixture(scope="module")
def corpus(spark):
    posts = spark.createDataFrame(POSTS, "post_id bigint, statement string, status string")
    stop = spark.createDataFrame([(w, "test") for w in STOP], "word string, lexicon string")
    clean = text.clean_posts(posts)
    tokens = text.tokenize_posts(clean, stop, NOISE)
    bigrams = text.clean_bigrams(clean, stop)
    return posts, stop, clean, tokens, bigrams


def test_cleaning(corpus):
    posts, _, _, _, _ = corpus
    rows = {r.post_id: (r.text, r.word_count) for r in text.with_clean_text(posts).collect()}
    assert rows[0] == ("i'm sad sad and tired today", 6)
    assert rows[1] == ("panic attack again dont sleep panic attack", 7)
    assert rows[2] == ("happy 'sunny' day with good friends today", 7)
    assert rows[3] == ("it is what it is", 5)
    assert rows[4] == ("far too short", 3)
    assert rows[5] == (None, None)
    assert rows[6] == ("a caf tables near the river", 6)


def test_short_and_null_posts_are_quarantined(corpus):
    posts, _, clean, _, _ = corpus
    assert sorted(r.post_id for r in clean.collect()) == [0, 1, 2, 3, 6]
    rejected = {r.post_id: (r.reason, r.word_count) for r in text.rejected_posts(posts).collect()}
    assert rejected == {4: ("short", 3), 5: ("null", None)}


def _per_post(df, col):
    out = {}
    for r in df.orderBy("post_id", "position").collect():
        out.setdefault(r.post_id, []).append(r[col])
    return out


def test_tokens(corpus):
    tokens = _per_post(corpus[3], "word")
    assert tokens == {0: ["sad", "sad", "tired", "today"],
                      1: ["panic", "attack", "sleep", "panic", "attack"],
                      2: ["happy", "sunny", "day", "good", "friends", "today"],
                      6: ["caf", "tables", "near", "river"]}


def test_bigrams_ignore_noise_list(corpus):
    pairs = _per_post(corpus[4], "bigram")
    assert pairs == {0: ["sad sad", "tired today"],
                     1: ["panic attack", "dont sleep", "sleep panic", "panic attack"],
                     2: ["happy sunny", "sunny day", "good friends", "friends today"],
                     6: ["caf tables", "tables near"]}


def test_empty_text_rejected_as_empty(spark):
    posts = spark.createDataFrame([(1, "123 !!", "x"), (2, "   ", "x")],
                                  "post_id bigint, statement string, status string")
    reasons = {r.post_id: (r.reason, r.word_count) for r in text.rejected_posts(posts).collect()}
    assert reasons == {1: ("empty", 0), 2: ("empty", 0)}


@pytest.fixture(scope="module")
def features(spark, corpus):
    _, stop, clean, _, _ = corpus
    scores = spark.createDataFrame(SCORES, "word string, value int")
    polarity = spark.createDataFrame(
        [(w, "positive" if v > 0 else "negative") for w, v in SCORES],
        "word string, sentiment string")
    # panic is listed twice under fear on purpose: repeats must count once.
    emotion = spark.createDataFrame([("panic", "fear"), ("panic", "fear"), ("attack", "fear"),
                                     ("attack", "anger")], "word string, sentiment string")
    profile = sentiment.word_profile(scores, polarity, emotion)
    return sentiment.sentiment_features(clean, stop, profile)


def test_sentiment_features(features):
    rows = {r.post_id: r for r in features.collect()}
    assert sorted(rows) == [0, 1, 2, 3, 6]
    assert {k: r.afinn_score for k, r in rows.items()} == {0: -5, 1: -10, 2: 5, 3: 0, 6: 0}
    assert rows[0].log_afinn == pytest.approx(-math.log(6))
    assert rows[1].log_afinn == pytest.approx(-2.397895, abs=1e-6)
    assert rows[3].log_afinn == 0.0
    assert {k: r.bing_net for k, r in rows.items()} == {0: -3, 1: -4, 2: 2, 3: 0, 6: 0}
    assert (rows[1].nrc_fear, rows[1].nrc_anger) == (4, 2)
    assert rows[3].word_count == 5
    for r in rows.values():
        assert all(v is not None for k, v in r.asDict().items() if k != "label")


def test_bands_and_means(features):
    bands = {(r.label, r.band): r.posts
             for r in profiles.band_counts(features, "afinn_score").collect()}
    assert bands == {("low", "-10 to -5"): 1, ("low", "<= -10"): 1, ("high", "2 to 5"): 1,
                     ("high", "-2 to 0"): 2}
    means = {r.label: r.mean_afinn
             for r in profiles.mean_by_label(features, "afinn_score", "mean_afinn").collect()}
    assert means["low"] == pytest.approx(-7.5)
    assert means["high"] == pytest.approx(5 / 3)


def test_label_tfidf(corpus):
    weights = {(r.label, r.word): r.tf_idf for r in terms.label_tfidf(corpus[3]).collect()}
    assert weights[("low", "sad")] == pytest.approx(0.154033, abs=1e-6)
    assert weights[("high", "happy")] == pytest.approx(0.069315, abs=1e-6)
    assert weights[("low", "today")] == 0.0
    assert weights[("high", "today")] == 0.0


def test_distinctive_terms_keep_ties(corpus):
    top = terms.distinctive_terms(corpus[3], k=1)
    per_label = {r.label: r["count"] for r in top.groupBy("label").count().collect()}
    assert per_label == {"low": 3, "high": 9}


def test_top_terms_keep_ties_and_post_tfidf(corpus):
    tokens = corpus[3]
    vocab = terms.top_terms(tokens, 1)
    assert sorted(r.word for r in vocab.collect()) == ["attack", "panic", "sad", "today"]
    weighted = terms.post_tfidf(tokens, vocab)
    assert weighted.select(F.count_distinct("post_id")).first()[0] == 3
    got = {(r.post_id, r.word): r.tf_idf for r in weighted.collect()}
    assert got[(0, "sad")] == pytest.approx(0.732408, abs=1e-6)
    sums = weighted.groupBy("post_id").agg(F.sum("tf").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in sums)


def test_word_cloud_falls_back_below_min_freq(corpus):
    cloud = terms.word_cloud_terms(corpus[3], max_words=2, min_freq=3)
    rows = {(r.label, r.position): (r.word, r.n) for r in cloud.collect()}
    assert rows[("low", 1)] == ("attack", 2)
    assert rows[("low", 2)] == ("panic", 2)
    assert rows[("high", 1)] == ("caf", 1)


def test_one_pass_mentions_and_tags_equal_two_passes(spark):
    # Made-up strings where signs touch each other, words and non-ASCII letters.
    texts = ["#@abc", "@#abc", "a@b#c", "#ab@cd", "@foo#bar", "x#y@z w", "@@a", "##a",
             "a#", "@", "é@ü#ß end", "@_x#1 #-y", "mail@host.com #tag!", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    two = F.regexp_replace(F.regexp_replace("s", r"(?U)@\w+", " "), r"(?U)#\w+", " ")
    rows = df.select(two.alias("two"), strip_mentions_hashtags("s").alias("one")).collect()
    assert [r.one for r in rows] == [r.two for r in rows]


def test_gaps_between_words_take_one_pass(spark):
    texts = {"a  b": "a b", " a\t\nb\u00a0": "a b", "a-b": "a b", "a - 'b'": "a 'b'", "a\tb c": "a b c", "é1": "", "\U0001f600a": "a"}
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", keep_letters("text").alias("clean"))
    found = {r.text: (r.clean, r.n) for r in df.withColumn("n", word_count("clean")).collect()}
    assert found == {text: (clean, len(clean.split())) for text, clean in texts.items()}
    assert str(keep_letters("text")).count("regexp_replace") == 1
