"""Lexicon matching and per-post sentiment features.

The three lexicons are folded into one *word profile*: a row per lexicon word
holding its summed score, its polarity flags and its emotion flags. Tokens then
need a single hash join against that profile (the planner broadcasts it: the
lexicons are fixed-size tables whose size Spark checks against the broadcast
threshold) and one aggregation per post, which combines partially in each task
before the shuffle. No lexicon join fans out rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.text import NOISE_WORDS, is_countable_word, is_negation, signed_log, word_matches

# Emotion categories of the emotion lexicon, in output order.
EMOTIONS = ("anger", "anticipation", "disgust", "fear", "joy", "negative", "positive",
            "sadness", "surprise", "trust")
POLARITIES = ("positive", "negative")

FEATURE_COLUMNS = (
    ("word_count", "int"), ("afinn_score", "bigint"), ("log_afinn", "double"),
    ("bing_positive", "bigint"), ("bing_negative", "bigint"), ("bing_net", "bigint"),
) + tuple((f"nrc_{e}", "bigint") for e in EMOTIONS)
PREDICTORS = tuple(name for name, _ in FEATURE_COLUMNS)


def lexicon_entries(word_scores: DataFrame, polarity_words: DataFrame,
                    emotion_words: DataFrame) -> DataFrame:
    """One distinct long table ``lexicon, word, category, value`` of all three."""
    scored = word_scores.select(F.lit("scored").alias("lexicon"), "word",
                                F.lit(None).cast("string").alias("category"),
                                F.col("value").cast("int").alias("value"))
    polar = polarity_words.select(F.lit("polarity").alias("lexicon"), "word",
                                  F.col("sentiment").alias("category"),
                                  F.lit(None).cast("int").alias("value"))
    emotion = emotion_words.select(F.lit("emotion").alias("lexicon"), "word",
                                   F.col("sentiment").alias("category"),
                                   F.lit(None).cast("int").alias("value"))
    return scored.unionByName(polar).unionByName(emotion).distinct()


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def word_profile(word_scores: DataFrame, polarity_words: DataFrame,
                 emotion_words: DataFrame, emotions=EMOTIONS) -> DataFrame:
    """One row per lexicon word.

    ``afinn_value`` sums the word's scored entries and ``afinn_rows`` counts
    them; ``in_scored``, ``in_polarity`` and ``in_emotion`` say whether the
    word is listed at all; ``pol_positive``/``pol_negative`` and ``emo_<x>``
    are 0/1 flags of the distinct (word, category) entries.
    """
    zeros = {"afinn_value": F.lit(0).cast("bigint"), "afinn_rows": F.lit(0).cast("bigint"),
             "in_polarity": F.lit(0), "in_emotion": F.lit(0),
             **{f"pol_{p}": F.lit(0) for p in POLARITIES},
             **{f"emo_{e}": F.lit(0) for e in emotions}}
    order = list(zeros)

    def rows(df: DataFrame, **cols: Column) -> DataFrame:
        values = {**zeros, **cols}
        return df.select("word", *[values[c].alias(c) for c in order])

    scored = rows(word_scores, afinn_value=F.col("value").cast("bigint"),
                  afinn_rows=F.lit(1).cast("bigint"))
    polar = rows(polarity_words.select("word", "sentiment").distinct(), in_polarity=F.lit(1),
                 **{f"pol_{p}": _flag(F.col("sentiment") == p) for p in POLARITIES})
    emotion = rows(emotion_words.select("word", "sentiment").distinct(), in_emotion=F.lit(1),
                   **{f"emo_{e}": _flag(F.col("sentiment") == e) for e in emotions})
    merged = scored.unionByName(polar).unionByName(emotion)
    aggs = [F.sum("afinn_value").alias("afinn_value"), F.sum("afinn_rows").alias("afinn_rows")]
    aggs += [F.max(c).alias(c) for c in order[2:]]
    return merged.groupBy("word").agg(*aggs)


def post_afinn_score(tokens: DataFrame, word_scores: DataFrame) -> DataFrame:
    """``post_id, label, hits, afinn_score`` for posts with a scored word."""
    scored = word_scores.groupBy("word").agg(F.sum(F.col("value").cast("bigint")).alias("v"),
                                             F.count(F.lit(1)).alias("h"))
    m = tokens.join(scored, "word", "inner")
    return m.groupBy("post_id", "label").agg(F.sum("h").alias("hits"),
                                             F.sum("v").alias("afinn_score"))


def post_polarity_counts(tokens: DataFrame, polarity_words: DataFrame) -> DataFrame:
    """``post_id, label, positive, negative, net`` for posts with a polarity hit."""
    polar = (polarity_words.where(F.col("sentiment").isin(list(POLARITIES)))
             .select("word", "sentiment").distinct()
             .groupBy("word").agg(*[F.max(_flag(F.col("sentiment") == p)).alias(p)
                                    for p in POLARITIES]))
    m = tokens.join(polar, "word", "inner")
    out = m.groupBy("post_id", "label").agg(
        *[F.sum(p).cast("bigint").alias(p) for p in POLARITIES])
    return out.withColumn("net", F.col("positive") - F.col("negative"))


def post_emotion_counts(tokens: DataFrame, emotion_words: DataFrame,
                        emotions=EMOTIONS) -> DataFrame:
    """``post_id, label`` and one count per emotion, for posts with a hit."""
    emo = (emotion_words.where(F.col("sentiment").isin(list(emotions)))
           .select("word", "sentiment").distinct()
           .groupBy("word").agg(*[F.max(_flag(F.col("sentiment") == e)).alias(e)
                                  for e in emotions]))
    m = tokens.join(emo, "word", "inner")
    return m.groupBy("post_id", "label").agg(
        *[F.sum(e).cast("bigint").alias(e) for e in emotions])


def sentiment_features(clean: DataFrame, stop_words: DataFrame, profile: DataFrame,
                       emotions=EMOTIONS) -> DataFrame:
    """One row per cleaned post: ``post_id, label`` and the sixteen predictors.

    What must not count (stop words, noise, short words) leaves the small lexicon,
    not the posts' words, so one left join scores all words and keeps posts without
    a hit. The posts are read once and only shuffled as one partial sum per post.
    """
    counted = profile.where(is_countable_word("word") & ~F.col("word").isin(*NOISE_WORDS))
    lexicon = counted.join(stop_words.select("word").distinct(), "word", "left_anti")
    words = clean.select("post_id", "label", "word_count", F.explode_outer(word_matches("text")).alias("word"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    summed = words.join(lexicon, "word", "left").groupBy("post_id", "label", "word_count").agg(
        total("afinn_value").alias("afinn_score"), total("pol_positive").alias("bing_positive"),
        total("pol_negative").alias("bing_negative"), *[total(f"emo_{e}").alias(f"nrc_{e}") for e in emotions])
    return summed.select(
        "post_id", "label", "word_count", "afinn_score", signed_log("afinn_score").alias("log_afinn"),
        "bing_positive", "bing_negative", (F.col("bing_positive") - F.col("bing_negative")).alias("bing_net"),
        *[f"nrc_{e}" for e in emotions])


def lexicon_coverage(tokens: DataFrame, profile: DataFrame) -> DataFrame:
    """Per label: token occurrences and the share found in each lexicon."""
    flags = profile.select("word", (F.col("afinn_rows") > 0).cast("int").alias("s"),
                           F.col("in_polarity").alias("p"), F.col("in_emotion").alias("e"))
    m = tokens.select("label", "word").join(flags, "word", "left")
    out = m.groupBy("label").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.sum(F.coalesce("s", F.lit(0))).cast("bigint").alias("scored_hits"),
        F.sum(F.coalesce("p", F.lit(0))).cast("bigint").alias("polarity_hits"),
        F.sum(F.coalesce("e", F.lit(0))).cast("bigint").alias("emotion_hits"))
    return out.select("label", "tokens", "scored_hits", "polarity_hits", "emotion_hits",
                      *[(F.col(f"{k}_hits") / F.col("tokens")).alias(f"{k}_share")
                        for k in ("scored", "polarity", "emotion")])


def emotion_shares(tokens: DataFrame, emotion_words: DataFrame, emotions=EMOTIONS) -> DataFrame:
    """``label, emotion, hits, share``: each emotion's part in a label's lexicon hits.

    A word counts once in each of its emotions, each time it occurs. Labels without
    a hit have no rows; the others have one per emotion.
    """
    counts = tokens.groupBy("label", "word").agg(F.count("*").alias("n"))
    entries = emotion_words.where(F.col("sentiment").isin(*emotions)).select("word", "sentiment").distinct()
    sums = counts.join(entries, "word").groupBy("label").agg(
        F.sum("n").alias("total"),
        *[F.sum(F.when(F.col("sentiment") == e, F.col("n")).otherwise(0)).alias(e) for e in emotions])
    return (sums.unpivot(["label", "total"], list(emotions), "emotion", "hits")
            .select("label", "emotion", "hits", (F.col("hits") / F.col("total")).alias("share")))


def word_contributions(tokens: DataFrame, word_scores: DataFrame, k: int = 10) -> DataFrame:
    """``label, word, value, n, contribution, rank``: what moves a label's summed score most.

    A word contributes its score times its occurrences. The ``k`` words of greatest
    absolute contribution stay, ties included.
    """
    counts = tokens.groupBy("label", "word").agg(F.count("*").alias("n"))
    weighed = counts.join(word_scores, "word").withColumn("contribution", F.col("value") * F.col("n"))
    rank = F.rank().over(Window.partitionBy("label").orderBy(F.desc(F.abs("contribution"))))
    return (weighed.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("label", "word", "value", "n", "contribution", "rank"))


def negation_effect(clean: DataFrame, stop_words: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Each label's mean sentiment as it is, and with negated words counted in reverse.

    A scored word is negated if the word just before it in its post is a negation,
    whether or not that word would itself be counted. Returns ``label, posts,
    scored_words, negated_words, mean_afinn, mean_adjusted``; a null label is a group.
    """
    counted = word_scores.where(is_countable_word("word") & ~F.col("word").isin(*NOISE_WORDS))
    lexicon = (counted.join(stop_words.select("word").distinct(), "word", "left_anti")
               .groupBy("word").agg(F.sum(F.col("value").cast("bigint")).alias("value")))
    words = word_matches("text")
    # The words before are one longer, so each post ends in one row without a word.
    steps = F.zip_with(F.concat(F.array(F.lit("")), words), words,
                       lambda before, word: F.struct(word.alias("word"), is_negation(before).alias("negated")))
    scored = clean.select("label", F.inline(steps)).join(lexicon, "word", "left")
    value = F.coalesce("value", F.lit(0))
    sums = scored.groupBy("label").agg(
        F.count_if(F.col("word").isNull()).alias("posts"), F.count("value").alias("scored_words"),
        F.count_if(F.col("value").isNotNull() & F.col("negated")).alias("negated_words"),
        F.sum(value).alias("total"), F.sum(F.when(F.col("negated"), -value).otherwise(value)).alias("adjusted"))
    return sums.select("label", "posts", "scored_words", "negated_words",
                       (F.col("total") / F.col("posts")).alias("mean_afinn"),
                       (F.col("adjusted") / F.col("posts")).alias("mean_adjusted"))
