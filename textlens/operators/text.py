"""Post cleaning, quarantine, tokenization and word pairs.

Every operator here is narrow except the stop-word anti joins, which the
planner broadcasts (the stop list is a small, fixed table; Spark checks its
size against ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution
re-checks it at run time). Tokens of one post are produced in the task that
reads the post, so tokenization never shuffles.

The cleaned text is produced by a one-row generator. Without it the optimizer
pushes the length filter below the projection and substitutes the whole
five-pattern cleaning chain into every reference the filter makes, so each
post would be cleaned five or six times, and in the scan stage rather than
after any repartitioning. A filter on a generator's output stays above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.functions.text import (MIN_POST_WORDS, MIN_WORD_LENGTH, NOISE_WORDS,
                                     clean_text, is_countable_match, word_count,
                                     word_matches)


def as_posts(df: DataFrame, id_col: str = "post_id", text_col: str = "statement",
             label_col: str = "status") -> DataFrame:
    """Rename any ``(id, text, label)`` table to ``post_id, statement, status``."""
    return df.select(F.col(id_col).cast("bigint").alias("post_id"),
                     F.col(text_col).cast("string").alias("statement"),
                     F.col(label_col).cast("string").alias("status"))


def _cleaned_once(posts: DataFrame, *keep: str) -> DataFrame:
    """``*keep, text, word_count``, cleaning each statement exactly once."""
    once = F.inline(F.array(F.struct(clean_text("statement").alias("text"))))
    cleaned = posts.select(*keep, once)
    return cleaned.withColumn("word_count", word_count("text"))


def with_clean_text(posts: DataFrame) -> DataFrame:
    """``post_id, label, text, word_count`` for every post (nothing dropped)."""
    return _cleaned_once(posts.withColumnRenamed("status", "label"),
                         "post_id", "label", "statement").drop("statement")


def survives(min_words: int = MIN_POST_WORDS):
    return (F.col("text").isNotNull() & (F.col("text") != "")
            & (F.col("word_count") >= min_words))


def clean_posts(posts: DataFrame, min_words: int = MIN_POST_WORDS) -> DataFrame:
    """Posts whose cleaned text is non-empty and has at least ``min_words`` words.

    Columns ``post_id, label, text, word_count``; ``label`` is the raw status,
    nulls kept. Copies of one text stay separate posts.
    """
    return with_clean_text(posts).where(survives(min_words))


def rejected_posts(posts: DataFrame, min_words: int = MIN_POST_WORDS) -> DataFrame:
    """The posts :func:`clean_posts` drops, with the reason.

    ``reason`` is ``null`` (no statement), ``empty`` (nothing left after
    cleaning) or ``short`` (fewer than ``min_words`` words).
    """
    reason = (F.when(F.col("statement").isNull(), F.lit("null"))
              .when(F.col("text") == "", F.lit("empty"))
              .when(F.col("word_count") < min_words, F.lit("short")))
    cleaned = _cleaned_once(posts, "post_id", "statement", "status")
    return (cleaned.select("post_id", "statement", "status", reason.alias("reason"),
                           "word_count")
            .where(F.col("reason").isNotNull()))


def _not_stop_word(df: DataFrame, stop_words: DataFrame, column: str) -> DataFrame:
    words = stop_words.select(F.col("word").alias(column)).distinct()
    return df.join(words, column, "left_anti")


def tokenize_posts(clean: DataFrame, stop_words: DataFrame,
                   noise_words=NOISE_WORDS,
                   min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """One row per kept word occurrence: ``post_id, position, label, word``.

    ``position`` is the 1-based index of the word among all words of the post,
    so it stays stable whatever is dropped. Kept words are letters only, at
    least ``min_length`` long, not stop words and not noise words.
    """
    exploded = clean.select("post_id", "label",
                            F.posexplode(word_matches("text")).alias("pos", "word"))
    kept = exploded.where(is_countable_match("word", min_length))
    if noise_words:
        kept = kept.where(~F.col("word").isin(list(noise_words)))
    kept = _not_stop_word(kept, stop_words, "word")
    return kept.select("post_id", (F.col("pos") + 1).cast("int").alias("position"),
                       "label", "word")


def word_pairs(clean: DataFrame) -> DataFrame:
    """Every pair of consecutive words of each post, before any filtering:
    ``post_id, position, label, word1, word2`` (position of the first word)."""
    words = word_matches("text")
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(words, following,
                       lambda a, b: F.struct(a.alias("word1"), b.alias("word2")))
    exploded = clean.select("post_id", "label",
                            F.posexplode(pairs).alias("pos", "pair"))
    return exploded.where(F.col("pair.word2").isNotNull()).select(
        "post_id", (F.col("pos") + 1).cast("int").alias("position"), "label",
        F.col("pair.word1").alias("word1"), F.col("pair.word2").alias("word2"))


def clean_bigrams(clean: DataFrame, stop_words: DataFrame,
                  min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Kept word pairs: ``post_id, position, label, bigram``.

    Both words must be letters only, at least ``min_length`` long and not stop
    words. Pairs may span characters removed by cleaning but never two posts.
    The noise-word list does not apply here.
    """
    pairs = word_pairs(clean).where(is_countable_match("word1", min_length)
                                    & is_countable_match("word2", min_length))
    pairs = _not_stop_word(_not_stop_word(pairs, stop_words, "word1"), stop_words,
                           "word2")
    return pairs.select("post_id", "position", "label",
                        F.concat_ws(" ", "word1", "word2").alias("bigram"))
