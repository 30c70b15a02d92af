"""Term counts, TF-IDF weights and top-k term lists.

Counts aggregate partially in each map task before shuffling, so a very common
word costs one row per task, not one row per occurrence. Ranked top-k lists use
``rank() <= k`` (ties kept); Spark plans these with a partial per-task limit
before the exchange, so even an unpartitioned top-k moves only k rows (plus
ties) per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.operators.joins import join_null_safe
from textlens.session import write_table


def term_counts(terms: DataFrame, term: str = "word") -> DataFrame:
    """``term, n, posts``: occurrences of each term and posts containing it.

    Two aggregations keep a hot term balanced: first per (post, term), where
    the post id spreads the work, then per term, where each task sends one
    partial row per term.
    """
    per_post = terms.groupBy(term, "post_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy(term).agg(F.sum("n").alias("n"),
                                      F.count(F.lit(1)).alias("posts"))


def term_counts_by(terms: DataFrame, by: list[str], term: str = "word") -> DataFrame:
    """``*by, term, n``: occurrences per group and term (null groups kept)."""
    return terms.groupBy(*by, term).agg(F.count(F.lit(1)).alias("n"))


def post_term_counts(terms: DataFrame, term: str = "word") -> DataFrame:
    """``post_id, term, n``: the sparse post-by-term count matrix in long form."""
    return term_counts_by(terms, ["post_id"], term)


def top_terms(terms: DataFrame, k: int, term: str = "word") -> DataFrame:
    """``term, n, rank``: the ``k`` most frequent terms, ties at the cut kept.

    ``rank`` = 1 + number of terms with strictly more occurrences.
    """
    counts = terms.groupBy(term).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n"))))
    return ranked.where(F.col("rank") <= k).select(term, "n", F.col("rank").cast("int"))


def group_tfidf(counts: DataFrame, doc: str, term: str = "word") -> DataFrame:
    """TF-IDF over a ``doc, term, n`` count table where each ``doc`` value is one
    document (a null ``doc`` is one more document).

    tf = n / document total, idf = ln(N / df) with N documents in the table and
    df documents using the term. The counts and then the documents' totals are
    written first, so that Spark knows the size of the totals and broadcasts them
    instead of shuffling the counts by document; df comes from a window per term,
    whose rows are at most one per document.
    """
    counts = write_table(counts, "group_term_counts")
    totals = write_table(counts.groupBy(doc).agg(F.sum("n").alias("_total")), "group_totals")
    n_docs = totals.select(F.count(F.lit(1))).scalar()
    with_df = counts.withColumn("_df", F.count(F.lit(1)).over(Window.partitionBy(term)))
    with_idf = with_df.select(doc, term, "n", F.log(n_docs.cast("double") / F.col("_df"))
                              .alias("idf"))
    joined = join_null_safe(with_idf, totals, doc)
    tf = F.col("n") / F.col("_total")
    return joined.select(doc, term, F.col("n").cast("bigint").alias("n"), tf.alias("tf"),
                         "idf", (tf * F.col("idf")).alias("tf_idf"))


def label_tfidf(tokens: DataFrame, term: str = "word") -> DataFrame:
    """``label, term, n, tf, idf, tf_idf`` with each label taken as one document."""
    return group_tfidf(term_counts_by(tokens, ["label"], term), "label", term)


def distinctive_terms(tokens: DataFrame, k: int = 10, term: str = "word") -> DataFrame:
    """Each label's ``k`` highest TF-IDF terms, ties kept, with their ``rank``."""
    weighted = label_tfidf(tokens, term)
    w = Window.partitionBy("label").orderBy(F.desc("tf_idf"))
    ranked = weighted.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def post_tfidf(terms: DataFrame, vocabulary: DataFrame, term: str = "word") -> DataFrame:
    """TF-IDF per post over a restricted vocabulary.

    ``terms`` are occurrences ``post_id, term``; ``vocabulary`` has a ``term``
    column. Totals, N and df are all taken after the restriction, so tf sums to
    1 per post. One row per (post, term) with n >= 1. The vocabulary is written
    first: Spark then knows its size and drops other terms without a shuffle. The
    counts are written too, so that totals, N and df don't split the texts again.
    """
    words = write_table(vocabulary.select(term).distinct(), "vocabulary")
    kept = terms.join(words, term, "left_semi")
    counts = write_table(post_term_counts(kept, term), "post_term_counts")
    per_post = Window.partitionBy("post_id")
    counts = counts.withColumn("_total", F.sum("n").over(per_post))
    n_docs = counts.select(F.count_distinct("post_id")).scalar()
    idf = counts.groupBy(term).agg(F.count(F.lit(1)).alias("_df")).select(
        term, F.log(n_docs.cast("double") / F.col("_df")).alias("idf"))
    joined = counts.join(idf, term)
    tf = F.col("n") / F.col("_total")
    return joined.select("post_id", term, F.col("n").cast("bigint").alias("n"),
                         tf.alias("tf"), "idf", (tf * F.col("idf")).alias("tf_idf"))


def word_cloud_terms(tokens: DataFrame, max_words: int = 80, min_freq: int = 3,
                     term: str = "word") -> DataFrame:
    """Each label's ``max_words`` most frequent terms, for drawing a word cloud.

    Terms below ``min_freq`` are dropped unless no term of the label reaches it.
    Order is count descending, then term; ``position`` is the 1-based place.
    """
    counts = write_table(term_counts_by(tokens, ["label"], term), "group_term_counts")
    top = write_table(counts.groupBy("label").agg(F.max("n").alias("_max")), "group_maxima")
    joined = join_null_safe(counts, top, "label")
    kept = joined.where((F.col("n") >= min_freq) | (F.col("_max") < min_freq))
    w = Window.partitionBy("label").orderBy(F.desc("n"), F.asc(term))
    placed = kept.withColumn("position", F.row_number().over(w))
    return placed.where(F.col("position") <= max_words).select(
        "label", term, F.col("n").cast("bigint").alias("n"),
        F.col("position").cast("int"))


def label_contrasts(tokens: DataFrame, k: int = 10, term: str = "word") -> DataFrame:
    """For each pair of labels, the ``k`` terms that lean most clearly to each side.

    ``z`` is the log odds ratio of a term between ``label_a`` and ``label_b``, each cell
    raised by a half, over its standard error. Ties at the cut are kept; null labels
    take no part. Counts are written first, so all pairs share one pass over the posts.
    """
    counts = write_table(term_counts_by(tokens.where("label is not null"), ["label"], term), "group_term_counts")
    totals = write_table(counts.groupBy("label").agg(F.sum("n").alias("total")), "group_totals")
    a = totals.select(F.col("label").alias("label_a"), F.col("total").alias("total_a"))
    b = totals.select(F.col("label").alias("label_b"), F.col("total").alias("total_b"))
    # One row per pair of labels, as many as the report has sections.
    pairs = a.join(b, F.col("label_a") < F.col("label_b"))
    sides = pairs.withColumn("label", F.explode(F.array("label_a", "label_b")))

    def uses(side: str):
        return F.sum(F.when(F.col("label") == F.col(side), F.col("n")).otherwise(0))

    keys = ["label_a", "label_b", "total_a", "total_b", term]
    both = counts.join(sides, "label").groupBy(*keys).agg(uses("label_a").alias("n_a"), uses("label_b").alias("n_b"))
    cells = [F.col("n_a") + 0.5, F.col("total_a") - F.col("n_a") + 0.5,
             F.col("n_b") + 0.5, F.col("total_b") - F.col("n_b") + 0.5]
    z = (F.log(cells[0] / cells[1]) - F.log(cells[2] / cells[3])) / F.sqrt(sum(1 / c for c in cells))
    leaning = both.withColumn("z", z).where("z <> 0").withColumn(
        "leans_to", F.when(F.col("z") > 0, F.col("label_a")).otherwise(F.col("label_b")))
    rank = F.rank().over(Window.partitionBy("label_a", "label_b", "leans_to").orderBy(F.desc(F.abs("z"))))
    return (leaning.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("label_a", "label_b", term, "leans_to", "n_a", "n_b", "z", "rank"))
