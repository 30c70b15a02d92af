"""Quality rules: fixed limits on each text, then robust outliers per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.session import write_table
from textlens.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Groups with fewer texts are judged with their whole language, or with all texts.
MIN_GROUP_ROWS = 100
#: Share of a group that fits best and gives its estimates, and the factor that
#: makes the covariance of this share that of the whole, for four normal variables.
CORE_SHARE, CORE_FACTOR = 0.75, 1.485
#: Squared distance that one in 1e8 texts of a normal group exceeds.
MAX_DISTANCE = 43.0
#: Each statistic and the least standard deviation assumed for it. Most texts have
#: no symbols or repeats at all, and one such text alone is no outlier.
STATISTICS = {"word_length": 0.03, "symbols": 0.05, "duplicate_lines": 0.5, "repeated_words": 0.1}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, characters, symbols and repeats of each ``text``.

    Words are runs of characters other than ASCII white space. ``word_chars``
    counts the characters in words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in five-word windows that occur twice or more. A
    null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))

    def without(value: Column, characters: str) -> Column:
        return F.translate(value, characters, "")

    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * 6), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, WHITE_SPACE) != "")
    rows = docs.select(
        *(docs[c] for c in docs.columns if c != "text"),
        F.char_length(without(text, WHITE_SPACE)).cast("bigint").alias("word_chars"),
        (F.char_length(text) - F.char_length(without(text, SYMBOLS))).cast("bigint").alias("n_symbols"),
        lines.alias("lines"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    ends = F.sequence(F.lit(WINDOW_WORDS), F.size("words"))
    windows = F.when(F.size("words") >= WINDOW_WORDS, F.transform(ends, lambda end: F.xxhash64(
        *(F.element_at("words", end - k) for k in range(WINDOW_WORDS)))))
    rows = rows.withColumn("windows", windows).withColumn(
        "sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
            F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))))

    def repeated(entry: Column, at: Column) -> Column:
        before = F.get("sorted", at - 1)["window"] == entry["window"]
        after = F.get("sorted", at + 1)["window"] == entry["window"]
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    places = F.sort_array(F.transform(F.filter("sorted", repeated), lambda entry: entry["at"]))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda sofar, at: F.struct(
            (sofar["n"] + F.least(F.lit(WINDOW_WORDS), at - sofar["last"])).alias("n"), at.alias("last")),
        lambda sofar: sofar["n"])
    return rows.select(
        *(rows[c] for c in docs.columns if c != "text"),
        F.size("words").cast("bigint").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def _transformed(rows: DataFrame) -> DataFrame:
    """The statistics on scales where clean texts are roughly normal.

    A short text's mean word length varies more, so its deviation from five
    characters is damped.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    return rows.withColumns({
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n / 5) * F.sqrt(n / (n + 200)),
        "symbols": F.log1p(F.col("n_symbols") / n),
        "duplicate_lines": F.log1p("n_dup_lines"),
        "repeated_words": F.col("n_repeat_words") / n})


def _grouped(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``scope`` they are judged in: source, language or all.

    ``feeds`` lists the scopes whose estimates a row takes part in: a language's
    come from all its sources, and those of all from the whole table.
    """
    sources = rows.groupBy("lang", "source").agg(F.count("*").alias("n_source"))
    languages = sources.groupBy("lang").agg(F.sum("n_source").alias("n_lang"))
    scopes = sources.alias("s").join(languages.alias("l"),
                                     F.col("s.lang").eqNullSafe(F.col("l.lang")))

    def name(*columns: str) -> Column:
        return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

    own, language = name("s.lang", "s.source"), name("s.lang")
    scope = (F.when(F.col("n_source") >= MIN_GROUP_ROWS, own)
             .when(F.col("n_lang") >= MIN_GROUP_ROWS, language).otherwise("all"))
    named = write_table(scopes.select(F.col("s.lang").alias("scope_lang"),
                                      F.col("s.source").alias("scope_source"), scope.alias("scope"),
                                      F.array(own, language, F.lit("all")).alias("wider")),
                        "quality_scopes")
    feeds = write_table(
        named.select("scope_lang", "scope_source", F.explode("wider").alias("scope"))
        .join(named.select("scope").distinct(), "scope", "left_semi")
        .groupBy("scope_lang", "scope_source").agg(F.collect_list("scope").alias("feeds")),
        "quality_feeds")
    named = named.alias("n").join(feeds.alias("f"), F.col("n.scope_lang").eqNullSafe(F.col("f.scope_lang"))
                                  & F.col("n.scope_source").eqNullSafe(F.col("f.scope_source"))).select(
        "n.scope_lang", "n.scope_source", "n.scope", "f.feeds")
    return rows.join(named, rows["lang"].eqNullSafe(named["scope_lang"])
                     & rows["source"].eqNullSafe(named["scope_source"])).drop("scope_lang", "scope_source")


def _factored(moments: DataFrame) -> DataFrame:
    """Cholesky factors ``l_i_j`` of each scope's covariance, and its log determinant."""
    names = list(STATISTICS)
    for i, a in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") * CORE_FACTOR + (STATISTICS[a] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j
                                         else rest / F.col(f"l_{j}_{j}"))
    logs = sum((F.log(f"l_{i}_{i}") for i in range(len(names))), F.lit(0.0))
    return moments.withColumn("log_volume", logs)


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis ``distance`` from their scope's centre."""
    joined = rows.join(estimates, "scope")
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"y_{k}")
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    return joined.withColumn("distance", sum((F.col(f"y_{i}") ** 2 for i in range(len(STATISTICS))),
                                             F.lit(0.0))).select(*rows.columns, "distance")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant centre and covariance of every ``scope``.

    Starts from medians and quartile ranges. Each step keeps the closest three
    quarters of every scope and estimates anew from them, which never widens the
    estimate, until the volumes of all scopes together shrink no further.
    """
    names, n = list(STATISTICS), range(len(STATISTICS))
    quartiles = rows.groupBy("scope").agg(
        *(F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, x in enumerate(names)))
    start = quartiles.select("scope", *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in n), *(
        (((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0))
        .alias(f"c_{i}_{j}") for i in n for j in range(i + 1)))
    estimates = write_table(_factored(start), "quality_estimates")
    volume, before = None, None
    while before is None or volume is None or before - volume > 1e-3:
        far = _distances(rows, estimates)
        limits = write_table(far.groupBy("scope").agg(
            F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), "quality_limits")
        core = far.join(limits, "scope").where("distance <= limit")
        fresh = core.groupBy("scope").agg(
            *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)),
            *(F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in n for j in range(i + 1)))
        estimates = write_table(_factored(fresh), "quality_estimates")
        before, volume = volume, estimates.agg(F.avg("log_volume")).first()[0]
        if volume is None:
            break
    return estimates


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text, lang, source``) with its verdict.

    Returns ``doc_id``, the counts of :func:`text_statistics`, ``base_failed``,
    ``kept``, ``distance`` and ``row``, a hash of id and text. A text fails at once
    with fewer than 10 words, or with over 20 % of its words in repeated windows.
    Of the rest, those far from the robust centre of their language and source are
    rejected: their symbols, word length and repeats are unlike the others'.

    A null text fails. A null language or source is a group of its own. Repeated
    rows are judged alike. An empty table gives an empty result.
    """
    slim = docs.select("doc_id", "lang", "source", "text", F.xxhash64("doc_id", "text").alias("row"))
    counted = text_statistics(slim).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    rows = write_table(_transformed(counted), "text_statistics")
    scoped = write_table(_grouped(rows.where("not base_failed")), "quality_rows")
    estimates = robust_estimates(scoped.withColumn("scope", F.explode("feeds")).drop("feeds"))
    judged = _distances(scoped.drop("feeds"), estimates)
    out = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    failed = rows.where("base_failed").select(*out, F.lit(False).alias("kept"),
                                              F.lit(None).cast("double").alias("distance"), "row")
    return judged.select(*out, (F.col("distance") <= MAX_DISTANCE).alias("kept"), "distance",
                         "row").union(failed)


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`judge_quality` rejects; keeps all columns."""
    rejected = write_table(judge_quality(docs).where("not kept").select("row").distinct(),
                           "rejected_texts")
    return docs.join(rejected, F.xxhash64(docs["doc_id"], docs["text"]) == rejected["row"], "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents")).drop("row")
