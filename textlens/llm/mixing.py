"""Mixing documents to target shares of domains they belong to only in part."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.session import write_table
from textlens.sources.tables import read_table

#: The classifier is fitted on at most so many labelled documents, drawn by hash.
FIT_ROWS = 20_000
FEATURES = 1 << 14
#: Share of all tokens that each domain should have.
TARGETS = {"clean": 0.98, "low_quality": 0.01, "toxic": 0.01}
#: The fit ends when a pass moves less than this share of all tokens.
TOLERANCE = 1e-4
#: Passes between written tables, which keep the plan short.
WRITTEN_EVERY = 8


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from ``labels`` (``doc_id, quality, toxic``).

    Toxic texts are one domain whatever their quality. Rows without an id or with
    too few labels to tell are left out; a document labelled in two ways counts
    as the domain that comes first by name.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    return (labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null")
            .groupBy("doc_id").agg(F.min("domain").alias("domain")))


def domain_posteriors(docs: DataFrame, domains: DataFrame, names: list[str]) -> DataFrame:
    """``doc_id, row, tokens, posterior`` of every row of ``docs`` (``doc_id, text``).

    ``posterior`` holds the probability of each of ``names``, from a logistic
    classifier over the words in a text. ``domains`` are its labels. Domains
    without a labelled text get probability 0; with fewer than two labelled
    domains all texts belong to the first. ``tokens`` counts words and ``row`` is a
    hash of id and text. A null text is an empty one.
    """
    text = F.lower(F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", " " * 5))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"),
                       F.array_remove(F.split(text, " "), "").alias("words"))
    counted = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features")
    drawn = domains.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    number = F.array_position(F.array(*map(F.lit, names)), F.col("domain")).cast("double") - 1
    known = counted.transform(rows.join(drawn, "doc_id")).select(number.alias("label"), "features")
    known = write_table(known.where("label >= 0"), "labelled_texts")
    seen = known.select("label").distinct().count()
    plain = rows.select("doc_id", "row", F.size("words").cast("bigint").alias("tokens"), "words")
    if seen < 2:
        only = known.agg(F.coalesce(F.max("label"), F.lit(0.0))).first()[0]
        posterior = F.array(*(F.lit(float(k == only)) for k in range(len(names))))
        return plain.select("doc_id", "row", "tokens", posterior.alias("posterior"))
    model = LogisticRegression(regParam=1e-3, family="multinomial").fit(known)
    scored = model.transform(counted.transform(plain)).select(
        "doc_id", "row", "tokens", vector_to_array("probability").alias("p"))
    posterior = F.array(*(F.coalesce(F.get("p", F.lit(k)), F.lit(0.0)) for k in range(len(names))))
    return scored.select("doc_id", "row", "tokens", posterior.alias("posterior"))


def _stepped(rate: Column, slopes: list[float], max_rate: float) -> Column:
    """A rate after one gradient step, brought back between 0 and ``max_rate``."""
    slope = sum((F.col("posterior")[k] * s for k, s in enumerate(slopes)), F.lit(0.0))
    return F.least(F.greatest(rate - slope, F.lit(0.0)), F.lit(max_rate))


def fit_rates(rows: DataFrame, targets: list[float], max_rate: float) -> DataFrame:
    """``rows`` (``tokens, posterior``) with the ``rate`` at which to take each document.

    Finds rates from 0 to ``max_rate`` whose expected tokens per domain are closest
    to ``targets`` in least squares, each domain's error divided by its size. All
    rates start at 1. Every pass sums the domains' tokens over all rows and moves
    each rate against its gradient; with this scaling a step of 1 never
    overshoots. One sum per domain reaches Spark's driver.
    """
    domains, rate, last = range(len(targets)), F.lit(1.0), F.lit(1.0)
    sizes, passes = None, 0
    while True:
        found = rows.agg(
            *(F.coalesce(F.sum(F.col("tokens") * rate * F.col("posterior")[k]), F.lit(0.0)) for k in domains),
            F.coalesce(F.sum(F.col("tokens") * F.abs(rate - last)), F.lit(0.0)),
            F.coalesce(F.sum("tokens"), F.lit(0))).first()
        *totals, moved, tokens = found
        sizes = sizes or [max(t, 1e-9) for t in totals]
        if not tokens or (passes and moved <= TOLERANCE * tokens):
            return rows.select(*(c for c in rows.columns if c != "rate"), rate.alias("rate"))
        slopes = [(totals[k] - targets[k]) / sizes[k] for k in domains]
        passes += 1
        last, rate = rate, _stepped(rate, slopes, max_rate)
        if passes % WRITTEN_EVERY == 0:
            kept = [c for c in rows.columns if c not in ("rate", "last_rate")]
            rows = write_table(rows.select(*kept, rate.alias("rate"), last.alias("last_rate")), "mixing_rates")
            last, rate = F.col("last_rate"), F.col("rate")


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS,
                 max_rate: float = 1.0) -> DataFrame:
    """How often to take each row of ``docs`` (``doc_id, text``) to meet ``targets``.

    Returns ``doc_id, row, tokens, posterior, rate, copies``. The whole mix is as
    large as the domain with the largest target allows at rate 1. A domain with
    too few tokens for its share is taken whole, ``max_rate`` times at most.
    ``copies`` is the rate rounded up or down by a hash of the row, so that it
    equals the rate on average and repeated rows get the same number. A document
    without words has rate 1.
    """
    names = sorted(targets)
    rows = write_table(domain_posteriors(docs, labelled_domains(labels), names), "domain_posteriors")
    sizes = rows.agg(*(F.coalesce(F.sum(F.col("tokens") * F.col("posterior")[k]), F.lit(0.0))
                       for k in range(len(names)))).first()
    top = max(range(len(names)), key=lambda k: targets[names[k]])
    whole = sizes[top] / targets[names[top]]
    wanted = [min(whole * targets[name], max_rate * size) for name, size in zip(names, sizes)]
    rated = fit_rates(rows, wanted, max_rate)
    rate = F.when(F.col("tokens") > 0, F.col("rate")).otherwise(1.0)
    chance = F.pmod(F.xxhash64("row", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    return rated.select("doc_id", "row", "tokens", "posterior", rate.alias("rate"),
                        F.floor(rate + chance).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` with as many copies of each row as :func:`mixing_rates` gives it.

    No row is taken more than once. Keeps all columns.
    """
    left_out = write_table(mixing_rates(docs, labels, targets).where("copies = 0")
                           .select("row").distinct(), "left_out_texts")
    return docs.join(left_out, F.xxhash64(docs["doc_id"], docs["text"]) == left_out["row"], "left_anti")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities, rate and copies of every document."""
    return mixing_rates(read_table(spark, data_dir, "documents"),
                        read_table(spark, data_dir, "labels")).drop("row")
