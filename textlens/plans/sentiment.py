"""Jobs that score posts against the sentiment lexicons and summarize the scores
by label: does sentiment tell the labels apart?

:func:`post_sentiment_features` writes the features table (one row of sixteen
predictors per cleaned post). The per-label summaries only compute the features
they need, and write one first where they read it more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.functions.text import NEGATIONS
from textlens.operators import profiles
from textlens.operators import sentiment as ops
from textlens.operators import text as text_ops
from textlens.plans.text import TOKENS_CTE_SQL
from textlens.session import write_table
from textlens.sources.tables import (read_emotion_words, read_polarity_words, read_posts,
                                     read_stop_words, read_word_scores)


def word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_profile(read_word_scores(spark, data_dir),
                            read_polarity_words(spark, data_dir),
                            read_emotion_words(spark, data_dir))


def build_features(posts: DataFrame, stop_words: DataFrame, profile: DataFrame) -> DataFrame:
    """Sentiment features of any posts table (``post_id, statement, status``)."""
    return ops.sentiment_features(text_ops.clean_posts(posts), stop_words, profile)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features, not written: what a summary does not use is never computed."""
    return build_features(read_posts(spark, data_dir), read_stop_words(spark, data_dir),
                          word_profile(spark, data_dir))


def _feature(spark: SparkSession, data_dir: str, value: str) -> DataFrame:
    """One written feature, for summaries that read it more than once."""
    return write_table(_features(spark, data_dir).select("post_id", "label", value), value)


def post_sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features table: one row of sixteen predictors per cleaned post."""
    return write_table(_features(spark, data_dir), "sentiment_features")


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = text_ops.clean_posts(read_posts(spark, data_dir))
    return text_ops.tokenize_posts(clean, read_stop_words(spark, data_dir))


def lexicon_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lexicon_entries(read_word_scores(spark, data_dir),
                               read_polarity_words(spark, data_dir),
                               read_emotion_words(spark, data_dir))


def post_afinn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_afinn_score(_tokens(spark, data_dir), read_word_scores(spark, data_dir))


def post_polarity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_polarity_counts(_tokens(spark, data_dir),
                                    read_polarity_words(spark, data_dir))


def post_emotion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_emotion_counts(_tokens(spark, data_dir), read_emotion_words(spark, data_dir))


def lexicon_coverage_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lexicon_coverage(_tokens(spark, data_dir), word_profile(spark, data_dir))


def label_emotion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The emotions of each label, comparable between labels of any size."""
    return ops.emotion_shares(_tokens(spark, data_dir), read_emotion_words(spark, data_dir))


def sentiment_word_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten scored words behind each label's summed sentiment."""
    return ops.word_contributions(_tokens(spark, data_dir), read_word_scores(spark, data_dir))


def negation_effect_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each label's mean sentiment owes to negated words, as in "not happy"."""
    return ops.negation_effect(text_ops.clean_posts(read_posts(spark, data_dir)), read_stop_words(spark, data_dir),
                               read_word_scores(spark, data_dir))


def predictor_tests_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the classifiers' sixteen predictors tell labels apart, and how well."""
    return profiles.predictor_tests(_features(spark, data_dir), ops.PREDICTORS)


def mean_afinn_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.mean_by_label(_features(spark, data_dir), "afinn_score",
                                  "mean_afinn")


def mean_net_sentiment_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.mean_by_label(_features(spark, data_dir), "bing_net",
                                  "mean_bing_net")


def emotion_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.emotion_profile(_features(spark, data_dir))


def emotion_heatmap_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.emotion_means(_features(spark, data_dir),
                                  ("anger", "fear", "sadness", "joy", "trust"), "value")


def log_afinn_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.box_stats(_feature(spark, data_dir, "log_afinn"), "log_afinn")[0]


def log_afinn_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.box_stats(_feature(spark, data_dir, "log_afinn"), "log_afinn")[1]


def afinn_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.histogram(_feature(spark, data_dir, "afinn_score"), "afinn_score", 40)


def afinn_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.band_counts(_features(spark, data_dir), "afinn_score")


def log_afinn_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.band_counts(_features(spark, data_dir), "log_afinn")


_EMO = ops.EMOTIONS
FEATURES_CTE_SQL = f"""{TOKENS_CTE_SQL},
ws AS (SELECT word, sum(value) AS v, count(*) AS h FROM word_scores GROUP BY word),
pw AS (SELECT DISTINCT word, sentiment FROM polarity_words),
ew AS (SELECT DISTINCT word, sentiment FROM emotion_words),
feat_a AS (SELECT post_id, sum(v) AS afinn FROM tokens JOIN ws USING (word) GROUP BY post_id),
feat_b AS (SELECT post_id, count(*) FILTER (WHERE sentiment = 'positive') AS pos,
             count(*) FILTER (WHERE sentiment = 'negative') AS neg
      FROM tokens JOIN pw USING (word) GROUP BY post_id),
feat_e AS (SELECT post_id, {", ".join(f"count(*) FILTER (WHERE sentiment = '{x}') AS {x}" for x in _EMO)}
      FROM tokens JOIN ew USING (word) GROUP BY post_id),
features AS (
  SELECT c.post_id, c.label, c.word_count, coalesce(feat_a.afinn, 0)::BIGINT AS afinn_score,
         sign(coalesce(feat_a.afinn, 0))::DOUBLE * ln(1 + abs(coalesce(feat_a.afinn, 0))) AS log_afinn,
         coalesce(feat_b.pos, 0)::BIGINT AS bing_positive, coalesce(feat_b.neg, 0)::BIGINT AS bing_negative,
         (coalesce(feat_b.pos, 0) - coalesce(feat_b.neg, 0))::BIGINT AS bing_net,
         {", ".join(f"coalesce(feat_e.{x}, 0)::BIGINT AS nrc_{x}" for x in _EMO)}
  FROM clean c LEFT JOIN feat_a USING (post_id) LEFT JOIN feat_b USING (post_id)
       LEFT JOIN feat_e USING (post_id)
)"""

POST_SENTIMENT_FEATURES_SQL = f"WITH {FEATURES_CTE_SQL} SELECT * FROM features"

LEXICON_ENTRIES_SQL = """
SELECT DISTINCT 'scored' AS lexicon, word, NULL::VARCHAR AS category, value::INTEGER AS value
FROM word_scores
UNION
SELECT DISTINCT 'polarity', word, sentiment, NULL::INTEGER FROM polarity_words
UNION
SELECT DISTINCT 'emotion', word, sentiment, NULL::INTEGER FROM emotion_words"""

POST_AFINN_SCORE_SQL = f"""WITH {TOKENS_CTE_SQL}
SELECT post_id, label, count(*) AS hits, sum(value)::BIGINT AS afinn_score
FROM tokens JOIN word_scores USING (word) GROUP BY post_id, label"""

POST_POLARITY_COUNTS_SQL = f"""WITH {TOKENS_CTE_SQL},
pw AS (SELECT DISTINCT word, sentiment FROM polarity_words
       WHERE sentiment IN ('positive', 'negative')),
c AS (SELECT post_id, label, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
             count(*) FILTER (WHERE sentiment = 'negative') AS negative
      FROM tokens JOIN pw USING (word) GROUP BY post_id, label)
SELECT post_id, label, positive, negative, positive - negative AS net FROM c"""

POST_EMOTION_COUNTS_SQL = f"""WITH {TOKENS_CTE_SQL},
ew AS (SELECT DISTINCT word, sentiment FROM emotion_words
       WHERE sentiment IN ({", ".join(f"'{x}'" for x in _EMO)}))
SELECT post_id, label, {", ".join(f"count(*) FILTER (WHERE sentiment = '{x}') AS {x}" for x in _EMO)}
FROM tokens JOIN ew USING (word) GROUP BY post_id, label"""

LEXICON_COVERAGE_BY_LABEL_SQL = f"""WITH {TOKENS_CTE_SQL},
c AS (
  SELECT label, count(*) AS tokens,
         count(*) FILTER (WHERE word IN (SELECT word FROM word_scores)) AS scored_hits,
         count(*) FILTER (WHERE word IN (SELECT word FROM polarity_words)) AS polarity_hits,
         count(*) FILTER (WHERE word IN (SELECT word FROM emotion_words)) AS emotion_hits
  FROM tokens GROUP BY label)
SELECT label, tokens, scored_hits, polarity_hits, emotion_hits,
       scored_hits / tokens AS scored_share, polarity_hits / tokens AS polarity_share,
       emotion_hits / tokens AS emotion_share
FROM c"""


def _mean_sql(value: str, name: str) -> str:
    return f"""WITH {FEATURES_CTE_SQL},
m AS (SELECT label, count(*) AS posts, avg({value}) AS {name} FROM features GROUP BY label)
SELECT label, posts, {name}, rank() OVER (ORDER BY {name})::INTEGER AS position FROM m"""


MEAN_AFINN_BY_LABEL_SQL = _mean_sql("afinn_score", "mean_afinn")
MEAN_NET_SENTIMENT_BY_LABEL_SQL = _mean_sql("bing_net", "mean_bing_net")


def _emotion_long_sql(emotions, value_name: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT label, '{e}' AS emotion, avg(nrc_{e}) AS {value_name} FROM features GROUP BY label"
        for e in emotions)
    return f"WITH {FEATURES_CTE_SQL}, long AS ({parts})"


EMOTION_PROFILE_BY_LABEL_SQL = _emotion_long_sql(("anger", "fear", "joy", "sadness"),
                                                 "mean_count") + """
SELECT label, emotion, mean_count,
       rank() OVER (PARTITION BY emotion ORDER BY mean_count)::INTEGER AS position FROM long"""

EMOTION_HEATMAP_BY_LABEL_SQL = _emotion_long_sql(("anger", "fear", "sadness", "joy", "trust"),
                                                 "value") + " SELECT * FROM long"

_BOX_CTE = f"""{FEATURES_CTE_SQL},
q AS (SELECT label, count(*) AS posts, quantile_cont(log_afinn, 0.25) AS q1,
             quantile_cont(log_afinn, 0.5) AS median, quantile_cont(log_afinn, 0.75) AS q3
      FROM features GROUP BY label),
f AS (SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
j AS (SELECT x.post_id, x.label, x.log_afinn, f.lo, f.hi,
             x.log_afinn < f.lo OR x.log_afinn > f.hi AS outside
      FROM features x JOIN f ON x.label IS NOT DISTINCT FROM f.label)"""

LOG_AFINN_BOX_STATS_SQL = f"""WITH {_BOX_CTE},
ed AS (SELECT label, min(log_afinn) FILTER (WHERE NOT outside) AS mn,
             max(log_afinn) FILTER (WHERE NOT outside) AS mx,
             count(*) FILTER (WHERE outside) AS outliers FROM j GROUP BY label)
SELECT f.label, f.posts, f.q1, f.median, f.q3, least(f.q1, ed.mn) AS lower_whisker,
       greatest(f.q3, ed.mx) AS upper_whisker, ed.outliers
FROM f JOIN ed ON f.label IS NOT DISTINCT FROM ed.label"""

LOG_AFINN_OUTLIERS_SQL = f"""WITH {_BOX_CTE}
SELECT post_id, label, log_afinn, CASE WHEN log_afinn < lo THEN 'low' ELSE 'high' END AS side
FROM j WHERE outside"""

AFINN_HISTOGRAM_SQL = f"""WITH {FEATURES_CTE_SQL},
r AS (SELECT min(afinn_score)::DOUBLE AS lo, max(afinn_score)::DOUBLE AS hi FROM features),
p AS (SELECT lo, hi, CASE WHEN hi > lo THEN 40 ELSE 1 END AS nb, (hi - lo) / 39 AS w FROM r),
b AS (SELECT label, CASE WHEN hi > lo THEN ceil((afinn_score - lo) / w - 0.5) ELSE 0 END::INTEGER AS bin
      FROM features, p),
c AS (SELECT label, bin, count(*) AS cnt FROM b GROUP BY label, bin),
g AS (SELECT l.label, s.bin::INTEGER AS bin FROM (SELECT DISTINCT label FROM features) l,
             p, range(0, p.nb) s(bin))
SELECT g.label, g.bin, CASE WHEN hi > lo THEN lo + g.bin * w ELSE lo END AS center,
       coalesce(c.cnt, 0) AS count
FROM g JOIN p ON true LEFT JOIN c ON g.label IS NOT DISTINCT FROM c.label AND g.bin = c.bin"""


def _band_sql(value: str) -> str:
    from textlens.functions.text import BAND_EDGES, BAND_LABELS
    whens = " ".join(f"WHEN {value} <= {e} THEN {i}" for i, e in enumerate(BAND_EDGES, 1))
    labels = ", ".join(f"'{s}'" for s in BAND_LABELS)
    return f"""WITH {FEATURES_CTE_SQL},
b AS (SELECT label, CASE {whens} ELSE {len(BAND_EDGES) + 1} END AS band_index FROM features)
SELECT label, band_index::INTEGER AS band_index, [{labels}][band_index] AS band,
       count(*) AS posts
FROM b GROUP BY label, band_index"""


AFINN_BAND_COUNTS_SQL = _band_sql("afinn_score")
LOG_AFINN_BAND_COUNTS_SQL = _band_sql("log_afinn")

LABEL_EMOTION_SHARE_SQL = f"""WITH {TOKENS_CTE_SQL},
entries AS (SELECT DISTINCT word, sentiment FROM emotion_words WHERE sentiment IN {ops.EMOTIONS}),
hits AS (SELECT label, sentiment FROM tokens JOIN entries USING (word)),
grid AS (SELECT label, emotion, total
         FROM (SELECT label, count(*) AS total FROM hits GROUP BY label),
              (SELECT unnest({list(ops.EMOTIONS)}) AS emotion))
SELECT g.label, emotion, count(h.sentiment) AS hits, count(h.sentiment) / any_value(total) AS share
FROM grid g LEFT JOIN hits h ON g.label IS NOT DISTINCT FROM h.label AND g.emotion = h.sentiment
GROUP BY g.label, emotion"""

SENTIMENT_WORD_CONTRIBUTIONS_SQL = f"""WITH {TOKENS_CTE_SQL},
c AS (SELECT label, word, value::INTEGER AS value, count(*) AS n, value * count(*) AS contribution
      FROM tokens JOIN word_scores USING (word) GROUP BY label, word, value)
SELECT *, rank() OVER (PARTITION BY label ORDER BY abs(contribution) DESC)::INTEGER AS rank
FROM c QUALIFY rank <= 10"""

NEGATION_EFFECT_BY_LABEL_SQL = f"""WITH {TOKENS_CTE_SQL},
before AS (SELECT post_id, position + 1 AS position, word IN {NEGATIONS} OR word LIKE '%n''t' AS negated FROM all_words),
s AS (SELECT post_id, sum(value) AS total, count(*) AS scored, count(*) FILTER (WHERE negated) AS negated,
             sum(CASE WHEN negated THEN -value ELSE value END) AS adjusted
      FROM tokens JOIN word_scores USING (word) LEFT JOIN before USING (post_id, position) GROUP BY post_id)
SELECT label, count(*) AS posts, coalesce(sum(scored), 0)::BIGINT AS scored_words,
       coalesce(sum(negated), 0)::BIGINT AS negated_words,
       avg(coalesce(total, 0))::DOUBLE AS mean_afinn, avg(coalesce(adjusted, 0))::DOUBLE AS mean_adjusted
FROM clean LEFT JOIN s USING (post_id) GROUP BY label"""
