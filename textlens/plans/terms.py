"""Jobs that count and weight words and word pairs.

Which words distinguish each label? The flagship job,
:func:`distinctive_words_by_label`, weights every word by TF-IDF with each label
taken as one document and keeps each label's ten best (ties kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import terms as ops
from textlens.operators import text as text_ops
from textlens.plans.text import BIGRAMS_CTE_SQL, TOKENS_CTE_SQL, bigrams, tokens
from textlens.sources.tables import read_stop_words, read_table

TOP_WORDS_K = 500
TOP_BIGRAMS_K = 200
DISTINCTIVE_K = 10


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.term_counts(tokens(spark, data_dir), "word")


def corpus_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.term_counts(bigrams(spark, data_dir), "bigram")


def word_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.term_counts_by(tokens(spark, data_dir), ["label"], "word")


def post_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_term_counts(tokens(spark, data_dir), "word")


def label_word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.label_tfidf(tokens(spark, data_dir), "word")


def distinctive_words_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinctive_terms(tokens(spark, data_dir), DISTINCTIVE_K, "word")


def label_pair_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words tell two labels apart, such as depression and anxiety?"""
    return ops.label_contrasts(tokens(spark, data_dir), DISTINCTIVE_K)


def distinctive_words(spark: SparkSession, data_dir: str, table: str, id_col: str, text_col: str,
                      label_col: str) -> DataFrame:
    """The distinctive-words report on any table of labelled texts."""
    posts = text_ops.as_posts(read_table(spark, data_dir, table), id_col, text_col, label_col)
    words = text_ops.tokenize_posts(text_ops.clean_posts(posts), read_stop_words(spark, data_dir))
    return ops.distinctive_terms(words, DISTINCTIVE_K, "word")


def distinctive_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ten words most distinguish the documents of each language."""
    return distinctive_words(spark, data_dir, "documents", "doc_id", "text", "lang")


def distinctive_bigrams_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's ten highest TF-IDF word pairs, each label one document: the
    phrases, rather than single words, that set a label apart."""
    return ops.distinctive_terms(bigrams(spark, data_dir), DISTINCTIVE_K, "bigram")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_terms(tokens(spark, data_dir), TOP_WORDS_K, "word")


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_terms(bigrams(spark, data_dir), TOP_BIGRAMS_K, "bigram")


def post_word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    occurrences = tokens(spark, data_dir)
    vocabulary = ops.top_terms(occurrences, TOP_WORDS_K, "word")
    return ops.post_tfidf(occurrences, vocabulary, "word")


def post_bigram_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    occurrences = bigrams(spark, data_dir)
    vocabulary = ops.top_terms(occurrences, TOP_BIGRAMS_K, "bigram")
    return ops.post_tfidf(occurrences, vocabulary, "bigram")


def word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_cloud_terms(tokens(spark, data_dir), 80, 3, "word")


CORPUS_WORD_COUNTS_SQL = f"""WITH {TOKENS_CTE_SQL}
SELECT word, count(*) AS n, count(DISTINCT post_id) AS posts FROM tokens GROUP BY word"""

CORPUS_BIGRAM_COUNTS_SQL = f"""WITH {BIGRAMS_CTE_SQL}
SELECT bigram, count(*) AS n, count(DISTINCT post_id) AS posts FROM bigrams GROUP BY bigram"""

WORD_COUNTS_BY_LABEL_SQL = f"""WITH {TOKENS_CTE_SQL}
SELECT label, word, count(*) AS n FROM tokens GROUP BY label, word"""

POST_WORD_COUNTS_SQL = f"""WITH {TOKENS_CTE_SQL}
SELECT post_id, word, count(*) AS n FROM tokens GROUP BY post_id, word"""


def _label_tfidf_cte(cte: str, table: str, term: str) -> str:
    return f"""{cte},
lw AS (SELECT label, {term}, count(*) AS n FROM {table} GROUP BY label, {term}),
tot AS (SELECT label, sum(n) AS total FROM lw GROUP BY label),
nd AS (SELECT count(*) AS n_docs FROM tot),
dfw AS (SELECT {term}, count(*) AS df FROM lw GROUP BY {term}),
tfidf AS (
  SELECT lw.label, lw.{term}, lw.n, lw.n / tot.total AS tf,
         ln(nd.n_docs / dfw.df) AS idf, (lw.n / tot.total) * ln(nd.n_docs / dfw.df) AS tf_idf
  FROM lw JOIN tot ON lw.label IS NOT DISTINCT FROM tot.label
          JOIN dfw ON lw.{term} = dfw.{term}, nd
)"""


def _distinctive_terms_sql(cte: str, k: int) -> str:
    return f"""WITH {cte},
ranked AS (SELECT *, rank() OVER (PARTITION BY label ORDER BY tf_idf DESC)::INTEGER AS rank
           FROM tfidf)
SELECT * FROM ranked WHERE rank <= {k}"""


_LABEL_TFIDF_CTE = _label_tfidf_cte(TOKENS_CTE_SQL, "tokens", "word")

LABEL_WORD_TFIDF_SQL = f"WITH {_LABEL_TFIDF_CTE} SELECT * FROM tfidf"

DISTINCTIVE_WORDS_BY_LABEL_SQL = _distinctive_terms_sql(_LABEL_TFIDF_CTE, DISTINCTIVE_K)

DISTINCTIVE_WORDS_BY_LANGUAGE_SQL = _distinctive_terms_sql(
    "posts AS (SELECT doc_id AS post_id, text AS statement, lang AS status FROM documents), "
    + _LABEL_TFIDF_CTE, DISTINCTIVE_K)

DISTINCTIVE_BIGRAMS_BY_LABEL_SQL = _distinctive_terms_sql(
    _label_tfidf_cte(BIGRAMS_CTE_SQL, "bigrams", "bigram"), DISTINCTIVE_K)


def _top_terms_sql(cte: str, table: str, term: str, k: int) -> str:
    return f"""WITH {cte},
c AS (SELECT {term}, count(*) AS n FROM {table} GROUP BY {term}),
r AS (SELECT {term}, n, rank() OVER (ORDER BY n DESC)::INTEGER AS rank FROM c)
SELECT * FROM r WHERE rank <= {k}"""


TOP_WORDS_SQL = _top_terms_sql(TOKENS_CTE_SQL, "tokens", "word", TOP_WORDS_K)
TOP_BIGRAMS_SQL = _top_terms_sql(BIGRAMS_CTE_SQL, "bigrams", "bigram", TOP_BIGRAMS_K)


def _post_tfidf_sql(cte: str, table: str, term: str, k: int) -> str:
    return f"""WITH {cte},
c AS (SELECT {term}, count(*) AS n FROM {table} GROUP BY {term}),
vocab AS (SELECT {term} FROM (SELECT {term}, rank() OVER (ORDER BY n DESC) AS r FROM c)
          WHERE r <= {k}),
kept AS (SELECT * FROM {table} WHERE {term} IN (SELECT {term} FROM vocab)),
pc AS (SELECT post_id, {term}, count(*) AS n FROM kept GROUP BY post_id, {term}),
tot AS (SELECT post_id, sum(n) AS total FROM pc GROUP BY post_id),
nd AS (SELECT count(*) AS n_docs FROM tot),
dft AS (SELECT {term}, count(*) AS df FROM pc GROUP BY {term})
SELECT pc.post_id, pc.{term}, pc.n, pc.n / tot.total AS tf, ln(nd.n_docs / dft.df) AS idf,
       (pc.n / tot.total) * ln(nd.n_docs / dft.df) AS tf_idf
FROM pc JOIN tot USING (post_id) JOIN dft USING ({term}), nd"""


POST_WORD_TFIDF_SQL = _post_tfidf_sql(TOKENS_CTE_SQL, "tokens", "word", TOP_WORDS_K)
POST_BIGRAM_TFIDF_SQL = _post_tfidf_sql(BIGRAMS_CTE_SQL, "bigrams", "bigram", TOP_BIGRAMS_K)

WORD_CLOUD_TERMS_SQL = f"""WITH {TOKENS_CTE_SQL},
lw AS (SELECT label, word, count(*) AS n FROM tokens GROUP BY label, word),
mx AS (SELECT label, max(n) AS top FROM lw GROUP BY label),
kept AS (SELECT lw.* FROM lw JOIN mx ON lw.label IS NOT DISTINCT FROM mx.label
         WHERE lw.n >= 3 OR mx.top < 3),
placed AS (SELECT label, word, n,
                  row_number() OVER (PARTITION BY label ORDER BY n DESC, word)::INTEGER AS position
           FROM kept)
SELECT * FROM placed WHERE position <= 80"""

LABEL_PAIR_CONTRAST_SQL = f"""WITH {TOKENS_CTE_SQL},
c AS (SELECT label, word, count(*) AS n FROM tokens WHERE label IS NOT NULL GROUP BY ALL),
t AS (SELECT label, sum(n) AS total FROM c GROUP BY label),
p AS (SELECT a.label AS label_a, b.label AS label_b, a.total AS ta, b.total AS tb
      FROM t a JOIN t b ON a.label < b.label),
u AS (SELECT p.*, w.word, coalesce(ca.n, 0) AS n_a, coalesce(cb.n, 0) AS n_b
      FROM p CROSS JOIN (SELECT DISTINCT word FROM c) w
      LEFT JOIN c ca ON ca.label = label_a AND ca.word = w.word
      LEFT JOIN c cb ON cb.label = label_b AND cb.word = w.word
      WHERE ca.n IS NOT NULL OR cb.n IS NOT NULL),
z AS (SELECT *, (ln((n_a + 0.5::DOUBLE) / (ta - n_a + 0.5::DOUBLE)) - ln((n_b + 0.5::DOUBLE) / (tb - n_b + 0.5::DOUBLE)))
             / sqrt(1 / (n_a + 0.5::DOUBLE) + 1 / (ta - n_a + 0.5::DOUBLE)
                    + 1 / (n_b + 0.5::DOUBLE) + 1 / (tb - n_b + 0.5::DOUBLE)) AS z FROM u),
l AS (SELECT *, CASE WHEN z > 0 THEN label_a ELSE label_b END AS leans_to FROM z WHERE z <> 0)
SELECT label_a, label_b, word, leans_to, n_a, n_b, z,
       rank() OVER (PARTITION BY label_a, label_b, leans_to ORDER BY abs(z) DESC)::INTEGER AS rank
FROM l QUALIFY rank <= 10"""
