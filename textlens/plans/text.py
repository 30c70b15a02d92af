"""Jobs that clean posts and split them into words and word pairs.

Each job takes a session and the folder holding the input tables and returns a
DataFrame. Jobs whose output is a table other jobs build on (cleaned posts,
quarantine, tokens, bigrams) write it to the shared work folder and return the
written table.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.functions.text import NOISE_WORDS
from textlens.operators import profiles
from textlens.operators import text as ops
from textlens.session import write_table
from textlens.sources.tables import read_posts, read_stop_words

# DuckDB spellings of Java's Unicode-aware classes: \w, \S and \s.
_W = r"[\p{L}\p{M}\p{Nd}\p{Pc}]"
_NS = r"[^\s\x0B\x{85}\p{Z}]"
_S = r"[\s\x0B\x{85}\p{Z}]"
_NOISE_LIST = ", ".join(f"'{w}'" for w in NOISE_WORDS)

CLEAN_TEXT_SQL = (
    "trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "replace(lower(statement), '’', ''''), "
    f"'http{_NS}+|www{_NS}+', ' ', 'g'), '@{_W}+', ' ', 'g'), '#{_W}+', ' ', 'g'), "
    r"'[^a-z\s\x0B\x{85}\p{Z}'']', ' ', 'g'), "
    f"'{_S}+', ' ', 'g'), ' ')"
)

CLEAN_CTE_SQL = f"""
cleaned AS (
  SELECT post_id, statement, status AS label, {CLEAN_TEXT_SQL} AS text FROM posts
),
counted AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN 0
                 ELSE len(string_split(text, ' ')) END::INTEGER AS word_count
  FROM cleaned
),
clean AS (
  SELECT post_id, label, text, word_count FROM counted
  WHERE text IS NOT NULL AND text <> '' AND word_count >= 5
),
matches AS (
  SELECT post_id, label, regexp_extract_all(text, '[a-z]+(?:''[a-z]+)*') AS m FROM clean
),
all_words AS (
  SELECT post_id, label, unnest(m) AS word,
         generate_subscripts(m, 1)::INTEGER AS position
  FROM matches
)"""

TOKENS_CTE_SQL = CLEAN_CTE_SQL + f""",
tokens AS (
  SELECT post_id, position, label, word FROM all_words
  WHERE regexp_full_match(word, '[a-z]+') AND length(word) >= 3
    AND word NOT IN ({_NOISE_LIST})
    AND word NOT IN (SELECT word FROM stop_words)
)"""

BIGRAMS_CTE_SQL = CLEAN_CTE_SQL + """,
pairs AS (
  SELECT a.post_id, a.position, a.label, a.word AS word1, b.word AS word2
  FROM all_words a JOIN all_words b ON a.post_id = b.post_id AND b.position = a.position + 1
),
bigrams AS (
  SELECT post_id, position, label, word1 || ' ' || word2 AS bigram FROM pairs
  WHERE regexp_full_match(word1, '[a-z]+') AND length(word1) >= 3
    AND regexp_full_match(word2, '[a-z]+') AND length(word2) >= 3
    AND word1 NOT IN (SELECT word FROM stop_words)
    AND word2 NOT IN (SELECT word FROM stop_words)
)"""

CLEAN_POSTS_SQL = f"WITH {CLEAN_CTE_SQL} SELECT * FROM clean"

REJECTED_POSTS_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT p.post_id, p.statement, p.status,
       CASE WHEN p.statement IS NULL THEN 'null' WHEN c.text = '' THEN 'empty'
            ELSE 'short' END AS reason,
       c.word_count
FROM posts p JOIN counted c USING (post_id)
WHERE NOT (c.text IS NOT NULL AND c.text <> '' AND c.word_count >= 5)"""

TOKENIZE_POSTS_SQL = f"WITH {TOKENS_CTE_SQL} SELECT * FROM tokens"

CLEAN_BIGRAMS_SQL = f"WITH {BIGRAMS_CTE_SQL} SELECT * FROM bigrams"


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned posts table: ``post_id, label, text, word_count``."""
    return write_table(ops.clean_posts(read_posts(spark, data_dir)), "clean_posts")


def rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of posts that cleaning drops, with reasons."""
    return write_table(ops.rejected_posts(read_posts(spark, data_dir)), "rejected_posts")


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept word occurrences (not written)."""
    clean = ops.clean_posts(read_posts(spark, data_dir))
    return ops.tokenize_posts(clean, read_stop_words(spark, data_dir))


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept word-pair occurrences (not written)."""
    clean = ops.clean_posts(read_posts(spark, data_dir))
    return ops.clean_bigrams(clean, read_stop_words(spark, data_dir))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens table: ``post_id, position, label, word``."""
    return write_table(tokens(spark, data_dir), "tokens")


def clean_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bigrams table: ``post_id, position, label, bigram``."""
    return write_table(bigrams(spark, data_dir), "bigrams")


def post_length_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each label's surviving posts are, in cleaned words: count, mean,
    quartiles and range. Length is one of the classifiers' predictors."""
    return profiles.length_profile(ops.clean_posts(read_posts(spark, data_dir)))


POST_LENGTH_BY_LABEL_SQL = f"""WITH {CLEAN_CTE_SQL}
SELECT label, count(*) AS posts, avg(word_count)::DOUBLE AS mean_words,
       quantile_cont(word_count, 0.25)::DOUBLE AS q1,
       quantile_cont(word_count, 0.5)::DOUBLE AS median,
       quantile_cont(word_count, 0.75)::DOUBLE AS q3,
       min(word_count)::INTEGER AS min_words, max(word_count)::INTEGER AS max_words
FROM clean GROUP BY label"""
