"""Reading a CSV export of posts.

The export has a header whose first column has no name, RFC 4180 quoting
(doubled quotes; commas and newlines inside quotes) and backslashes as plain
characters. Values are trimmed of spaces and tabs, and an empty value, a quoted
empty value or ``NA`` becomes null.

A quoted newline means a record can span lines, so each file must be read by
one task (``multiLine``). At scale, export many files: Spark reads them in
parallel, one task per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSTS_CSV_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("statement", T.StringType()),
    T.StructField("status", T.StringType()),
])

# Values read as missing once trimmed.
MISSING_VALUES = ("", "NA")
#: An export starts a new file after so many posts, as each file is read by one task.
POSTS_PER_FILE = 100_000
_EDGE_BLANKS = r"\A[ \t]+|[ \t]+\z"


def _clean_field(c: Column) -> Column:
    trimmed = F.regexp_replace(c, _EDGE_BLANKS, "")
    return F.when(~trimmed.isin(*MISSING_VALUES), trimmed)


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """``post_id bigint, statement string, status string`` from a headed CSV.

    The schema is declared, never inferred, so the scan is one pass and the
    types cannot drift between files. A malformed record fails the read
    instead of turning into a row of nulls.
    """
    raw = (spark.read.schema(POSTS_CSV_SCHEMA)
           .option("header", True)
           .option("multiLine", True)
           .option("quote", '"')
           .option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST")
           .csv(path))
    return raw.select("post_id", _clean_field(F.col("statement")).alias("statement"),
                      _clean_field(F.col("status")).alias("status"))


def write_posts_csv(posts: DataFrame, path: str, posts_per_file: int = POSTS_PER_FILE) -> None:
    """Write ``post_id, statement, status`` as a headed CSV export whose first
    column has no name: quotes doubled, null and empty values as empty fields,
    white space kept. No file holds more than ``posts_per_file`` posts."""
    (posts.select(F.col("post_id").alias(""), "statement", "status")
     .write.mode("errorifexists")
     .option("header", True)
     .option("maxRecordsPerFile", posts_per_file)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
