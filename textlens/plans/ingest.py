"""Job that turns a CSV export of posts into the typed posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.session import write_table
from textlens.sources.csv import read_posts_csv


def ingest_posts_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the export with a declared schema and write it as the posts table."""
    return write_table(read_posts_csv(spark, csv_path), "posts")
