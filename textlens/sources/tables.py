"""Readers for the Parquet tables the jobs consume.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Columns are selected explicitly so that the scan reads only
what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTS_COLUMNS = ("post_id", "statement", "status")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """What changes when a table's files do: their rows and their latest time of change."""
    files = read_table(spark, data_dir, name).select("_metadata.file_modification_time")
    return tuple(files.agg(F.count("*"), F.max("file_modification_time")).first())


def spread_by_post(df: DataFrame) -> DataFrame:
    """Hash-partition by ``post_id`` when the scan gives fewer tasks than cores.

    A large input already splits into many scan tasks and is left alone. A
    small file of few row groups would otherwise clean and tokenize all text in
    one task; partitioning it by ``post_id`` also lets later per-post
    aggregations reuse the partitioning instead of shuffling again.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "post_id")
    return df


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts as loaded: ``post_id bigint, statement string, status string``."""
    df = read_table(spark, data_dir, "posts")
    return spread_by_post(df.select(F.col("post_id").cast("bigint"),
                                    F.col("statement").cast("string"),
                                    F.col("status").cast("string")))


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop words: ``word string, lexicon string``; a word may repeat."""
    return read_table(spark, data_dir, "stop_words").select("word", "lexicon")


def read_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored lexicon: ``word string, value int``."""
    return read_table(spark, data_dir, "word_scores").select(
        "word", F.col("value").cast("int"))


def read_polarity_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity lexicon: ``word string, sentiment string``."""
    return read_table(spark, data_dir, "polarity_words").select("word", "sentiment")


def read_emotion_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion lexicon: ``word string, sentiment string``."""
    return read_table(spark, data_dir, "emotion_words").select("word", "sentiment")


def read_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model outputs: ``post_id, model, prediction, label``."""
    return read_table(spark, data_dir, "scored_posts").select(
        F.col("post_id").cast("bigint"), "model", "prediction", "label")


def read_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model outputs: ``post_id, model, class, probability``."""
    return read_table(spark, data_dir, "class_probabilities").select(
        F.col("post_id").cast("bigint"), "model", "class", "probability")
