"""Jobs that run the post streams over a dataset folder until every file
present has been read (``availableNow``), then return the maintained table.
Run the same stream without ``available_now`` to keep it going as new post
files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.plans.classify import save_sentiment_classifier
from textlens.plans.sentiment import word_profile
from textlens.sources.tables import read_stop_words, table_path
from textlens.streaming import posts as streams


def posts_source(data_dir: str) -> str:
    """The posts table as a stream path: a glob, which matches the table
    whether it is one Parquet file or a folder of them (a file stream source
    needs a folder or a pattern, not a single file)."""
    return table_path(data_dir, "posts") + "*"


def stream_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = streams.stream_paths(spark, "stream_post_sentiment")
    source = streams.read_posts_stream(spark, posts_source(data_dir))
    query = streams.start_post_sentiment(source, read_stop_words(spark, data_dir),
                                         word_profile(spark, data_dir), output, checkpoint)
    query.awaitTermination()
    return streams.read_post_sentiment(spark, output)


def classify_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the sentiment classifier, then predict the label of every post that arrives."""
    model_path = save_sentiment_classifier(spark, data_dir)
    output, checkpoint = streams.stream_paths(spark, "classify_post_stream")
    source = streams.read_posts_stream(spark, posts_source(data_dir))
    streams.start_post_classes(source, read_stop_words(spark, data_dir), word_profile(spark, data_dir),
                               model_path, output, checkpoint).awaitTermination()
    return streams.read_post_sentiment(spark, output)


def stream_label_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = streams.stream_paths(spark, "stream_label_word_counts")
    source = streams.read_posts_stream(spark, posts_source(data_dir))
    query = streams.start_label_word_counts(source, read_stop_words(spark, data_dir), output,
                                            checkpoint)
    query.awaitTermination()
    return streams.read_label_word_counts(spark, output)
