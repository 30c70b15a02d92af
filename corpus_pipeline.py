"""From raw documents to training tokens: five stages, each written before the next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from textlens.llm.bpe import encode_texts
from textlens.llm.mixing import mix_documents
from textlens.llm.near_duplicates import keep_one_of_each_group
from textlens.llm.passages import remove_repeated_passages
from textlens.llm.quality import keep_good_texts
from textlens.session import write_table
from textlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop junk: very short, repetitive or outlying texts."""
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that another document has too."""
    return remove_repeated_passages(docs)


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out low-quality and toxic texts to their target shares."""
    return mix_documents(docs, read_table(spark, data_dir, "labels"))


def byte_pairs(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates),
          ("repeated passages", repeated_passages), ("target mix", target_mix),
          ("byte pairs", byte_pairs)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` that pass all stages, with their ``token_ids``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
