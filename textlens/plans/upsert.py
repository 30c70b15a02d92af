"""Job that merges new and edited posts into a sentiment feature table.

The change batch holds whole post rows (``post_id, statement, status``). Their
features are computed with the same cleaning, tokens and lexicons as the full
table; a post that no longer survives cleaning has no fresh row and is
therefore deleted. The merged table is written as a new version in the shared
work folder (the input table is never modified), and applying the same batch
again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from textlens.operators.merge import merge_by_key
from textlens.plans.sentiment import build_features
from textlens.session import write_table


def upsert_post_features(features: DataFrame, changes: DataFrame, stop_words: DataFrame,
                         profile: DataFrame) -> DataFrame:
    """Write ``features`` merged with the features of ``changes``, by post_id."""
    changed = changes.select("post_id", "statement", "status")
    fresh = build_features(changed, stop_words, profile)
    return write_table(merge_by_key(features, changed, fresh), "sentiment_features")
