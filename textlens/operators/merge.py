"""Keyed merge of a change batch into a table.

The merge is a left anti join of the table against the changed keys plus a
union with the fresh rows: every changed key is replaced (or deleted, when it
has no fresh row), every other row is kept as is. The result depends only on
the table and the batch, so replaying a batch gives the same table. The
changed keys are usually few; adaptive execution then broadcasts them and the
table is scanned once, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_by_key(table: DataFrame, changed_keys: DataFrame, fresh: DataFrame,
                 key: str = "post_id") -> DataFrame:
    """``table`` with the rows of ``changed_keys`` replaced by ``fresh``."""
    kept = table.join(changed_keys.select(key).distinct(), key, "left_anti")
    return kept.unionByName(fresh.select(*table.columns))
