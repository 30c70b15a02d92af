"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str] | str,
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (a null label is a group).

    The right side's keys are renamed first, so both sides may derive from the
    same DataFrame without ambiguous column references.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])
