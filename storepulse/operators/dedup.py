"""Keyed reductions: one row per key, chosen by an ordering.

Written as ``row_number() == 1`` over the key, which Spark plans as a
per-group limit on both sides of the shuffle: each map task forwards at most
one row per key, so a hot key never gathers its rows in one task, and the
columns the caller does not use are pruned from the scan.  Exact
redelivered copies agree in every column, so whichever copy wins is the
same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    ordering = [F.col(c).desc() if largest else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)) -> DataFrame:
    """Whole row with the largest ``order`` per key."""
    return _pick(df, keys, order, largest=True)


def earliest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ts", "seq")) -> DataFrame:
    """Whole row with the smallest ``order`` per key."""
    return _pick(df, keys, order, largest=False)


def one_per_position(df: DataFrame, position: Sequence[str] = ("seq",)) -> DataFrame:
    """Drop redelivered copies: rows equal in their source position are one."""
    return df.dropDuplicates(list(position))
