"""Ranking: top-N buckets and a global rank without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import shared_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_buckets(counts: DataFrame, key: str, count: str, n: int) -> DataFrame:
    """The ``n`` buckets with the largest ``count``; ties by ``key`` ascending.

    ``counts`` holds one row per bucket.  Spark plans ``orderBy + limit`` as a
    per-partition top-n followed by a merge of at most n rows per partition.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(key).asc()).limit(n)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(count).desc(), F.col(key).asc()))
    )


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Dense 1-based position of every row under a total ``order``.

    The rows are range-partitioned and sorted, written as a checkpoint so the
    ordering is fixed, then numbered as (rows in earlier partitions) + (index
    within the partition).  Only one count per partition reaches a single
    task, never the rows themselves.
    """
    shared_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_pos", _ROW_BITS)).checkpoint()
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    within = F.col("_pos") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + within + 1).cast("bigint"))
        .drop("_pos", "_part", "_offset")
    )
