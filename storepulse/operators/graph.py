"""Connected components of a bipartite graph by min-label propagation.

Nodes on the left carry labels; each round sends every left node's label to
its right neighbours and back, keeping the minimum.  Rounds are DataFrame
joins and aggregates (min combines map-side, so a node with a huge degree
is merged in partial aggregates, not in one task), and every round's labels
are checkpointed to the shared checkpoint folder to cut the lineage.  The
loop stops when no label changes.  Each round also lets every label jump to
its own label (pointer jumping), so long chains shrink geometrically
instead of one hop per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import shared_root


def bipartite_components(
    edges: DataFrame, left: str, right: str, left_nodes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest ``left`` value in its component.

    ``edges`` holds (left, right) pairs without nulls; ``left_nodes``
    optionally adds left nodes without edges, each its own component.
    Returns ``(left_labels, right_labels)`` with columns ``(node, ring)``.
    """
    shared_root(edges.sparkSession)
    edges = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().checkpoint()
    nodes = edges.select("l")
    if left_nodes is not None:
        nodes = nodes.unionByName(left_nodes.select(F.col(left).alias("l")))
    labels = nodes.distinct().select("l", F.col("l").alias("ring")).checkpoint()
    isolated = labels.join(edges.select("l").distinct(), "l", "left_anti").checkpoint()
    labels = labels.join(isolated.select("l"), "l", "left_anti")
    while True:
        right_labels = edges.join(labels, "l").groupBy("r").agg(F.min("ring").alias("ring"))
        hop = (
            edges.join(right_labels, "r")
            .groupBy("l")
            .agg(F.min("ring").alias("ring"))
        )
        # Pointer jumping: a label is itself a left node whose own label is
        # no larger, so following it shortens long chains each round.
        jump = hop.select(F.col("l").alias("ring"), F.col("ring").alias("_via"))
        new = (
            hop.join(jump, "ring", "left")
            .select("l", F.least("ring", F.coalesce("_via", "ring")).alias("ring"))
            .checkpoint()
        )
        changed = new.join(labels.withColumnRenamed("ring", "old"), "l").where(
            F.col("ring") != F.col("old")
        )
        labels = new
        if changed.isEmpty():
            break
    right_labels = edges.join(labels, "l").groupBy("r").agg(F.min("ring").alias("ring"))
    return (
        labels.unionByName(isolated).select(F.col("l").alias("node"), "ring"),
        right_labels.select(F.col("r").alias("node"), "ring"),
    )
