"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.frames import SaltedGroups
from runwatch.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its component. Edges are ``(high, low)`` with high > low.

    The number of iterations is logarithmic in practice, even for a long chain, and the edge count never grows. Each
    iteration is materialized to the shared checkpoint directory, and no step collects a node's adjacency list.
    """
    while True:
        edges_df = materialize(edges_df.distinct())
        bidirectional_df = edges_df.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        neighbours = SaltedGroups(bidirectional_df, "node", spread_by="neighbour")
        root = F.least(F.min("neighbour"), F.col("node")).alias("root")
        nodes_df = materialize(neighbours.summarise(root, F.count("*").alias("degree")))
        if nodes_df.filter("root < node AND degree > 1").count() == 0:
            return nodes_df.select("node", "root")
        large_star_df = (
            neighbours.join(nodes_df)
            .filter("neighbour > node")
            .selectExpr("neighbour AS high", "root AS low")
        )
        edges_df = _small_star(materialize(large_star_df))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    lower_neighbours = SaltedGroups(edges_df, "high", spread_by="low")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lower_neighbours.join(lower_neighbours.summarise(F.min("low").alias("lowest")))
        .select(new_high, "lowest")
        .toDF("high", "low")
    )
