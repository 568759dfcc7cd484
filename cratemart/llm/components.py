"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemart.llm.frames import with_group_totals
from cratemart.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` (the smallest reachable id) for a two-column edge list.

    The smallest id in each component has no output row. The algorithm never increases the edge
    count and takes about log n iterations. Each is materialized, so losing an executor costs at
    most one iteration.
    """
    oriented_edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = materialize(oriented_edges.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    neighbour_bounds = (
        _neighbours(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest"))
    )
    return neighbour_bounds.where("lowest < node AND lowest < highest").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among it and its neighbours."""
    with_min = with_group_totals(
        _neighbours(edges), ["node"], "neighbour", F.min("neighbour").alias("lowest")
    )
    larger = with_min.where("neighbour > node")
    return larger.select(
        F.col("neighbour").alias("high"), F.least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    with_min = with_group_totals(edges, ["high"], "low", F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
