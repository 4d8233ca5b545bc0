"""Connected components using alternating large-star and small-star steps.

Both steps preserve connectivity while redirecting edges towards the smallest node of each
component, until only stars remain (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014). Each step is an aggregation and a join, so no task holds a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tidegauge.llm.frames import with_group_aggregates, materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node id reachable from it.

    ``input_edges`` has two columns of node ids. Edge direction, duplicates, self-loops and edges
    with a null endpoint are ignored.
    """
    valid_edges = input_edges.toDF("a", "b").filter("a != b")
    edges = materialise(
        valid_edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.toDF("node", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``. Roots and isolated nodes use their own id."""
    joined = df.drop("component").join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = edges.join(materialise(min_neighbours), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, ["high"], F.min("low").alias("lowest")
    )
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    node_checks = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS fault")
    )
    return node_checks.filter("fault").isEmpty()
