"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmart.operators.relational.skew import find_hot_keys, lookup_join
from talkmart.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of non-null node IDs. The large-star and small-star steps of Kiveris
    et al. (2014) are applied until each component is a star, which in practice takes a logarithmic
    number of iterations. Minima are aggregated and joined back with hot keys salted, so no task
    collects all of a node's neighbours. Each iteration is materialized, which truncates lineage.
    """
    node_cols = edges.columns
    edges = edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    while True:
        edges = materialize(edges.filter("node != root").distinct())
        endpoints = edges.selectExpr(
            "stack(2, node, true, root, false) AS (node, has_root)"
        )
        # Check for convergence: in a star, a node that has a root has no other edge.
        nodes = endpoints.groupBy("node").agg(
            F.expr("any(has_root) AND count(*) > 1 AS unsettled")
        )
        if nodes.filter("unsettled").isEmpty():
            return edges
        hot_keys = find_hot_keys(endpoints, ["node"])
        edges = _small_star(materialize(_large_star(edges, hot_keys)), hot_keys)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, hot_keys: dict[int, int]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(
        edges, minima, ["root"], spread_by=["node"], how="left", hot=hot_keys
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, hot_keys: dict[int, int]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges), ["node"], spread_by=["root"], hot=hot_keys
    )
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
