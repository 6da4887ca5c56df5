"""Group products by the connected components of the similarity graph.

Uses alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014). The number of iterations grows with the logarithm of a component's size, not
with its diameter. No step collects a node's adjacency list: each is a map-side minimum followed by
a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers
from shelfwise.operators.joins import skew_join
from shelfwise.operators.similarity import MIN_SIMILARITY, similarity_edges
from shelfwise.runtime import Scratch, materialize, materialized


@materialized
def similar_product_groups(
    lists: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Label each product in the similarity lists with its component's smallest id and size.

    Two products are connected if either lists the other strictly above ``min_similarity``.
    """
    edges = materialize(similarity_edges(lists))
    links = edges.filter(f"similarity > {numbers.double_literal(min_similarity)}")
    roots = connected_components(links.select("product_id", "similar_id"))
    products = lists.select("product_id").union(edges.select("similar_id")).distinct()
    grouped = products.join(
        roots.toDF("product_id", "root"), "product_id", "left"
    ).selectExpr("product_id", "coalesce(root, product_id) AS group_id")
    sizes = grouped.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    return skew_join(grouped, sizes, ["group_id"]).select(
        "product_id", "group_id", "group_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for two-column ``edges``, omitting the roots (the smallest ids)."""
    links = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    scratch = Scratch()
    while True:
        links = scratch.advance(_small_star(_large_star(links)))
        if _is_star_forest(links):
            return links.toDF("node", "root")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.expr("min(low) AS lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    joined = skew_join(
        links, _min_neighbours(links).toDF("low", "lowest"), ["low"], "left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    joined = skew_join(links, _min_neighbours(links), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
