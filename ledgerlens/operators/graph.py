"""Connected components of a graph given as a table of edges.

Edges are rewritten until every component is a star around its least node
(alternating large-star and small-star steps). A step points the neighbours
of a node at the least node among them, so distances shrink by a factor and
long chains take few rounds. Each step is a partial aggregate and a join on
nodes; no component is ever gathered in one place. Every round is written to
the shared checkpoint folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import config


def components_of_edges(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node on an edge; the component is its least reachable node."""
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")) \
        .where(F.col("node") != F.col("near")).distinct()
    pairs = config.materialize(pairs)
    state = _signature(pairs)
    while True:
        pairs = config.materialize(_small_star(_large_star(pairs)))
        before, state = state, _signature(pairs)
        if state == before:
            roots = pairs.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            return pairs.select("node", F.col("near").alias("component")).unionByName(roots)


def _large_star(pairs: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at the least node around it."""
    both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least")) \
        .select("node", F.least("node", "least").alias("least"))
    return both.where(F.col("near") > F.col("node")).join(least, "node") \
        .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the least of them."""
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    moved = pairs.join(least, "node").where(F.col("near") != F.col("least")) \
        .select(F.col("near").alias("node"), F.col("least").alias("near"))
    return moved.unionByName(least.withColumnRenamed("least", "near")).distinct()


def _signature(pairs: DataFrame) -> tuple:
    """Row count and two order-free sums of row hashes: equal only if no edge changed."""
    h = F.xxhash64("node", "near")
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(h.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(h, 32))).first())


def connected_components(edges: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """Component of every node: ``(node, component)`` where component is the
    least node (byte order) reachable through shared links."""
    edges = config.materialize(edges.select(F.col(node).alias("node"), F.col(link).alias("link")).distinct())
    least = edges.groupBy("link").agg(F.min("node").alias("least"))
    component = components_of_edges(edges.join(least, "link").select("node", "least"), "node", "least")
    return edges.select("node").distinct().join(component, "node", "left") \
        .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))


def groups_of_at_least(components: DataFrame, node: str = "node", size: int = 2) -> DataFrame:
    """Members of components with at least ``size`` nodes, with the size."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes.where(F.col("group_size") >= size), "component") \
        .select(node, F.col("component").alias("group_id"), "group_size")
