"""Connected components of the host graph (who talks to whom).

Implements the alternating large-star / small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014) with DataFrame joins and
aggregates. No neighbour list is ever collected: each step computes the minimum neighbour
of every node with a partial aggregation and re-links edges with a join, so a hub node with
millions of neighbours costs an aggregate, not a giant group. Lineage is cut with a
reliable checkpoint in the session's checkpoint folder after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicweave.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("a").agg(F.min("b").alias("mb")).select("a", F.least(F.col("a"), F.col("mb")).alias("m"))
    return d.filter(F.col("b") > F.col("a")).join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # orient each edge from the larger to the smaller node
    o = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(F.col("a") != F.col("b"))
    m = o.groupBy("a").agg(F.min("b").alias("m"))
    linked = o.join(m, "a")
    to_min = linked.filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    self_to_min = m.select("a", F.col("m").alias("b"))
    return to_min.unionByName(self_to_min).distinct()


def _converged(edges: DataFrame) -> bool:
    """True when the edges form stars: no node is both a leaf and a root, and every leaf has
    exactly one root. One aggregate over the edge list decides it."""
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("root")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("root"))
    )
    bad = (
        ends.groupBy("n")
        .agg(F.sum("leaf").alias("leaf"), F.max("root").alias("root"))
        .filter((F.col("leaf") > 1) | ((F.col("leaf") >= 1) & (F.col("root") >= 1)))
    )
    return bad.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint_input: bool = True) -> DataFrame:
    """``node, component`` where component is the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b`` (undirected).
    Nodes without edges form their own component. Each round's edge set is written as a
    reliable checkpoint before the next round reads it. Pass ``checkpoint_input=False`` when
    ``edges`` is already a checkpoint or a written table.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.filter(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    e = e.distinct()
    if checkpoint_input:
        e = e.checkpoint()
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        if _converged(e):
            break
    # converged: every edge links a leaf (a) to the minimum of its component (b)
    labelled = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.select("node").distinct().join(labelled, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def host_components(flows: DataFrame) -> DataFrame:
    """``host, component, size`` for the graph whose edges are flows between two addresses.

    The distinct address pairs are checkpointed once, so the flows are read and decoded a
    single time for both the node list and the edges.
    """
    checkpoint_root(flows.sparkSession)
    pairs = flows.select(F.col("ip_src").alias("a"), F.col("ip_dst").alias("b")).distinct().checkpoint()
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    comp = connected_components(nodes, pairs, checkpoint_input=False)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("host"), "component", "size")
