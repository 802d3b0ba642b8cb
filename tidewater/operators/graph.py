"""Connected components of an undirected edge list, by alternating large-star and
small-star rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).

Every round is a min-aggregation per node plus a join back to the edges, so a node of huge
degree is aggregated map-side and never gathered in one task. Each round maps every edge
to at most two edges, so the edge set never grows beyond twice the input; the rounds
converge in O(log^2 n) (in practice a few times log n), leaving every component as a star
around its smallest node. The edge set is checkpointed every round to cut lineage, and
one aggregation per round tells the driver whether only stars are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def _both_ways(pairs: DataFrame, distinct: bool = True) -> DataFrame:
    both = (pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
            .where(F.col("u") != F.col("v")))
    return both.distinct() if distinct else both


def _large_star(d: DataFrame) -> DataFrame:
    # Each edge {a, b} with a < b is handled at a: b is re-linked to the minimum of a's
    # neighbourhood (a included).
    m = d.groupBy("u").agg(F.min("v").alias("mv")).select(
        "u", F.least(F.col("u"), F.col("mv")).alias("m"))
    out = d.where(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    # Repeated edges only cost size; the round ends with one distinct after small-star.
    return _both_ways(out, distinct=False)


def _small_star(d: DataFrame) -> DataFrame:
    # Each node b links itself and its smaller neighbours to the smallest of them.
    smaller = d.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    # Every edge has a larger end, which has a smaller neighbour, so no edge is lost.
    return _both_ways(smaller.join(m, "u").select(
        F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: component is the smallest node id in the node's component.

    ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst`` (undirected). Node ids
    must be orderable; isolated nodes are their own component. Rounds go on until all
    components are found.
    """
    checkpoint_root(edges.sparkSession)
    d = _both_ways(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))).checkpoint()
    # Done once every edge joins the centre of a star, its smallest node, to a node without
    # other edges.
    while not (d.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("degree"))
               .where("m < u and degree > 1").isEmpty()):
        d = _small_star(_large_star(d)).checkpoint()
    comp = d.groupBy("u").agg(F.min("v").alias("mv")).select(
        F.col("u").alias("node"), F.least(F.col("u"), F.col("mv")).alias("component"))
    all_nodes = nodes.select("node").distinct()
    return (all_nodes.join(comp, "node", "left")
            .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component")))
