"""Connected components of an undirected graph held as DataFrames.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
group-by and a join on the edge table, and the number of rounds grows with
the logarithm of the component size, not with its diameter, so long chains
converge quickly. Every round's edges are checkpointed to the session's
shared folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u < v, without loops or repeats."""
    return (edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .where(F.col("u") != F.col("v"))
            .distinct())


def _join_low(rows: DataFrame, low: DataFrame, key: str) -> DataFrame:
    """Join the smallest-neighbour table ``low`` to edge rows by ``key``.

    The key is wrapped in a struct so that both sides are shuffled for the
    join itself: adaptive execution can then split the rows of a hub, which it
    cannot do when the join reuses the partitioning of the group-by below.
    """
    low = low.withColumnRenamed(key, "low_key")
    return rows.join(low, F.struct(rows[key].alias("k")) == F.struct(low["low_key"].alias("k")))


def _large_star(e: DataFrame) -> DataFrame:
    # Link every larger neighbour of a node to the smallest node it sees.
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normalise(_join_low(e, low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    # Link a node and its smaller neighbours to the smallest of them.
    low = e.groupBy("v").agg(F.min("u").alias("m"))
    spokes = _join_low(e, low, "v").select(F.col("u"), F.col("m").alias("v"))
    centre = low.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _normalise(spokes.unionByName(centre))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every larger end has one smaller end and is no smaller end itself.

    Edges run from smaller to larger node, so the graph is then a set of
    stars, each centred on its smallest node: the rounds' fixed point.
    """
    ends = (e.select(F.col("v").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre"))
            .unionByName(e.select(F.col("u").alias("node"), F.lit(0).alias("leaf"),
                                  F.lit(1).alias("centre"))))
    mixed = (ends.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
             .where(F.col("leaf") + F.col("centre") > 1).where("leaf > 0"))
    return mixed.limit(1).count() == 0


def component_labels(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge to another node.

    ``edges`` has src and dst (any direction, repeats and loops allowed).
    Returns one row per such node: node and component, the smallest node
    reachable from it. Runs until the edges form stars, however many rounds
    that takes; each round at least halves the distance to the centre.
    """
    shared_dir(edges.sparkSession)
    e = _normalise(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))).checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    return (e.select(F.col("v").alias("node"), F.col("u").alias("component"))
            .unionByName(e.select(F.col("u").alias("node"), F.col("u").alias("component"))
                         .distinct()))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has column node; ``edges`` has src and dst (any direction,
    repeats allowed). Returns node, component and size (nodes in the
    component). A node without edges is a component of one.
    """
    all_nodes = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    labelled = (all_nodes.join(component_labels(edges), "node", "left")
                .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")
