"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds. Each round is a
group-by and a join; lineage is cut with a reliable checkpoint every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstat.sources.tables import cut_lineage


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the least node of its neighbourhood.
    adj = _undirected(edges)
    least = adj.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (adj.join(least, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the least of them.
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .where(F.col("src") != F.col("dst")).distinct()
    least = down.groupBy("src").agg(F.min("dst").alias("m"))
    moved = down.join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = least.select("src", F.col("m").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    # Converged when every edge points from a node to the least node of its component,
    # i.e. each node has one parent and no parent has a parent of its own. One pass: every
    # node reports how many parents it has and whether it is some node's parent.
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    roles = down.select(F.col("src").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        down.select(F.col("dst").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    per_node = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    broken = per_node.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))
    return broken.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         label: str = "component") -> DataFrame:
    """Label every node with the least node of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``src`` and ``dst`` of the same
    type (either direction). Nodes without edges are their own component.
    """
    current = cut_lineage(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    while not _is_star_forest(current):
        current = cut_lineage(_small_star(_large_star(current)))
    parent = current.select(F.greatest("src", "dst").alias(node), F.least("src", "dst").alias("_parent"))
    return (nodes.select(node).distinct().join(parent, node, "left")
            .select(node, F.coalesce(F.col("_parent"), F.col(node)).alias(label)))
