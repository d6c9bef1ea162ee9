"""Connected components of a graph given as a table of edges.

The graph is rewritten, in rounds of two joins, until every node points straight
to the smallest node of its component (large-star and small-star steps).  A node
with very many edges is pre-aggregated in every task and never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityblotter.operators.storage import stored


def _to_smallest(edges: DataFrame, keep: Column) -> DataFrame:
    """Point the neighbours chosen by ``keep``, and the node itself, to the smallest neighbour."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    moved = edges.join(smallest, "node").where(keep).select(F.col("other").alias("node"), F.col("low").alias("other"))
    own = smallest.select("node", F.col("low").alias("other"))
    return moved.unionByName(own).where("node <> other").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per node that has an edge to another node.

    ``component`` is the smallest node reachable.  NULL ends, loops and repeated
    edges are ignored; a table without edges gives no rows.  The number of rounds
    grows with the logarithm of the longest path, not with the number of rows.
    """
    a, b = F.col(left), F.col(right)
    edges = edges.where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "components")
    while True:
        # Done when every node has one edge, to a node that has none of its own.
        parents = edges.groupBy("node").agg(F.count("*").alias("n"))
        tangled = parents.where("n > 1").limit(1).count() or edges.join(
            parents.select(F.col("node").alias("other")), "other", "left_semi"
        ).limit(1).count()
        if not tangled:
            return edges.withColumnRenamed("other", "component")
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both, F.col("other") > F.col("node"))
        edges = stored(_to_smallest(large, F.lit(True)), "components")
