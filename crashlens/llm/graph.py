"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b")))


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has an edge: (node, component).

    ``component`` is the least node that can be reached, the node included.
    Direction, repeated edges, loops and edges with a null end do not matter.
    No edges give no rows.

    Alternates large-star and small-star steps, which halve the depth of the
    graph, until every node hangs from its component's least node.  Each round
    moves at most the edges that are left, and its result is written.  A hub
    costs one row for each neighbour and never a list of them.
    """
    links = (
        edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    loops = edges.where(F.col(left) == F.col(right)).select(F.col(left).alias("node"), F.col(left).alias("component"))
    links, before = written(links, "components"), None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == before or found[0] == 0:
            break
        before = found
        links = written(_small_star(_large_star(links).distinct()).distinct(), "components")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return nodes.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))
