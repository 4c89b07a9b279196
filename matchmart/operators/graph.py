"""Connected components of an undirected graph by alternating large-star and small-star steps.

A large-star step links every neighbour above a node to the smallest node around it; a small-star
step does so for the neighbours below.  Alternating them keeps the components and turns each into
a star around its smallest node, in a number of rounds that grows with the logarithm of the
graph's size, however long its chains are.  Each step is a grouped minimum (partially aggregated
before the shuffle, so a hub is no bottleneck) and one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.sources.checkpoint import ScratchFrames, reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    below = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return below.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """node, component: the smallest node id reachable from each node (itself included).

    ``edges`` holds one row per undirected edge; repeats and self-loops are allowed, and edges with
    a null end are ignored.  Node ids must be comparable (ints or strings).
    """
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    with ScratchFrames(edges.sparkSession, "graph") as scratch:
        given = scratch.write(given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        current, before = given.where("a <> b"), None
        while True:
            current = scratch.write(_small_star(_large_star(current)))
            state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if state == before:
                break
            before = state
        roots = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        labels = roots.join(current.withColumnRenamed("a", "node"), "node", "left")
        return reliable_checkpoint(labels.select("node", F.coalesce("b", "node").alias("component")), "components")
