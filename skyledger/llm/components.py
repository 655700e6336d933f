"""Connected components of a graph as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.storage import stored


def connected_components(spark: SparkSession, edges: DataFrame, path: str) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the least node reached.

    Union-find in parallel: every node hangs below a lower one until each tree is
    a star. A step links all larger neighbours of a node to its least neighbour,
    then all smaller ones. Each step is a grouped minimum and a join, whatever the
    size of a component, and is stored below `path`. Loops and repeated edges do
    no harm. The number of steps grows with the logarithm of the longest chain.
    """
    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    turned = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    given = stored(turned.where("a is not null and b is not null").distinct(), f"{path}/0")
    stars = given.where("a > b")
    before, step = fingerprint(stars), 0
    while before[0]:
        step += 1
        both = stars.union(stars.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = both.where("other >= node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = stored(small.where("a > b").distinct(), f"{path}/{step}")
        after = fingerprint(stars)
        if after == before:
            break
        before = after
    loops = given.where("a = b").select("a", F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("a"), F.col("b").alias("component")).distinct()
    return stars.union(roots).union(loops).toDF("node", "component").groupBy("node").agg(F.min("component").alias("component"))
