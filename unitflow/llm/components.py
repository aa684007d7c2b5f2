"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitflow.session import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component): the smallest node that each node of (a, b) is joined to.

    Every round hangs all neighbours of a node on its smallest neighbour, first
    the larger ones and then the smaller ones, which halves the depth of the
    trees.  It ends when no edge moves.  Rounds are written as tables; only
    their checksums reach the driver.
    """

    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        met = both.join(least, "a")
        new = met.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else met.select(
            "b", "low").union(least.select("a", "low")).toDF("a", "b")
        return new.filter("a <> b").distinct()

    now, before = scratch.write(edges.select("a", "b").filter("a <> b").distinct(), "edges"), None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        now = scratch.write(hang(hang(now, True), False), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
