"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.context import stored


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (a, b) with the smallest node it is connected with.

    Returns (node, component).  Links alternate between two steps until nothing
    changes: each node ties its larger neighbours to its smallest one, then its
    smaller neighbours.  Each step is a grouped minimum and a join, so no
    component is gathered in one place, and the number of steps grows with the
    logarithm of the longest chain.
    """
    spark = links.sparkSession
    edges = stored(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _checksum(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        large = stored(spark, large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("x"), "a", "least")
        ties = small.select(F.col("x").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        edges = stored(spark, ties.where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
