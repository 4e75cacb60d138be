"""Distributed union-find: the connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import written


def components(links: DataFrame) -> DataFrame:
    """``a, b`` (any type with an order) to ``node, root``: the smallest node of its component.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then itself and its smaller ones, to the smallest of them. Links
    turn into stars around the roots in a number of rounds that grows with the
    logarithm of the component size. No component is ever in one task: minima
    are aggregated before the shuffle and joined back.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u != v").distinct(), "links")
    before = None
    while True:
        # Larger neighbours of each node to its smallest neighbour.
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Smaller neighbours and the node itself to the smallest of them.
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = written(
            edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", "m")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())
