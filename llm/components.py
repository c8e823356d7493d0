"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.frames import settled


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge, where component is the smallest id reachable.

    Alternates two steps that keep components as they are: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours. Links only ever move to smaller ids, and in the end
    each component is a star around its smallest. No step gathers the neighbours of a node.
    """
    u, v = F.greatest(a, b).cast("long"), F.least(a, b).cast("long")
    links = settled(edges.select(u.alias("u"), v.alias("v")).where("u <> v").distinct())
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20, 0)"))).first()) != before:
        before = now
        links = settled(_small_star(_large_star(links)))
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    links = links.where("u <> v").distinct()
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    rest = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.unionByName(least.withColumnRenamed("m", "v")).distinct()
