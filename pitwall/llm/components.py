"""Connected components of a table of links, in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """(a, b) with the smallest b of its a. Minima are summed up before the shuffle, and the join may split a hot a."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    return pairs.join(least, "a")


def _pairs(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """(a, b) for each row of ``df`` and each of the given pairs of columns, in one pass."""
    return df.select(F.explode(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs))).alias("pair")).select("pair.*")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), both of one orderable type.

    The component is the smallest node that can be reached. Links of a node to itself only
    name it; links with a NULL are ignored; repeats and directions don't matter.

    Union by stars: each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows, until nothing changes. The number of links never grows, the
    rounds grow with the logarithm of the longest path. Both halves of a round are stored, so
    that no plan holds the other half's steps once for every use."""
    edges = stored(links.select("a", "b").where("a is not null and b is not null").distinct(), "links")
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges, seen = edges.where("a <> b"), None
    while True:
        both = _pairs(edges, ("a", "b"), ("b", "a"))
        smallest = F.least("a", "m")
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), smallest.alias("b")).distinct()
        hub = _to_smallest(stored(large, "larger-neighbours"))
        edges = stored(_pairs(hub, ("b", "m"), ("a", "m")).where("a <> b").distinct(), "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.toDF("node", "component").union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))
