"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import keep


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``links`` (u, v: long), the component being its smallest vertex.

    Each round hangs the neighbours of every vertex on the smallest vertex among
    them, first the larger ones, then the smaller ones, until every component is
    a star around its smallest vertex.  Rounds grow with the logarithm of the
    longest chain, no vertex needs its neighbours in one task, and each round is
    written to shared storage.
    """
    edges = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()
    edges = keep(edges, "links")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = keep(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = keep(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())
