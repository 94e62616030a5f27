"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return stored(ends.where("a > b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b); root is the component's smallest node.

    Alternates two contractions until nothing changes: every node first points its larger
    neighbours, then its smaller ones, at the smallest node it knows. Path lengths shrink
    by half or more each time. Minima are aggregated before the shuffle, and joined from
    stored tables, so a node with very many neighbours is split over tasks.
    """
    edges = _tidy(edges)
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        edges = _tidy(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = stored(edges.groupBy("a").agg(F.min("b").alias("low")))
        joined = edges.join(lowest, "a")
        edges = _tidy(joined.select("b", F.col("low").alias("a")).union(joined.select("a", "low")))
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
