"""Connected components of large graphs by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repeatwise.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links`, whose first two columns are ids; the component is its smallest id.

    Each round hangs the larger neighbours of every id on its smallest neighbour, then the smaller ones. The
    links shrink to stars around the smallest ids in a number of rounds that grows with the logarithm of the
    longest path. No id's neighbours are gathered: minima are aggregated, then joined back. Every round is
    written to the shared checkpoint folder. Links of an id to itself or to null are ignored.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter((F.col(a) != F.col(b))).distinct()
    edges, before = written(edges, "links"), None
    while (state := _state(edges)) != before:
        before = state
        edges = written(_hang_smaller(_hang_larger(edges)), "links")
    members = edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("id"), "component").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.col("low").cast("decimal(38,0)"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("id"), F.col("low").alias("other")).unionByName(edges.select(F.col("low").alias("id"), F.col("high").alias("other")))
    least = both.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("least"))
    return both.filter(F.col("other") > F.col("id")).join(least, "id").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
