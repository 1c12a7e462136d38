"""Connected components of links between rows, in few rounds whatever the length of a chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsift.llm.tables import stored


def _star(edges: DataFrame, smaller: bool) -> DataFrame:
    """Links each node's neighbours, its smaller ones with itself or its larger ones, to the smallest of them all."""
    if smaller:
        arcs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        arcs = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = arcs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = arcs.join(least, "u")
    if smaller:
        moved = joined.where("v <> m").select("v", "m").union(least.select("u", "m"))
    else:
        moved = joined.where("v > u").select("v", "m")
    return moved.toDF("a", "b").where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b) but the smallest of its component: node and component, the smallest node's id.

    Alternates two star contractions, which need a number of rounds that grows with the logarithm of the nodes.
    Every round is stored, so a lost executor costs no earlier round.
    """
    state, before = stored(edges.select("a", "b").where("a <> b"), "links"), None
    while True:
        state = stored(_star(_star(state, smaller=False), smaller=True), "stars")
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
