"""Rows that few others beat in every respect, and the best of them for any weights.

A point beats another if no coordinate is lower and one is higher.  Whatever
weights of 0 or more a buyer gives the coordinates, the k best points are among
those that fewer than k others beat.  So these few answer every such question.

Each group is cut into blocks of bounded size.  A block first drops what its own
points beat k times; what is left meets the other blocks of its group, two
blocks at a time, so that no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsift.operators.ranking import top_k
from shopsift.sources.workspace import materialize

#: Distinct points compared with each other in one task.
BLOCK = 4096


def times_beaten(points: np.ndarray, others: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """How many rows of ``others``, each standing for some ``copies``, beat each of ``points``."""
    found = [((others >= p).all(1) & (others > p).any(1)) @ copies for p in points]
    return np.array(found, np.int64)


def point(columns: Sequence[Column | str]) -> Column:
    """The coordinates as one array of doubles; NULL is lower than any number."""
    return F.array(*[F.coalesce(F.col(c).cast("double") if isinstance(c, str) else c.cast("double"), F.lit(float("-inf"))) for c in columns])


def rarest_beaten(points: np.ndarray, copies: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the distinct ``points`` that fewer than ``k`` of the rows beat, and how many do.

    What beats a point comes before it in descending order.  If it is itself beaten ``k`` times, so is the point, by the
    same rows; so each point need only be compared with those kept so far.
    """
    order = np.lexsort(points.T[::-1])[::-1]
    kept, weights = np.empty_like(points), np.empty(len(points), np.int64)
    found, beaten = [], []
    for i in order:
        n = len(found)
        times = int(weights[:n][(kept[:n] >= points[i]).all(1)].sum())
        if times < k:
            kept[n], weights[n] = points[i], copies[i]
            found.append(i)
            beaten.append(times)
    return np.array(found, np.int64), np.array(beaten, np.int64)


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """For each point of the ``own`` block, how many rows of the other block beat it."""
    own, others = rows[rows["own"]], rows[rows["met"]]
    beaten = np.zeros(len(own), np.int64)
    if len(own) and len(others):
        beaten = times_beaten(np.stack(own["point"]), np.stack(others["point"]), others["copies"].to_numpy())
    return own[["group", "point", "copies", "block"]].assign(beaten=beaten)


def rarely_beaten(rows: DataFrame, group: str, coordinates: Column, k: int = 1) -> DataFrame:
    """The distinct points of each group that fewer than ``k`` of its rows beat: ``group``, ``point``, ``copies`` and ``beaten``.

    ``coordinates`` is made by :func:`point`.  Equal rows do not beat each other.
    """
    points = rows.select(F.col(group).alias("group"), coordinates.alias("point")).groupBy("group", "point").agg(F.count("*").alias("copies"))
    points = materialize(points)
    schema = f"group {rows.schema[group].dataType.simpleString()}, point array<double>, copies long, block long, beaten long"
    yes, no = F.lit(True), F.lit(False)

    def thin_out(rows: pd.DataFrame) -> pd.DataFrame:
        found, beaten = rarest_beaten(np.stack(rows["point"]), rows["copies"].to_numpy(), k)
        return rows.iloc[found][["group", "point", "copies", "block"]].assign(beaten=beaten)

    while True:
        sizes = points.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        dealt = points.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("point"), "blocks"))
        left = materialize(dealt.groupBy("group", "block").applyInPandas(thin_out, schema))
        if sizes.agg(F.max("blocks")).first()[0] in (None, 1):
            return left.select(F.col("group").alias(group), "point", "copies", "beaten")
        if 2 * left.count() > points.count():
            break
        # What is left fits fewer blocks, and these drop more.
        points = left.select("group", "point", "copies")
    blocks = left.select("group", F.col("block").alias("other")).distinct()
    pairs = left.drop("beaten").join(blocks, "group").where("other <> block")
    columns = ["group", "point", "copies"]
    met = pairs.select(*columns, "block", "other", yes.alias("own"), no.alias("met")).union(
        pairs.select(*columns, "other", "block", no, yes))
    elsewhere = met.groupBy("group", "block", "other").applyInPandas(_meet, schema).groupBy("group", "point").agg(F.sum("beaten").alias("elsewhere"))
    total = (F.col("beaten") + F.coalesce("elsewhere", F.lit(0))).alias("beaten")
    return left.join(elsewhere, ["group", "point"], "left").select(F.col("group").alias(group), "point", "copies", total).where(F.col("beaten") < k)


def best_for_weights(points: DataFrame, group: str, weights: Sequence[float], k: int) -> DataFrame:
    """The ``k`` best of each group's ``points`` by weighted sum, best first; they are from :func:`rarely_beaten` with at least this ``k``.

    Weights must be 0 or more.  A point that lacks a coordinate with a weight comes last.
    """
    if min(weights) < 0:
        raise ValueError("weights must be 0 or more")
    score = sum((F.col("point")[i] * float(w) for i, w in enumerate(weights) if w), F.lit(0.0))
    return top_k(points.withColumn("score", score), [group], [F.desc("score"), F.desc("point")], k)
