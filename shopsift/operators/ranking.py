"""Ordering rows within groups: bounded top-k and full positional ranks.

``top_k`` uses ``row_number() <= k``, which Catalyst turns into a
``WindowGroupLimit`` below the shuffle, so each map task sends at most k rows
per group.  ``rank_all`` numbers every row of every group without funnelling
a group into one task: rows are range-partitioned on (group, order), so a
huge group is spread over many partitions, and each partition's local row
numbers are shifted by the row count of the group in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsift.sources.workspace import materialize


def listing_order(score: str = "score") -> list[Column]:
    """Score descending with NULL last, then page number, then card position."""
    return [F.col(score).desc_nulls_last(), F.col("page_no").asc_nulls_last(),
            F.col("card_pos").asc_nulls_last()]


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows numbered 1..k within each group by ``order``; at most k rows per group."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def rank_all(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
             rank_col: str = "rank", num_partitions: int | None = None,
             range_columns: int | None = None) -> DataFrame:
    """Every row numbered from 1 within its group by ``order``, distributed.

    A range exchange on (group, order) balances partitions even when one
    group holds most rows.  Where the first ``range_columns`` of ``order``
    leave few ties, they alone can set the ranges: tied rows share a
    partition, which the whole order then sorts.  The tagged rows are materialized once (range
    bounds are sampled, so two evaluations could split differently); per
    (partition, group) the first local row id and
    row count are aggregated; that table has at most ``num_partitions + number
    of groups`` rows, so it is broadcast back.  Ties in ``order`` get
    consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    tagged = materialize(df.repartitionByRange(n, *keys[:len(group_cols) + (len(order) if range_columns is None else range_columns)])
                         .sortWithinPartitions(*keys)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_row", F.monotonically_increasing_id()))
    stats = (tagged.groupBy("_part", *group_cols)
             .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    renamed = {c: f"_g{i}" for i, c in enumerate(group_cols)}
    offsets = stats.select(
        F.col("_part").alias("_opart"), *[F.col(c).alias(a) for c, a in renamed.items()], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    cond = [F.col("_part") == F.col("_opart")] + [
        F.col(c).eqNullSafe(F.col(a)) for c, a in renamed.items()]
    joined = tagged.join(F.broadcast(offsets), cond, "inner")
    pos = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return joined.select(*df.columns, pos.alias(rank_col))
