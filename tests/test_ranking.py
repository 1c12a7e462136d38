"""Distributed ranking against a plain window numbering, on rows built here."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopsift.operators.ranking import rank_all, top_k


def _rows(spark):
    rnd = random.Random(7)
    rows = []
    # One hot group with most rows, several small ones, a NULL group key,
    # NULL scores and exact copies.
    for i in range(3000):
        rows.append(("hot", rnd.choice([None, 1.0, 2.0, 3.5]) if i % 17 else None, i % 40, i))
    for g in ("a", "b", None):
        for i in range(50):
            rows.append((g, float(i % 7), i % 5, i))
    rows += [("a", 9.0, 0, 999)] * 3
    return spark.createDataFrame(rows, "g string, score double, page int, pos int")


def _order():
    return [F.col("score").desc_nulls_last(), F.col("page").asc(), F.col("pos").asc()]


def test_rank_all_matches_row_number(spark):
    df = _rows(spark)
    got = rank_all(df, ["g"], _order(), "rank", num_partitions=16)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*_order())))
    cols = ["g", "score", "page", "pos", "rank"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(cols).collect()), key=repr)


def test_ranges_on_leading_columns_give_the_same_ranks(spark):
    df = _rows(spark)
    got, want = (rank_all(df, ["g"], _order(), "rank", num_partitions=16, range_columns=k) for k in (1, None))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_rank_all_is_a_permutation_per_group(spark):
    got = rank_all(_rows(spark), ["g"], _order(), "rank", num_partitions=5)
    stats = got.groupBy("g").agg(F.count("*").alias("n"), F.min("rank").alias("lo"),
                                 F.max("rank").alias("hi"), F.countDistinct("rank").alias("d"))
    for r in stats.collect():
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)


def test_top_k_keeps_k_per_group(spark):
    df = _rows(spark)
    got = top_k(df, ["g"], _order(), 4)
    counts = {r.g: r["count"] for r in got.groupBy("g").count().collect()}
    assert counts == {"hot": 4, "a": 4, "b": 4, None: 4}
    best = got.where((F.col("g") == "a") & (F.col("rank") <= 3)).select("score").collect()
    assert [r.score for r in best] == [9.0, 9.0, 9.0]
