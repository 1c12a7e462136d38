"""Streaming jobs: batch boundaries, replays and restarts leave the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from shopsift.plans import crawls, publishing
from shopsift.sources.tables import listing_cards, snapshot_notices
from shopsift.streaming import jobs as J


def _split_table(spark, src_dir, name, order_col, parts, dest):
    """Copy one table into ``parts`` files in ``order_col`` order, as landed batches."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dest, f"{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return dest


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_current_table_ignores_batch_boundaries(spark, odd, scratch_dir):
    con = duck(odd)
    for batches in (1, 3, 7):
        got = J.current_listing_upsert(spark, odd, f"{scratch_dir}/b{batches}", batches=batches)
        assert_same(got, con, J.CURRENT_LISTING_UPSERT_SQL)


def test_replayed_batch_does_not_double_rows(spark, odd, scratch_dir):
    target = f"{scratch_dir}/current"
    cards = listing_cards(spark, odd)
    J.merge_cards(spark, cards, target, 5)
    once = _sorted(J.read_current(spark, target))
    J.merge_cards(spark, cards, target, 5)
    assert _sorted(J.read_current(spark, target)) == once


def test_stream_over_landed_files_and_restart(spark, odd, scratch_dir):
    tables = _split_table(spark, odd, "listing_cards", "landed_ts", 4, f"{scratch_dir}/in")
    root = f"{scratch_dir}/stream"
    first = _sorted(J.stream_current_listings(spark, tables, root))
    again = _sorted(J.stream_current_listings(spark, tables, root))
    assert first == again
    assert_same(J.read_current(spark, f"{root}/current"), duck(odd), J.STREAM_CURRENT_LISTINGS_SQL)


def test_publication_stream_with_repeats_and_restart(spark, odd, scratch_dir):
    tables = _split_table(spark, odd, "snapshot_notices", "received_ts", 3, f"{scratch_dir}/in")
    for t in ("listing_cards",):
        spark.read.parquet(os.path.join(odd, f"{t}.parquet")).write.parquet(f"{tables}/{t}.parquet")
    root = f"{scratch_dir}/pub"
    J.stream_publish_rankings(spark, tables, root)
    J.stream_publish_rankings(spark, tables, root)
    assert_same(J.stream_publish_rankings(spark, tables, root), duck(odd), J.STREAM_PUBLISH_RANKINGS_SQL)
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantined == publishing.notice_quarantine(snapshot_notices(spark, odd)).count()


@pytest.mark.parametrize("parts", [1, 4])
def test_crawl_stream_matches_batch(spark, odd, scratch_dir, parts):
    tables = _split_table(spark, odd, "crawl_triggers", "received_ts", parts, f"{scratch_dir}/in")
    spark.read.parquet(os.path.join(odd, "shop_pages.parquet")).write.parquet(f"{tables}/shop_pages.parquet")
    got = J.stream_crawl_snapshots(spark, tables, f"{scratch_dir}/crawl")
    want = crawls.crawl_snapshots(spark, odd)
    assert _sorted(got) == _sorted(want)
