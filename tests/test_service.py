"""The batch service over pages made up for the tests, and what readers see of its tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from shopsift.operators import snapshots as SN
from shopsift.plans import crawls, publishing, service, trends
from shopsift.sources.tables import listing_cards
from shopsift.sources.versions import current_dates, read_dates, replace_dates
from shopsift.streaming import jobs
from test_crawl_jobs import DAY, HOUR, PAGE_TYPE, TRIGGER_TYPE, card, page, trigger

NOTICE_TYPE = "message_id bigint, received_ts timestamp, body string"


def priced(name, price, *specs):
    cells = "".join(f"<tr>\n<td>{k}</td>\n<td>{v}</td>\n</tr>" for k, v in specs)
    return (f'<div class="product-item"><div class="product-info"><h2 class="product-title"><a>{name}</a></h2><span class="old-price">{price}</span>'
            f'<span class="item-price">{price}</span><div class="product-promotion"><table>{cells}</table></div></div></div>')


def tables(spark, folder, pages, triggers):
    spark.createDataFrame(pages, PAGE_TYPE).write.parquet(f"{folder}/shop_pages.parquet")
    spark.createDataFrame(triggers, TRIGGER_TYPE).write.parquet(f"{folder}/crawl_triggers.parquet")
    return folder


def test_service_publishes_each_card_four_times_and_keeps_every_spec(spark, scratch_dir):
    specs = [("RAM", "8GB"), ("Pin", "70Wh"), ("pin", "60Wh"), ("name", "x"), ("Màu `sơn`", "đen")]
    fetched = [page(1, 10, DAY, 1, "old"), (2, 11, DAY + HOUR, DAY + HOUR, "https://shop.example/laptop?page=2", priced("b", "9.000.000đ", *specs) + card("c")),
               (3, 11, DAY + HOUR, DAY + HOUR, "https://shop.example/laptop?page=1", card("a"))]
    source = tables(spark, f"{scratch_dir}/in", fetched, [trigger(0, "ping"), trigger(1, DAY), trigger(2, DAY + HOUR), trigger(3, DAY + HOUR)])
    runs = [sorted(spark_rows(service.rankings_from_pages(spark, source, f"{scratch_dir}/out")), key=repr) for _ in range(2)]
    assert runs[0] == runs[1]
    found = [(r[1], r[2], r[6]) for r in runs[0]]
    assert sorted(found) == sorted((c, i + 1, n) for c in publishing.CATEGORIES for i, n in enumerate("abc"))
    stored = crawls.read_snapshot_csv(spark, f"{scratch_dir}/out/snapshots").where("name = 'b'").first().asDict()
    assert {"8GB", "70Wh", "60Wh", "x", "đen"} <= set(stored.values())
    assert json.loads(stored["specs"]) == dict(specs)


def test_service_agrees_with_the_crawl_job(spark, odd):
    ranked = service.rankings_from_pages(spark, odd)
    cards = crawls.crawl_snapshots(spark, odd)
    assert ranked.count() == 4 * cards.count() > 0
    once = ranked.where("category = 'gaming'").select("crawl_id", "page_no", "card_pos", "name", "image")
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(cards.select("crawl_id", "page_no", "card_pos", "name", "image")), key=repr)


def test_spec_keys_never_share_a_column(spark):
    rows = spark.createDataFrame([(["\nPin\n1\n", "\npin\n2\n", "\n pin \n3\n", "\nCPU\n4\n", "\nram text\n5\n", "\n!\n6\n"],)], "spec_rows array<string>")
    wide = SN.widen_specs(rows, SN.spec_keys(rows)).drop("spec_rows").first().asDict()
    assert sorted(wide.values()) == list("123456")
    assert wide["cpu_text"] == "4"


def test_readers_see_a_date_before_or_after_its_replacement(spark, scratch_dir):
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    write = lambda value, *dates: replace_dates(spark.createDataFrame([(d, value) for d in dates], "snapshot_date date, v int"), scratch_dir, {d: {} for d in dates})
    read = lambda: read_dates(spark, scratch_dir, "snapshot_date date, v int")
    assert read().count() == 0
    write(1, one, two)
    before = read()
    write(2, two)
    assert {tuple(r) for r in before.collect()} == {(one, 1), (two, 1)}
    assert {tuple(r) for r in read().collect()} == {(one, 1), (two, 2)}
    failing = spark.range(5).select(F.lit(one).alias("snapshot_date"), F.when(F.col("id") < 9, F.raise_error(F.lit("made to fail"))).cast("int").alias("v"))
    with pytest.raises(Exception, match="made to fail"):
        replace_dates(failing, scratch_dir, {one: {}})
    assert {tuple(r) for r in read().collect()} == {(one, 1), (two, 2)}
    assert set(current_dates(spark, scratch_dir)) == {one, two}


def test_publishing_without_a_valid_notice(spark, odd, scratch_dir):
    source = f"{scratch_dir}/in"
    spark.createDataFrame([(1, DAY, "not json")], NOTICE_TYPE).write.parquet(f"{source}/snapshot_notices.parquet")
    for name in ("listing_cards", "category_requests"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    for job in (publishing.publish_rankings, publishing.category_views, publishing.category_scan, jobs.stream_publish_rankings, jobs.stream_request_answers):
        assert job(spark, source).count() == 0
    assert publishing.category_scan(spark, odd, "gaming", dt.date(1999, 1, 1)).count() == 0


def landed(spark, odd, folder, condition):
    listing_cards(spark, odd).where(condition).write.mode("append").parquet(f"{folder}/listing_cards.parquet")


def test_rows_that_land_between_runs_are_merged_once_and_counted(spark, odd, scratch_dir):
    middle = spark.read.parquet(os.path.join(odd, "listing_cards.parquet")).select(F.percentile_approx("landed_ts", 0.5)).first()[0]
    landed(spark, odd, scratch_dir, F.col("landed_ts") <= F.lit(middle))
    jobs.current_listing_upsert(spark, scratch_dir, f"{scratch_dir}/out", batches=3)
    days = trends.listing_churn(spark, scratch_dir).count()
    landed(spark, odd, scratch_dir, F.col("landed_ts") > F.lit(middle))
    for batches in (2, 1):
        assert_same(jobs.current_listing_upsert(spark, scratch_dir, f"{scratch_dir}/out", batches=batches), duck(odd), jobs.CURRENT_LISTING_UPSERT_SQL)
    assert trends.listing_churn(spark, scratch_dir).count() > days
