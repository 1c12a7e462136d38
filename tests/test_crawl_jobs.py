"""The crawl job, its stream and the page reports on small pages and messages made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopsift.functions import html as H
from shopsift.plans import crawls as C
from shopsift.plans import messages, pages, snapshots
from shopsift.streaming import jobs as J

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 1, 5, 8, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)


def card(name: str) -> str:
    return (f'<div class="product-item"><div class="product-info"><h2 class="product-title"><a>{name}</a></h2>'
            '<div class="product-promotion"><table><tr>\n<td>RAM</div>\n<td>8GB\n<tr>\n<td>Pin\n<td>70Wh\n</table></div></div></div>')


def page(page_id, crawl_id, crawl_ts, number, *names, later=0):
    return (page_id, crawl_id, crawl_ts, crawl_ts + later * HOUR, f"https://shop.example/laptop?page={number}", "".join(map(card, names)))


PAGES = [
    page(1, 10, DAY, 1, "early"),
    page(2, 11, DAY + HOUR, 1, "old fetch"),
    page(3, 11, DAY + HOUR, 1, "a", "b", later=1),
    page(4, 11, DAY + HOUR, 2, "c"),
    page(5, 11, DAY + HOUR, 13, "beyond the last page"),
    page(6, 12, DAY + 2 * HOUR, 1),
    page(7, 13, DAY + 30 * HOUR, 1, "not triggered"),
]
PAGE_TYPE = "page_id bigint, crawl_id bigint, crawl_ts timestamp, fetched_ts timestamp, url string, html string"


def trigger(i, when):
    body = json.dumps({"date": when.strftime("%Y-%m-%dT%H:%M:%S.000Z")}) if isinstance(when, dt.datetime) else when
    return i, DAY + i * HOUR, body


TRIGGERS = [trigger(0, "ping"), trigger(1, DAY), trigger(2, DAY + HOUR), trigger(3, DAY + 2 * HOUR), trigger(4, DAY + 9 * HOUR),
            trigger(5, '{"date":"2024-01-06T14:00:00.000Z"} and more')]
TRIGGER_TYPE = "message_id bigint, received_ts timestamp, body string"


def names(df):
    return sorted(r.name for r in df.select("name").collect())


def test_crawl_job_stores_snapshots_notices_and_reports(spark, scratch_dir):
    triggers, fetched = spark.createDataFrame(TRIGGERS, TRIGGER_TYPE), spark.createDataFrame(PAGES, PAGE_TYPE)
    for _ in range(2):  # a rerun replaces what the first run wrote
        run = C.run_crawl_snapshots(triggers, fetched, scratch_dir)
        stored = C.read_snapshot_csv(spark, run.snapshots)
        assert names(stored) == names(run.rows) == ["a", "b", "c"]
        first = stored.where("name = 'b'").first()
        assert (first.crawl_id, first.page_no, first.card_pos, first.ram_text) == ("11", "1", "1", "8GB")
        assert json.loads(first.specs) == {"RAM": "8GB", "Pin": "70Wh"}
        assert [json.loads(r.body) for r in spark.read.parquet(run.notices).collect()] == [{"fileName": "05-01-2024.csv"}]
        assert spark.read.parquet(run.failed).count() == 1
        assert [r.message_id for r in spark.read.parquet(run.no_pages).collect()] == [4]
        assert sorted(r.message_id for r in spark.read.parquet(run.quarantined).collect()) == [0, 5]


def test_stream_survives_batches_without_snapshots(spark, scratch_dir):
    tables, root = f"{scratch_dir}/in", f"{scratch_dir}/out"
    spark.createDataFrame(PAGES, PAGE_TYPE).write.parquet(f"{tables}/shop_pages.parquet")
    for batch, want in ((TRIGGERS[:1], []), (TRIGGERS[4:], []), (TRIGGERS[1:2], ["early"]), (TRIGGERS[2:4], ["a", "b", "c"]), (TRIGGERS[1:2], ["a", "b", "c"])):
        spark.createDataFrame(batch, TRIGGER_TYPE).coalesce(1).write.mode("append").parquet(f"{tables}/crawl_triggers.parquet")
        assert names(J.stream_crawl_snapshots(spark, tables, root)) == want


def test_running_stream_takes_triggers_as_they_come(spark, scratch_dir):
    tables, root = f"{scratch_dir}/in", f"{scratch_dir}/out"
    spark.createDataFrame(PAGES, PAGE_TYPE).write.parquet(f"{tables}/shop_pages.parquet")
    spark.createDataFrame(TRIGGERS[:1], TRIGGER_TYPE).write.parquet(f"{tables}/crawl_triggers.parquet")
    query = J.keep_crawling(spark, tables, root, every="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame(TRIGGERS[1:2], TRIGGER_TYPE).write.mode("append").parquet(f"{tables}/crawl_triggers.parquet")
        query.processAllAvailable()
        assert query.isActive
        assert names(spark.read.parquet(f"{root}/snapshots")) == ["early"]
    finally:
        query.stop()


def test_page_reports(spark, scratch_dir):
    spark.createDataFrame(PAGES, PAGE_TYPE).write.parquet(f"{scratch_dir}/shop_pages.parquet")
    spark.createDataFrame(TRIGGERS, TRIGGER_TYPE).write.parquet(f"{scratch_dir}/crawl_triggers.parquet")
    assert sorted(r.page_id for r in pages.listing_page_select(spark, scratch_dir).collect()) == [1, 2, 3, 4, 6, 7]
    assert pages.page_extract_quality(spark, scratch_dir).count() == len(PAGES)
    assert pages.crawl_completeness(spark, scratch_dir).count() == 4
    assert pages.trigger_crawl_match(spark, scratch_dir).count() == 4


def test_rows_landed_from_outside_are_seen_in_the_same_session(spark, sf0001, scratch_dir):
    folder = f"{scratch_dir}/listing_cards.parquet"
    os.makedirs(folder)
    cards = pq.read_table(f"{sf0001}/listing_cards.parquet")
    pq.write_table(cards, f"{folder}/a.parquet")
    assert snapshots.snapshot_listings(spark, scratch_dir).count() > 5
    file = cards["snapshot_file"][0].as_py()
    late = dt.datetime.strptime(file, "%d-%m-%Y.csv").replace(hour=23, minute=59, second=59, tzinfo=UTC)
    newer = cards.slice(0, 5)
    for column, value in (("crawl_id", 10**9), ("crawl_ts", late), ("snapshot_file", file)):
        at = newer.schema.get_field_index(column)
        newer = newer.set_column(at, newer.schema.field(column), pa.array([value] * 5).cast(newer.schema.field(column).type))
    pq.write_table(newer, f"{folder}/b.parquet")
    found = snapshots.snapshot_listings(spark, scratch_dir).where(F.col("snapshot_file") == file).collect()
    assert [r.crawl_id for r in found] == [10**9] * 5


def test_stray_end_tags_in_cells_close_nothing():
    (found,) = H.extract_cards(card("x"))
    assert found[5] == ["\nRAM\n8GB\n", "\nPin\n70Wh\n"]


def test_selectors_stay_inside_the_card():
    outside = '<div class="product-info"><div class="product-item"><h2 class="product-title"><a>x</a></h2></div></div>'
    assert H.extract_cards(outside)[0][2] == ""


def test_message_bodies_are_read_to_their_end(spark):
    bodies = ['{"fileName":"01-02-2024.csv"}', ' {"fileName":"01-02-2024.csv"} ', '{"fileName":"01-02-2024.csv"} x', '{"fileName":"01-02-2024.csv\\n"}',
              '{"fileName":"01-02-2024.csv"}{"a":1}', '{"fileName":"01-02-2024.csv"},{"a":1}', None]
    df = spark.createDataFrame([(i, DAY, b) for i, b in enumerate(bodies)], TRIGGER_TYPE)
    assert sorted(r.message_id for r in messages.notice_quarantine(df).collect()) == [2, 3, 4, 5, 6]
