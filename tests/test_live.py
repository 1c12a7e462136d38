"""The live service on messages and pages made up for the tests, landing before and after the stream starts."""

from __future__ import annotations

import datetime as dt

from compare import spark_rows
from shopsift.plans import crawls
from shopsift.plans.messages import decode_triggers, valid_category
from shopsift.sources.tables import category_requests, crawl_triggers, shop_pages
from shopsift.sources.versions import current_dates
from shopsift.streaming import live
from test_crawl_jobs import DAY, HOUR, PAGE_TYPE, TRIGGER_TYPE, card, trigger

MINUTE = dt.timedelta(minutes=1)
REQUEST_TYPE = "request_id bigint, requested_ts timestamp, session_id bigint, category string"


def fetched(i, crawl_ts, names, after=2 * MINUTE):
    return i, i, crawl_ts, crawl_ts + after, "https://shop.example/laptop?page=1", "".join(map(card, names))


def land(spark, folder, pages=(), triggers=(), requests=()):
    for name, rows, schema in (("shop_pages", pages, PAGE_TYPE), ("crawl_triggers", triggers, TRIGGER_TYPE), ("category_requests", requests, REQUEST_TYPE)):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def asked(i, when, category="gaming"):
    return i, when, 1, category


def received(i, when, crawl_ts):
    return i, when, trigger(0, crawl_ts)[2]


def test_requests_are_answered_while_triggers_pages_and_requests_keep_landing(spark, scratch_dir):
    source, root = f"{scratch_dir}/in", f"{scratch_dir}/out"
    shown = lambda: {(r.request_id, r.name) for r in live._read(spark, f"{root}/answers", live.ANSWER_TYPE).collect()}
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    land(spark, source, [], [received(1, DAY, DAY)], [asked(1, DAY + 5 * MINUTE), asked(2, DAY + 20 * MINUTE), asked(3, DAY, "Gaming")])
    query = live.keep_serving(spark, source, root, every="1 second")
    try:
        query.processAllAvailable()
        assert shown() == set()
        # The pages land after their trigger, and one comes too late.
        land(spark, source, [fetched(1, DAY, ["a", "b"]), fetched(2, DAY, ["late"], 11 * MINUTE)])
        land(spark, source, [fetched(3, DAY + HOUR, ["c"])], [received(2, DAY + HOUR, DAY + HOUR), (3, DAY + HOUR, "ping")], [asked(4, DAY + HOUR)])
        query.processAllAvailable()
        assert shown() == {(2, "a"), (2, "b")}
        late = DAY + 3 * HOUR
        land(spark, source, [fetched(4, late, [])], [received(4, late, late), received(5, late, DAY)], [asked(5, late)])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    before = shown()
    assert before == {(2, "a"), (2, "b"), (4, "a"), (4, "b")}
    rejected = {(r.kind, r.id) for r in spark.read.parquet(f"{root}/rejected").collect()}
    assert rejected == {("invalid request", 3), ("late page", 2), ("invalid trigger", 3)}
    (entry,) = current_dates(spark, f"{root}/rankings").values()
    assert entry["crawl"] == int((DAY + HOUR).timestamp()) * 1_000_000
    # Started again, it repeats nothing; what still waits is answered as if the input ended here.
    for _ in range(2):
        found = {(r.request_id, r.name) for r in live.live_service_answers(spark, source, root).collect()}
        assert found == before | {(5, "c")}


def test_answers_do_not_depend_on_how_the_input_lands(spark, odd, scratch_dir):
    whole = sorted(spark_rows(live.live_service_answers(spark, odd, f"{scratch_dir}/a")), key=repr)
    nothing_streamed = sorted(spark_rows(live.answers_so_far(spark, odd, f"{scratch_dir}/b")), key=repr)
    assert whole == nothing_streamed

    # The crawl of each answer, found by trying all.
    pages = shop_pages(spark, odd).where("fetched_ts <= crawl_ts + interval 10 minutes")
    with_cards = {r.crawl_ts for r in crawls.crawl_cards(crawl_triggers(spark, odd), pages).select("crawl_ts").distinct().collect()}
    ready = {}
    for r in decode_triggers(crawl_triggers(spark, odd)).collect():
        if r.crawl_ts in with_cards:
            ready[r.crawl_ts] = min(ready.get(r.crawl_ts, r.received_ts), r.received_ts)
    ready = {c: max(t, c + 10 * MINUTE) for c, t in ready.items()}
    want = {}
    for r in category_requests(spark, odd).where(valid_category()).collect():
        seen = [c for c, t in ready.items() if t <= r.requested_ts]
        if seen:
            want[r.request_id] = max(seen)
    assert {r.request_id: r.crawl_ts for r in live.answers_so_far(spark, odd, f"{scratch_dir}/c").collect()} == want
    assert len(whole) > 100
