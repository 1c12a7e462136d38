"""Validation and quarantine of crawl triggers and snapshot notices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopsift.plans import messages

UTC = dt.timezone.utc


def _messages(spark, bodies):
    rows = [(i, dt.datetime(2024, 1, 1, 0, i, tzinfo=UTC), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "message_id bigint, received_ts timestamp, body string")


def test_trigger_validation(spark):
    # Made-up trigger bodies, valid and broken ones.
    bodies = [
        '{"date":"2024-01-01T17:30:00.000Z"}',
        '{"date":"2024-01-01T17:30:00Z","extra":1}',
        '{"date":"2024-01-02T00:30:00+07:00"}',
        '{"date":"2024-01-01T17:30:00.000Z"}',
        '{"date":"2024-02-30T10:00:00.000Z"}',
        '{"date":"2024-01-25 11:36:00"}',
        '{"Date":"2024-01-01T17:30:00Z"}',
        '{"date":null}',
        '{"date":20240101}',
        'ping',
        '{"date":"2024-01-01T17:30:00Z"',
    ]
    df = _messages(spark, bodies)
    valid = {r.message_id: r for r in messages.decode_triggers(df).collect()}
    assert sorted(valid) == [0, 1, 2, 3]
    # All four ask for the same instant (the third through an offset).
    assert len({valid[i].crawl_ts for i in range(4)}) == 1
    assert [valid[i].is_redelivery for i in range(4)] == [False, True, True, True]
    bad = messages.trigger_quarantine(df).collect()
    assert sorted(r.message_id for r in bad) == list(range(4, 11))
    assert all(r.reason for r in bad)
    counts = messages.trigger_quarantine(df).count(), messages.decode_triggers(df).count()
    assert counts == (7, 4)


def test_trigger_instants_are_utc(spark):
    df = _messages(spark, ['{"date":"2024-01-02T00:30:00+07:00"}', '{"date":"2024-01-01T17:30:00.123456Z"}'])
    got = messages.decode_triggers(df).select(
        F.date_format(F.to_utc_timestamp("crawl_ts", spark.conf.get("spark.sql.session.timeZone")),
                      "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()
    assert sorted(r.t for r in got) == ["2024-01-01 17:30:00.000000", "2024-01-01 17:30:00.123456"]


def test_notice_validation(spark, sf0001):
    # Made-up notice bodies: valid names, and names padded, unpadded or impossible.
    bodies = [
        '{"fileName":"01-02-2024.csv"}',
        '{"fileName":"01-02-2024.csv"}',
        '{"fileName":"31-12-2099.csv"}',
        '{"fileName":" 01-02-2024.csv"}',
        '{"fileName":"1-2-2024.csv"}',
        '{"fileName":"30-02-2024.csv"}',
        '{"filename":"01-02-2024.csv"}',
        '{"fileName":""}',
        '{"fileName":"01-02-2024.csv"',
    ]
    df = _messages(spark, bodies)
    cards = spark.createDataFrame([("01-02-2024.csv",)], "snapshot_file string")
    valid = {r.message_id: r for r in messages.decode_notices(df, cards).collect()}
    assert sorted(valid) == [0, 1, 2]
    assert valid[0].snapshot_date == dt.date(2024, 2, 1)
    assert (valid[0].has_rows, valid[2].has_rows) == (True, False)
    assert (valid[0].is_redelivery, valid[1].is_redelivery) == (False, True)
    assert messages.notice_quarantine(df).count() == 6


def test_only_the_first_notice_of_a_file_is_no_redelivery(spark):
    # Made-up notices: most name one file, and two messages stand twice, one of them the first of its file.
    bodies = ['{"fileName":"01-02-2024.csv"}'] * 30 + ['{"fileName":"02-02-2024.csv"}'] * 2
    df = _messages(spark, bodies)
    df = df.unionByName(df.where("message_id in (0, 5)")).repartition(4)
    cards = spark.createDataFrame([("02-02-2024.csv",)], "snapshot_file string")
    found = messages.decode_notices(df, cards).collect()
    assert len(found) == 34
    assert sorted(r.message_id for r in found if not r.is_redelivery) == [0, 30]


def test_snapshot_name_in_zone(spark, odd):
    utc = {r.message_id: r.snapshot_file for r in messages.snapshot_name(spark, odd).collect()}
    hcm = {r.message_id: r.snapshot_file
           for r in messages.snapshot_name(spark, odd, "Asia/Ho_Chi_Minh").collect()}
    assert utc.keys() == hcm.keys()
    df = _messages(spark, ['{"date":"2024-01-01T17:30:00Z"}'])
    valid = messages.decode_triggers(df)
    from shopsift.functions.timefmt import snapshot_file
    got = valid.select(snapshot_file("crawl_ts").alias("u"),
                       snapshot_file("crawl_ts", "Asia/Ho_Chi_Minh").alias("h")).first()
    assert (got.u, got.h) == ("01-01-2024.csv", "02-01-2024.csv")


def test_snapshot_name_ignores_session_zone(spark):
    df = _messages(spark, ['{"date":"2024-01-01T17:30:00Z"}'])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        from shopsift.functions.timefmt import snapshot_file
        got = messages.decode_triggers(df).select(
            snapshot_file("crawl_ts").alias("u"),
            snapshot_file("crawl_ts", "Asia/Ho_Chi_Minh").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (got.u, got.h) == ("01-01-2024.csv", "02-01-2024.csv")
