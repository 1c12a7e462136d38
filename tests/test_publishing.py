"""Publishing: replacement of a date's partitions, scans, documents and requests."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from shopsift.plans import publishing as P
from shopsift.sources.tables import category_requests, listing_cards, snapshot_notices


def _published(spark, root):
    return sorted(spark_rows(P.read_published(spark, root)), key=repr)


def test_republishing_changes_nothing(spark, odd, scratch_dir):
    notices, cards = snapshot_notices(spark, odd), listing_cards(spark, odd)
    root = f"{scratch_dir}/pub"
    P.publish(notices, cards, root)
    first = _published(spark, root)
    dates_first = sorted(spark_rows(P.read_published_dates(spark, root)), key=repr)
    P.publish(notices, cards, root)
    assert _published(spark, root) == first
    assert sorted(spark_rows(P.read_published_dates(spark, root)), key=repr) == dates_first


def test_publishing_one_date_keeps_the_others(spark, odd, scratch_dir):
    notices, cards = snapshot_notices(spark, odd), listing_cards(spark, odd)
    root = f"{scratch_dir}/pub"
    P.publish(notices, cards, root)
    everything = _published(spark, root)
    dates = P.announced_snapshots(notices, cards).select("snapshot_file").collect()
    one = dates[0].snapshot_file
    decoded = P.decode_notices(notices, cards)
    ids = [r.message_id for r in decoded.where(F.col("snapshot_file") == one).collect()]
    P.publish(notices.where(F.col("message_id").isin(ids)), cards, root)
    assert _published(spark, root) == everything


def test_ranks_are_complete_per_date_and_category(spark, odd):
    rows = P.publish_rankings(spark, odd)
    stats = rows.groupBy("snapshot_date", "category").agg(
        F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
        F.countDistinct("rank").alias("d")).collect()
    assert stats
    for r in stats:
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)


def test_scan_reads_only_its_partitions(spark, odd, scratch_dir):
    root = f"{scratch_dir}/pub"
    P.publish(snapshot_notices(spark, odd), listing_cards(spark, odd), root)
    scan = P.scan_category(spark, root, "gaming")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "category" in plan
    latest = P.read_published_dates(spark, root).agg(F.max("snapshot_date")).first()[0]
    got = {(r.snapshot_date, r.category) for r in scan.select("snapshot_date", "category").collect()}
    assert got == {(latest, "gaming")}
    assert P.scan_category(spark, root, "office", latest.replace(year=1999)).count() == 0


def test_unknown_category_names_the_valid_ones(spark, odd):
    with pytest.raises(ValueError, match="normal, gaming, office, business"):
        P.category_scan(spark, odd, "Gaming")


def test_documents_hold_the_published_values(spark, odd):
    docs = {(r.snapshot_date, r.category, r.rank): json.loads(r.doc)
            for r in P.category_documents(spark, odd).collect()}
    pub = P.publish_rankings(spark, odd).collect()
    assert len(docs) == len(pub)
    for r in pub:
        d = docs[(r.snapshot_date, r.category, r.rank)]
        key = "score" if r.category == "normal" else f"{r.category}_score"
        if r.score is None:
            assert key not in d
        else:
            assert math.isclose(d[key], r.score, rel_tol=1e-9)
        assert d.get("name") == r.name and d.get("currentPrice") == r.current_price
        assert ("oldPrice" in d) == (r.category == "normal" and r.old_price is not None)
        assert all(v is not None for v in d.values())


def test_invalid_requests_are_quarantined(spark, odd):
    reqs = category_requests(spark, odd)
    bad = P.request_quarantine(reqs)
    answered = P.serve_category_requests(spark, odd)
    valid_ids = {r.request_id for r in reqs.where(F.col("category").isin(*P.CATEGORIES)).collect()}
    assert {r.request_id for r in bad.collect()}.isdisjoint(valid_ids)
    assert bad.count() + len(valid_ids) == reqs.count()
    assert {r.request_id for r in answered.select("request_id").collect()} <= valid_ids
    assert all("normal, gaming, office, business" in r.reason for r in bad.collect())
