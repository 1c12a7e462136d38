"""What a step holds or repeats stays bounded while its tables grow, on small made-up inputs."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from compare import spark_rows
from shopsift.functions import html as H
from shopsift.functions import specs as S
from shopsift.operators import dominance as D
from shopsift.operators import snapshots as SN
from shopsift.plans import pages, rankings, snapshots
from shopsift.sources.tables import listing_cards
from shopsift.sources.workspace import materialize
from shopsift.streaming import jobs as J


def in_files(spark, source, name, files, dest):
    spark.read.parquet(os.path.join(source, f"{name}.parquet")).repartition(files).write.parquet(f"{dest}/{name}.parquet")


def batches(root, checkpoint="checkpoint"):
    return sum(name.isdigit() for name in os.listdir(f"{root}/{checkpoint}/commits"))


def test_small_files_of_triggers_share_a_batch(spark, sf0001, scratch_dir):
    for name, files in (("crawl_triggers", 5), ("shop_pages", 1)):
        in_files(spark, sf0001, name, files, f"{scratch_dir}/in")
    J.stream_crawl_snapshots(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert batches(f"{scratch_dir}/out") == 1


def test_small_files_of_notices_and_requests_share_a_batch(spark, sf0001, scratch_dir):
    for name, files in (("snapshot_notices", 5), ("category_requests", 5), ("listing_cards", 1)):
        in_files(spark, sf0001, name, files, f"{scratch_dir}/in")
    found = J.stream_request_answers(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert found.count() > 0
    assert [batches(f"{scratch_dir}/out", c) for c in ("checkpoint", "checkpoint-requests")] == [1, 1]


def test_small_files_of_cards_share_a_batch(spark, sf0001, scratch_dir):
    in_files(spark, sf0001, "listing_cards", 5, f"{scratch_dir}/in")
    J.stream_current_listings(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert batches(f"{scratch_dir}/out") == 1


def test_pages_are_parsed_a_few_at_a_time():
    n = 2 * pages.PAGES_AT_ONCE + 1
    html = '<div class="product-item"></div>'
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(n)), "html": [html] * n})
    found = list(pages._parse_batches(["page_id"])(iter([batch])))
    assert max(b.num_rows for b in found) == pages.PAGES_AT_ONCE
    assert [i for b in found for i in b.column("page_id").to_pylist()] == list(range(n))


def test_markup_that_repeats_from_card_to_card_is_worked_out_once():
    made_up = ('<div class="product-item"><div class="product-info"><p class="product-title"><a>A</a>'
               '<div class="product-promotion"><table><tr><td>RAM<td>8GB</table></div></div></div>')
    H.extract_cards(made_up * 2)
    before = H._follow.cache_info().misses
    assert [(c[2], c[5]) for c in H.extract_cards(made_up * 50)] == [("A", ["RAM8GB"])] * 50
    assert H._follow.cache_info().misses == before


def test_choosing_snapshot_rows_moves_no_card(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = SN.snapshot_rows(listing_cards(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_only_snapshot_rows_are_scored(spark, sf0001):
    for query in (rankings.price_band_top, rankings.brand_best_per_category):
        plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert [line for line in plan if "regexp" in line]
        assert not [line for line in plan if "Filter" in line and "regexp" in line]


def test_spec_texts_are_split_once_for_a_card(spark):
    rows = spark.createDataFrame([(["\nRAM\n8GB\n", "\nCPU\nM2\n", "\nRAM\n16GB\n"],), (["RAM"],), (None,)], "spec_rows array<string>")
    found = rows.select(S.spec_map("spec_rows").alias("specs"))
    assert found._jdf.queryExecution().analyzed().toString().count("split(") == 1
    assert [r.specs for r in found.collect()] == [{"CPU": "M2", "RAM": "16GB"}, {}, {}]


def test_stored_steps_are_compressed(spark, scratch_dir):
    rows = spark.range(200_000).selectExpr("id", "repeat('the same words ', 20) as text")
    found = materialize(rows)
    assert found.dtypes == rows.dtypes
    sizes = [os.path.getsize(f.removeprefix("file://")) for f in found.inputFiles()]
    assert 0 < sum(sizes) < 5_000_000


def test_points_meet_only_those_kept_before_them():
    rng = np.random.default_rng(3)
    points = np.unique(rng.integers(0, 6, (400, 4)).astype(float), axis=0)
    copies = rng.integers(1, 4, len(points))
    for k in (1, 5, 40):
        beaten = D.times_beaten(points, points, copies)
        found, times = D.rarest_beaten(points, copies, k)
        assert dict(zip(found.tolist(), times.tolist(), strict=True)) == {i: n for i, n in enumerate(beaten.tolist()) if n < k}


def test_copies_are_counted_in_more_parts_when_the_table_has_more(spark, sf0001, scratch_dir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        in_files(spark, sf0001, "listing_cards", 20, scratch_dir)
        found = snapshots.card_dedup(spark, scratch_dir)
        assert found.rdd.getNumPartitions() >= 20 * snapshots.PARTS_PER_SPLIT
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(map(repr, spark_rows(found))) == sorted(map(repr, spark_rows(snapshots.card_dedup(spark, sf0001))))
