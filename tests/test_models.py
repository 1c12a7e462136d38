"""Learned prices beat a constant on held-out rows; identity clusters equal union-find."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopsift.operators import snapshots as SN
from shopsift.plans import models
from shopsift.sources.tables import listing_cards


def _built_cards(spark, n=600):
    """Made-up card rows whose price follows RAM, disk and brand, with 3% noise and odd rows."""
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        ram, disk = rnd.choice([4, 8, 16, 32]), rnd.choice([256, 512, 1024])
        brand, bonus = rnd.choice([("Dell", 2_000_000), ("Asus", 0), ("Macbook", 9_000_000)])
        price = (6_000_000 + ram * 450_000 + disk * 9_000 + bonus) * (1 + rnd.uniform(-0.03, 0.03))
        specs = [f"\nRAM\n{ram}GB\n", f"\nỔ cứng\n{disk}GB SSD\n", "\nM.Hình\n15.6 inch\n"]
        if i % 50 == 0:
            specs = specs[1:]
        text = None if i % 97 == 0 else f"{int(price):,}đ".replace(",", ".")
        rows.append(("01-01-2024.csv", 1, f"https://shop.example/laptop?page={i // 20 + 1}", i % 20,
                     f"{brand} Model {i % 7} - i5-1235U | {ram}GB", text, text, specs))
    return spark.createDataFrame(rows, "snapshot_file string, crawl_id bigint, page_url string, "
                                       "card_pos int, name string, old_price_text string, "
                                       "current_price_text string, spec_rows array<string>")


def test_price_model_is_accurate_on_held_out_rows(spark):
    frame = models.model_frame(_built_cards(spark)).where(F.col("label").isNotNull())
    train, test = frame.randomSplit([0.75, 0.25], seed=11)
    pred = models.fit_price_model(train).transform(test)
    mean = train.agg(F.avg("label")).first()[0]
    sse = pred.agg(F.sum((F.col("label") - F.col("log_expected")) ** 2)).first()[0]
    sst = pred.agg(F.sum((F.col("label") - F.lit(mean)) ** 2)).first()[0]
    assert 1 - sse / sst > 0.8
    err = pred.agg(F.avg(F.abs(F.exp("log_expected") / F.exp("label") - 1))).first()[0]
    assert err < 0.12


def test_only_a_model_that_explains_prices_flags_listings(spark):
    frame = models.model_frame(_built_cards(spark))
    cheap = F.col("card_pos") == 7
    cut = frame.withColumns({"current_price": F.when(cheap, (F.col("current_price") / 2).cast("int")).otherwise(F.col("current_price"))})
    told = models.fair_prices(cut)
    assert told.first().explained > 0.8
    assert told.where(cheap & F.col("current_price").isNotNull() & ~F.col("below_expected")).count() == 0
    assert told.where(~cheap & F.col("below_expected")).count() < 30
    # Prices that have nothing to do with the listing.
    noise = models.fair_prices(frame.withColumn("label", F.log(1e6 + F.pmod(F.xxhash64("page_url", "card_pos"), F.lit(30_000_000)))))
    assert noise.first().explained < 0.3
    assert noise.where("below_expected").count() == 0


def test_every_row_gets_an_expected_price(spark, odd):
    out = models.fair_price_model(spark, odd)
    rows = SN.snapshot_rows(listing_cards(spark, odd)).count()
    assert out.count() == rows
    assert out.where(F.col("current_price").isNotNull() & F.col("expected_price").isNull()).count() == 0


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}
