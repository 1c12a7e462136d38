"""Features and scores of two invented cards, worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopsift.functions import text as T
from shopsift.operators.features import with_features
from shopsift.operators.scoring import with_scores

CARDS = [
    ("[New 100%] Dell Inspiron 15 - i7-13700H | 16GB | 1TB SSD", "30.990.000đ", "28,990,000đ",
     "Intel Core i7-13700H", "16GB", "1TB SSD", "NVIDIA RTX 4060", "15.6 inch FHD"),
    ("[New Outlet] ASUS Zen 14 - R5-5625U | 8GB | 512GB", "15000000", "14.000.000 ₫",
     "AMD Ryzen 5 5625U", "8 GB, 8GB", "512GB SSD", "AMD Radeon Graphics", "14 inch"),
]
COLUMNS = ("name string, old_price_text string, current_price_text string, cpu_text string, ram_text string, "
           "disk_text string, gpu_text string, screen_text string")
FEATURES = {
    "Dell": dict(old_price=30_990_000, current_price=28_990_000, item_condition="New 100%", disk_gb=1024, ram_gb=16, cpu_vendor="Intel", cpu_tier=7,
                 gpu_class="RTX", screen_in=15.6, cpu_model="i7-13700H", cpu_gen=13, cpu_suffix="H"),
    "ASUS": dict(old_price=15_000_000, current_price=14_000_000, item_condition="New Outlet", disk_gb=512, ram_gb=8, cpu_vendor="Ryzen", cpu_tier=5,
                 gpu_class="AMD", screen_in=14.0, cpu_model="R5-5625U", cpu_gen=5, cpu_suffix="U"),
}
# For instance, normal use of the first card:
# 1024/64*0.15 + 16/2*0.25 + 15.6/2*0.05 - 14.495*0.10 + 1*0.05 + (7+13)*0.25 + 8*0.15 = 9.5905
SCORES = {
    "Dell": dict(normal=9.5905, gaming=9.1905, office=8.141, business=6.841),
    "ASUS": dict(normal=5.67625, gaming=4.82125, office=5.01125, business=4.96375),
}


def test_features(spark):
    got = {r.brand: r for r in with_features(spark.createDataFrame(CARDS, COLUMNS)).collect()}
    for brand, want in FEATURES.items():
        assert {k: got[brand][k] for k in want} == want


def test_scores(spark):
    rows = with_scores(with_features(spark.createDataFrame(CARDS, COLUMNS))).collect()
    got = {(r.brand, r.category): r.score for r in rows}
    assert len(got) == 8
    for brand, scores in SCORES.items():
        for category, score in scores.items():
            assert got[brand, category] == pytest.approx(score, abs=1e-9)


def test_prices(spark):
    texts = {"30.990.000đ": 30_990_000, "30,990,000 ₫": 30_990_000, "": None, "Liên hệ": None, "99.999.999.999đ": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", T.price_value(F.col("t")).alias("p")).collect()
    assert {r.t: r.p for r in rows} == texts
