"""Census and distribution reports: distinct titles per day, price quantiles, CPU models.

Approximate answers use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary behind ``percentile_approx``),
so each report is one map-side combined aggregation whatever the skew of
its groups: a brand or a day holding a third of all rows only makes its
sketch fuller, not its shuffle larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.functions.timefmt import utc_date
from shopsift.operators import features as FE
from shopsift.operators import snapshots as SN
from shopsift.plans.reference_sql import FEATURES_CTE
from shopsift.sources.tables import listing_cards

# Relative standard deviation of the distinct-title sketch (about 1%).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
PRICE_QUANTILES = (0.1, 0.5, 0.9)


def approx_distinct_titles_daily(spark: SparkSession, tables_dir: str,
                                 rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC crawl day: estimated distinct titles and exact titled row count."""
    rows = (listing_cards(spark, tables_dir).where(F.col("name").isNotNull())
            .select(utc_date("crawl_ts").alias("crawl_date"), "name"))
    return rows.groupBy("crawl_date").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("approx_titles"),
        F.count(F.lit(1)).alias("n_rows"))


def price_quantiles_by_brand(spark: SparkSession, tables_dir: str,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per brand over all snapshot rows: row count and the 10th, 50th and 90th percentile price."""
    feats = FE.card_features(SN.snapshot_rows(listing_cards(spark, tables_dir)))
    priced = feats.where(F.col("brand").isNotNull() & F.col("current_price").isNotNull())
    q = F.percentile_approx("current_price", list(PRICE_QUANTILES), accuracy)
    agg = priced.groupBy("brand").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return agg.select("brand", "n_rows", *[F.col("_q")[i].cast("double").alias(f"p{int(p * 100)}")
                                           for i, p in enumerate(PRICE_QUANTILES)])


def cpu_model_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (CPU model, vendor, tier, generation, suffix) with its rows and snapshots."""
    feats = FE.card_features(listing_cards(spark, tables_dir))
    keys = ["cpu_model", "cpu_vendor", "cpu_tier", "cpu_gen", "cpu_suffix"]
    return feats.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.countDistinct("snapshot_file").alias("n_snapshots"))


CPU_MODEL_CENSUS_SQL = f"""
WITH {FEATURES_CTE}
SELECT cpu_model, cpu_vendor, cpu_tier, cpu_gen, cpu_suffix, count(*) AS n_rows,
       count(DISTINCT snapshot_file) AS n_snapshots
FROM feat GROUP BY ALL
"""
