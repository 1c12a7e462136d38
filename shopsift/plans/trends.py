"""Trends across dated snapshots: prices, titles coming and going, mixes, leaders.

Every job starts from the rows of each day's snapshot (the latest crawl of
the day) with typed features, and aggregates before anything is compared
across days.  A hot title that fills a tenth of every snapshot is therefore
reduced to one row per (title, day) by a map-side combined aggregate before
the shuffle; comparisons between days work on that small per-day table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsift.operators import features as FE
from shopsift.operators import snapshots as SN
from shopsift.operators.ranking import top_k
from shopsift.plans.reference_sql import FEATURES_CTE, SNAPSHOT_CTE, on_snapshot
from shopsift.sources.tables import listing_cards

# Features whose missing values feature_null_report measures, in report order.
NULL_REPORT_FEATURES = (
    "old_price", "current_price", "disk_gb", "ram_gb", "cpu_vendor", "cpu_tier",
    "screen_in", "brand", "cpu_gen",
)


def snapshot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows (repeats kept) with ``page_no``, ``snapshot_date`` and every feature."""
    rows = SN.with_snapshot_date(SN.snapshot_rows(listing_cards(spark, tables_dir)))
    return FE.card_features(rows)


def _titled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_features(spark, tables_dir).where(F.col("name").isNotNull())


def _title_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (name, snapshot_date): row count and price range of the day."""
    rows = _titled(spark, tables_dir).select("name", "snapshot_date", "current_price")
    return rows.groupBy("name", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
        F.avg("current_price").alias("avg_price"))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title and snapshot date: rows carrying it and its min, max and mean price."""
    return _title_days(spark, tables_dir)


def price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose lowest price fell from one of their snapshot dates to the next.

    The window is over one title's dates only (at most one row per day), so
    no group grows with the number of card rows.
    """
    days = _title_days(spark, tables_dir).select("name", "snapshot_date", "min_price")
    w = Window.partitionBy("name").orderBy("snapshot_date")
    paired = days.select(
        "name", "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("min_price").over(w).alias("prev_price"),
        F.col("min_price").alias("price"))
    return (paired.where(F.col("price") < F.col("prev_price"))
            .withColumn("drop_share", (F.col("prev_price").cast("double") - F.col("price"))
                        / F.col("prev_price")))


def _snapshot_dates(titles: DataFrame) -> DataFrame:
    """Each snapshot date with the date before it; one row per day, so it is tiny."""
    dates = titles.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
    w = Window.orderBy("snapshot_date")
    return dates.select("snapshot_date", F.lag("snapshot_date").over(w).alias("prev_date"))


def listing_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles new, gone and kept between each snapshot date and the one before it.

    Each (title, date) is matched with the same title on the previous date by
    a full outer join on (name, date); the date chain has one row per day and
    is broadcast.
    """
    titles = (_titled(spark, tables_dir).select("name", "snapshot_date")
              .where(F.col("snapshot_date").isNotNull()).distinct())
    chain = F.broadcast(_snapshot_dates(titles))
    cur = titles.join(chain, "snapshot_date").select(
        "name", "snapshot_date", "prev_date", F.lit(True).alias("_in_cur"))
    nxt = chain.where(F.col("prev_date").isNotNull()).select(
        F.col("prev_date").alias("_d"), F.col("snapshot_date").alias("_next"))
    prev = titles.join(nxt, titles["snapshot_date"] == nxt["_d"]).select(
        "name", F.col("_next").alias("snapshot_date"), F.lit(True).alias("_in_prev"))
    both = cur.join(prev, ["name", "snapshot_date"], "full_outer")
    per_day = both.groupBy("snapshot_date").agg(
        F.count(F.when(F.col("_in_cur"), 1)).alias("n_titles"),
        F.count(F.when(F.col("_in_cur") & F.col("_in_prev").isNull(), 1)).alias("n_new"),
        F.count(F.when(F.col("_in_cur").isNull() & F.col("_in_prev"), 1)).alias("n_gone"),
        F.count(F.when(F.col("_in_cur") & F.col("_in_prev"), 1)).alias("n_kept"))
    return (per_day.join(chain, "snapshot_date").where(F.col("prev_date").isNotNull())
            .select("snapshot_date", "prev_date", "n_titles", "n_new", "n_gone", "n_kept"))


def listing_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: first and last snapshot date, snapshots carrying it, rows."""
    days = _title_days(spark, tables_dir)
    return days.groupBy("name").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count("snapshot_date").alias("n_snapshots"),
        F.sum("n_rows").cast("bigint").alias("n_rows"))


def _daily_mix(spark: SparkSession, tables_dir: str, col: str) -> DataFrame:
    rows = snapshot_features(spark, tables_dir).select("snapshot_date", col)
    counts = rows.groupBy("snapshot_date", col).agg(F.count(F.lit(1)).alias("n_rows"))
    day = Window.partitionBy("snapshot_date")
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(day))


def brand_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's (NULL included) share of every snapshot's rows."""
    return _daily_mix(spark, tables_dir, "brand")


def condition_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item condition's share of every snapshot's rows."""
    return _daily_mix(spark, tables_dir, "item_condition")


def discount_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest discounts (negative ones included) of every snapshot date."""
    rows = _titled(spark, tables_dir).where(
        F.col("old_price").isNotNull() & F.col("current_price").isNotNull()
        & (F.col("old_price") > 0))
    rows = rows.withColumn(
        "discount", (F.col("old_price").cast("double") - F.col("current_price")) / F.col("old_price"))
    order = [F.col("discount").desc(), F.col("page_no").asc_nulls_last(), F.col("card_pos").asc(),
             F.col("page_url").asc(), F.col("name").asc()]
    ranked = top_k(rows, ["snapshot_date"], order, k)
    return ranked.select("snapshot_date", F.col("rank").cast("int").alias("rank"), "page_url",
                         "card_pos", "name", "old_price", "current_price", "discount")


def feature_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot file and feature: rows, rows missing the feature, and that share.

    One aggregation counts every feature's NULLs at once; the result is then
    unpivoted to one row per feature.
    """
    feats = snapshot_features(spark, tables_dir)
    counts = feats.groupBy("snapshot_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(f).isNull(), 1)).alias(f) for f in NULL_REPORT_FEATURES])
    long = counts.unpivot(["snapshot_file", "n_rows"], list(NULL_REPORT_FEATURES),
                          "feature", "n_null")
    return long.select("snapshot_file", "feature", "n_rows", F.col("n_null").cast("bigint"),
                       (F.col("n_null") / F.col("n_rows")).alias("null_share"))


_SNAP_FEATURES = on_snapshot(FEATURES_CTE)

_TITLE_DAYS = f"""
WITH {_SNAP_FEATURES}, td AS (
  SELECT name, snapshot_date, count(*) AS n_rows, min(current_price) AS min_price,
         max(current_price) AS max_price, avg(current_price) AS avg_price
  FROM feat WHERE name IS NOT NULL GROUP BY name, snapshot_date
)"""

PRICE_HISTORY_SQL = _TITLE_DAYS + "\nSELECT * FROM td"

PRICE_DROPS_SQL = _TITLE_DAYS + """, p AS (
  SELECT name, snapshot_date, lag(snapshot_date) OVER w AS prev_date,
         lag(min_price) OVER w AS prev_price, min_price AS price
  FROM td WINDOW w AS (PARTITION BY name ORDER BY snapshot_date)
)
SELECT *, (prev_price - price)::DOUBLE / prev_price AS drop_share FROM p WHERE price < prev_price
"""

LISTING_CHURN_SQL = f"""
WITH {SNAPSHOT_CTE}, t AS (
  SELECT DISTINCT name, snapshot_date FROM snap WHERE name IS NOT NULL AND snapshot_date IS NOT NULL
), d AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM t)
)
SELECT d.snapshot_date, d.prev_date,
  (SELECT count(*) FROM t WHERE t.snapshot_date = d.snapshot_date) AS n_titles,
  (SELECT count(*) FROM t WHERE t.snapshot_date = d.snapshot_date AND t.name NOT IN
     (SELECT name FROM t p WHERE p.snapshot_date = d.prev_date)) AS n_new,
  (SELECT count(*) FROM t WHERE t.snapshot_date = d.prev_date AND t.name NOT IN
     (SELECT name FROM t c WHERE c.snapshot_date = d.snapshot_date)) AS n_gone,
  (SELECT count(*) FROM t WHERE t.snapshot_date = d.snapshot_date AND t.name IN
     (SELECT name FROM t p WHERE p.snapshot_date = d.prev_date)) AS n_kept
FROM d WHERE d.prev_date IS NOT NULL
"""

LISTING_LIFESPAN_SQL = f"""
WITH {SNAPSHOT_CTE}
SELECT name, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT snapshot_date) AS n_snapshots, count(*) AS n_rows
FROM snap WHERE name IS NOT NULL GROUP BY name
"""

BRAND_SHARE_DAILY_SQL = f"""
WITH {_SNAP_FEATURES}, c AS (SELECT snapshot_date, brand, count(*) AS n_rows FROM feat GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY snapshot_date) AS share FROM c
"""

CONDITION_MIX_DAILY_SQL = f"""
WITH {_SNAP_FEATURES}, c AS (SELECT snapshot_date, item_condition, count(*) AS n_rows FROM feat GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY snapshot_date) AS share FROM c
"""

DISCOUNT_LEADERS_SQL = f"""
WITH {_SNAP_FEATURES}, d AS (
  SELECT *, (old_price - current_price)::DOUBLE / old_price AS discount FROM feat
  WHERE name IS NOT NULL AND old_price IS NOT NULL AND current_price IS NOT NULL AND old_price > 0
), r AS (
  SELECT snapshot_date, CAST(row_number() OVER (PARTITION BY snapshot_date
           ORDER BY discount DESC, page_no ASC NULLS LAST, card_pos, page_url, name) AS INTEGER) AS rank,
         page_url, card_pos, name, old_price, current_price, discount
  FROM d
)
SELECT * FROM r WHERE rank <= 10
"""

FEATURE_NULL_REPORT_SQL = f"""
WITH {_SNAP_FEATURES}
SELECT snapshot_file, feature, n_rows, n_null, n_null / n_rows AS null_share FROM (
  UNPIVOT (
    SELECT snapshot_file, count(*) AS n_rows,
      {", ".join(f"count(*) FILTER (WHERE {f} IS NULL) AS {f}" for f in NULL_REPORT_FEATURES)}
    FROM feat GROUP BY snapshot_file
  ) ON {", ".join(NULL_REPORT_FEATURES)} INTO NAME feature VALUE n_null
)
"""
