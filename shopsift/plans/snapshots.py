"""Snapshot jobs: which card rows form each day's snapshot, and per-snapshot reports.

A snapshot file names a calendar day; when a day was crawled more than once,
the latest crawl (largest crawl_ts, then crawl_id) replaces the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsift import rules
from shopsift.functions import specs as S
from shopsift.functions.timefmt import MICROS_PER_HOUR, utc_hour
from shopsift.operators import snapshots as SN
from shopsift.plans.reference_sql import SNAPSHOT_CTE, spec_value_sql
from shopsift.sources.tables import listing_cards, table_splits

#: Card rows take some twenty times their compressed size in memory.
PARTS_PER_SPLIT = 8

CARD_COLUMNS = (
    "crawl_id", "crawl_ts", "landed_ts", "snapshot_file", "page_url", "card_pos", "image",
    "name", "old_price_text", "current_price_text", "spec_rows",
)


def snapshot_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card rows of each snapshot's latest crawl, repeats kept, with ``page_no``."""
    return SN.snapshot_rows(listing_cards(spark, tables_dir)).select(*SN.SNAPSHOT_COLUMNS)


def spec_widen(spark: SparkSession, tables_dir: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Snapshot rows with one string column per spec key, aligned by key name."""
    rows = SN.snapshot_rows(listing_cards(spark, tables_dir))
    wide = SN.widen_specs(rows, keys)
    key_cols = list(SN.spec_columns(keys or [k for k, _ in rules.DEFAULT_SPEC_COLUMNS], rows.columns).values())
    return wide.select("snapshot_file", "page_url", "card_pos", "image", "name",
                       "old_price_text", "current_price_text", *key_cols)


def spec_key_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spec key with its row count, snapshot count and first crawl instant.

    Counted in two aggregation levels, (key, snapshot) then key, so a key
    present on every row is pre-aggregated map-side instead of shuffled row
    by row.
    """
    cards = listing_cards(spark, tables_dir).select(
        "snapshot_file", "crawl_ts", F.explode(F.map_keys(S.spec_map("spec_rows"))).alias("spec_key"))
    per_snapshot = cards.groupBy("spec_key", "snapshot_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("crawl_ts").alias("first_ts"))
    return per_snapshot.groupBy("spec_key").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_snapshots"),
        F.min("first_ts").alias("first_seen_ts"))


def title_frequency(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` titles carried by most card rows, with their share of all titled rows.

    Titles are counted with a map-side combined aggregate; only the ``k``
    leaders and one total row meet in a single task for the share.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    named = listing_cards(spark, tables_dir).where(F.col("name").isNotNull())
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))
    leaders = (counts.orderBy(F.col("n_rows").desc(), F.col("name").asc()).limit(k)
               .select("name", "n_rows", F.lit(None).cast("bigint").alias("_total")))
    total = named.agg(F.count(F.lit(1)).alias("_total")).select(
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("n_rows"), "_total")
    both = leaders.unionByName(total)
    w_all = Window.partitionBy()
    w_rank = Window.orderBy(F.col("n_rows").desc(), F.col("name").asc())
    return (both.withColumn("_total", F.max("_total").over(w_all))
            .where(F.col("name").isNotNull())
            .select(F.row_number().over(w_rank).cast("int").alias("rank"), "name", "n_rows",
                    (F.col("n_rows") / F.col("_total")).alias("share")))


def card_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct card row, with how many copies were delivered.

    Hardly any rows are copies, so the rows are dealt out before they are counted.  The parts grow in number with the
    table, not in size.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), PARTS_PER_SPLIT * table_splits(spark, tables_dir, "listing_cards"))
    cards = listing_cards(spark, tables_dir).repartition(parts, *CARD_COLUMNS)
    return cards.groupBy(*CARD_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def _late(lag_hours: float) -> F.Column:
    lag = int(lag_hours * MICROS_PER_HOUR)
    return (F.unix_micros("landed_ts") - F.unix_micros("crawl_ts")) > F.lit(lag)


def crawl_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawls, card rows and late rows per UTC hour of crawl start."""
    cards = listing_cards(spark, tables_dir).select(
        utc_hour("crawl_ts").alias("hour_start"), "crawl_id", _late(1).alias("_late"))
    return cards.groupBy("hour_start").agg(
        F.count_distinct("crawl_id").alias("n_crawls"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_late"), 1)).alias("n_late"))


def late_card_report(spark: SparkSession, tables_dir: str, lag_hours: float = 1.0) -> DataFrame:
    """Per snapshot file: rows, rows landed later than ``lag_hours``, the largest lag, crawls."""
    cards = listing_cards(spark, tables_dir)
    lag_s = F.floor((F.unix_micros("landed_ts") - F.unix_micros("crawl_ts")) / 1_000_000)
    return cards.groupBy("snapshot_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(_late(lag_hours), 1)).alias("n_late"),
        F.max(lag_s).cast("bigint").alias("max_lag_s"),
        F.count_distinct("crawl_id").alias("n_crawls"))


_PIECES = """
_pc AS (
  SELECT *, list_filter(list_transform(coalesce(spec_rows, []::VARCHAR[]),
                                       lambda r: string_split(r, chr(10))),
                        lambda p: len(p) >= 3) AS _pieces
  FROM {src}
)"""

SNAPSHOT_LISTINGS_SQL = f"""
WITH {SNAPSHOT_CTE}
SELECT snapshot_file, crawl_id, crawl_ts, page_url, page_no, card_pos, image, name,
       old_price_text, current_price_text, spec_rows
FROM snap
"""

SPEC_WIDEN_SQL = f"""
WITH {SNAPSHOT_CTE}, {_PIECES.format(src="snap")}
SELECT snapshot_file, page_url, card_pos, image, name, old_price_text, current_price_text,
       {spec_value_sql('CPU')} AS cpu_text, {spec_value_sql('RAM')} AS ram_text,
       {spec_value_sql('Ổ cứng')} AS disk_text, {spec_value_sql('Card')} AS gpu_text,
       {spec_value_sql('M.Hình')} AS screen_text
FROM _pc
"""

SPEC_KEY_CENSUS_SQL = f"""
WITH {_PIECES.format(src="listing_cards")}, _k AS (
  SELECT snapshot_file, crawl_ts,
         unnest(list_distinct(list_transform(_pieces, lambda p: p[2]))) AS spec_key
  FROM _pc
)
SELECT spec_key, count(*) AS n_rows, count(DISTINCT snapshot_file) AS n_snapshots,
       min(crawl_ts) AS first_seen_ts
FROM _k GROUP BY spec_key
"""

TITLE_FREQUENCY_SQL = """
WITH c AS (SELECT name, count(*) AS n_rows FROM listing_cards WHERE name IS NOT NULL GROUP BY name),
t AS (SELECT count(*) AS total FROM listing_cards WHERE name IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, name ASC) AS INTEGER) AS rank,
             name, n_rows, n_rows / total AS share FROM c, t)
SELECT * FROM r WHERE rank <= 20
"""

CARD_DEDUP_SQL = """
SELECT crawl_id, crawl_ts, landed_ts, snapshot_file, page_url, card_pos, image, name,
       old_price_text, current_price_text, spec_rows, count(*) AS n_copies
FROM listing_cards
GROUP BY ALL
"""

CRAWL_HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', crawl_ts) AS hour_start, count(DISTINCT crawl_id) AS n_crawls,
       count(*) AS n_rows,
       count(*) FILTER (WHERE landed_ts - crawl_ts > INTERVAL 1 HOUR) AS n_late
FROM listing_cards GROUP BY 1
"""

LATE_CARD_REPORT_SQL = """
SELECT snapshot_file, count(*) AS n_rows,
       count(*) FILTER (WHERE landed_ts - crawl_ts > INTERVAL 1 HOUR) AS n_late,
       CAST(floor(max(epoch_us(landed_ts) - epoch_us(crawl_ts)) / 1000000) AS BIGINT) AS max_lag_s,
       count(DISTINCT crawl_id) AS n_crawls
FROM listing_cards GROUP BY snapshot_file
"""
