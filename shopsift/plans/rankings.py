"""Per-snapshot rankings of scored listings: full order, top k, summaries and leaders.

Every job starts from the rows of each day's snapshot (the latest crawl of
the day), scores them for the four usage profiles and orders them within
(snapshot, category) by score descending (NULL last), then page number, then
card position.  The remaining published and spec columns break what ties are
left, so the order is the same however the input is split; exact copies end
up next to each other.

Bounded outputs (top k, one row per brand) use ``row_number() <= k`` windows,
which Spark plans as a partial ``WindowGroupLimit`` before the shuffle: a
snapshot that holds a third of all rows still sends at most k rows per map
task.  The full ranking uses the distributed range-partitioned numbering of
``operators.ranking.rank_all``, so no (snapshot, category) group is funnelled
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.operators import features as FE
from shopsift.operators import scoring as SC
from shopsift.operators import snapshots as SN
from shopsift.operators.ranking import listing_order, rank_all, top_k
from shopsift.plans.reference_sql import SCORES_CTE, on_snapshot
from shopsift.rules import WEIGHT_NAMES
from shopsift.sources.tables import listing_cards

GROUP = ("snapshot_file", "category")

# Width of the price bands of price_band_top, in đồng.
PRICE_BAND_WIDTH = 5_000_000


# Columns that settle ties left by score, page number and card position, so
# that rows differing only in these still get one order on every run.
TIE_BREAK = ("page_url", "name", "crawl_id", "image", "current_price", "old_price", "brand",
             "cpu_model", "gpu_class", "ram_gb", "cpu_text", "ram_text", "disk_text", "gpu_text",
             "screen_text")


def rank_order() -> list[Column]:
    """Score desc (NULL last), page number, card position, then the tie-break columns."""
    return listing_order("score") + [F.col(c).asc_nulls_last() for c in TIE_BREAK]


def score_rows(rows: DataFrame) -> DataFrame:
    """Four scored rows (one per usage profile) for every snapshot row, features kept."""
    return SC.with_scores(FE.card_features(rows))


def scored_snapshots(cards: DataFrame) -> DataFrame:
    """Scored rows of every snapshot, with ``snapshot_file``, ``page_no`` and features."""
    return score_rows(SN.snapshot_rows(cards))


def category_full_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row's position within its snapshot and category."""
    scored = scored_snapshots(listing_cards(spark, tables_dir)).select(
        *GROUP, "page_no", "card_pos", "score", *TIE_BREAK)
    ranked = rank_all(scored, list(GROUP), rank_order(), "position", range_columns=len(listing_order()))
    return ranked.select(*GROUP, F.col("position").cast("bigint"), "crawl_id", "page_url",
                         "card_pos", "name", "score")


def snapshot_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best rows of every snapshot and category."""
    scored = scored_snapshots(listing_cards(spark, tables_dir))
    best = top_k(scored, list(GROUP), rank_order(), k)
    return best.select(*GROUP, F.col("rank").cast("int"), "crawl_id", "page_url", "card_pos",
                       "name", "current_price", "score")


def score_term_influence(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How much of each snapshot's and category's top ``k`` stays when one score term has no weight.

    A row is on top if fewer than ``k`` rows of its snapshot and category score higher, so ties all count.  That is the
    case from the ``k``-th highest score on, and those few cut-offs are all that the rows are compared with.
    """
    scored = SC.with_scores(FE.card_features(SN.snapshot_rows(listing_cards(spark, tables_dir))), keep_weights=True)
    terms = [w.removeprefix("w_") for w in WEIGHT_NAMES]
    names = ["full", *terms]
    rows = scored.select(*GROUP, F.col("score").alias("full"), *[SC.profile_score(f"w_{t}").alias(t) for t in terms])
    each = rows.select(*GROUP, F.inline(F.array(*[F.struct(F.lit(n).alias("term"), F.col(n).alias("score")) for n in names]))).where("score is not null")
    best = top_k(each, [*GROUP, "term"], [F.col("score").desc()], k)
    lowest = F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(float("-inf")))
    cuts = best.groupBy(*GROUP, "term").agg(lowest.alias("cut")).groupBy(*GROUP).agg(F.map_from_entries(F.collect_list(F.struct("term", "cut"))).alias("cuts"))
    compared = rows.join(cuts, list(GROUP), "left")
    on_top = {n: F.coalesce(F.col(n) >= F.col("cuts")[n], F.lit(False)) for n in names}
    counts = compared.groupBy(*GROUP).agg(F.count_if(on_top["full"]).alias("n_top"), *[F.count_if(on_top["full"] & on_top[t]).alias(t) for t in terms])
    kept = F.inline(F.array(*[F.struct(F.lit(t).alias("term"), F.col(t).alias("n_kept")) for t in terms]))
    return counts.select(*GROUP, "n_top", kept).select(
        *GROUP, "term", "n_top", "n_kept", F.try_divide("n_kept", "n_top").alias("kept_share"))


def profile_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, NULL scores, score range and mean, distinct titles per snapshot and category."""
    scored = scored_snapshots(listing_cards(spark, tables_dir)).select(*GROUP, "name", "score")
    return scored.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("score").isNull(), 1)).alias("n_null"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("mean_score"),
        F.countDistinct("name").alias("n_distinct_names"))


def brand_best_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's best-scoring row in every snapshot and category."""
    scored = scored_snapshots(listing_cards(spark, tables_dir)).where(F.col("brand").isNotNull())
    # Rows without a score rank last, see price_band_top.
    best = top_k(scored, [*GROUP, "brand"], rank_order(), 1).where(F.col("score").isNotNull())
    return best.select(*GROUP, "brand", "crawl_id", "page_url", "card_pos", "name",
                       "current_price", "score")


def price_band_top(spark: SparkSession, tables_dir: str, k: int = 3,
                   width: int = PRICE_BAND_WIDTH) -> DataFrame:
    """The ``k`` best rows of every price band of ``width`` in each snapshot and category."""
    banded = scored_snapshots(listing_cards(spark, tables_dir)).withColumn(
        "band", (F.floor(F.col("current_price") / F.lit(width)) * F.lit(width)).cast("bigint"))
    # Without a price there is no score, and rows without one rank last.  Dropped before, they would have every card of
    # the table scored, not just those of the snapshots.
    best = top_k(banded, [*GROUP, "band"], rank_order(), k).where(F.col("score").isNotNull())
    return best.select(*GROUP, "band", F.col("rank").cast("int"), "crawl_id", "page_url",
                       "card_pos", "name", "current_price", "score")


_SCORED = on_snapshot(SCORES_CTE)
RANK_ORDER_SQL = ("score DESC NULLS LAST, page_no ASC NULLS LAST, card_pos ASC NULLS LAST, "
          + ", ".join(f"{c} ASC NULLS LAST" for c in TIE_BREAK))

CATEGORY_FULL_RANKING_SQL = f"""
WITH {_SCORED}
SELECT snapshot_file, category,
       row_number() OVER (PARTITION BY snapshot_file, category ORDER BY {RANK_ORDER_SQL}) AS position,
       crawl_id, page_url, card_pos, name, score
FROM scored
"""

SNAPSHOT_TOP_K_SQL = f"""
WITH {_SCORED}, r AS (
  SELECT snapshot_file, category,
         CAST(row_number() OVER (PARTITION BY snapshot_file, category ORDER BY {RANK_ORDER_SQL}) AS INTEGER) AS rank,
         crawl_id, page_url, card_pos, name, current_price, score
  FROM scored
)
SELECT * FROM r WHERE rank <= 10
"""

PROFILE_SCORE_STATS_SQL = f"""
WITH {_SCORED}
SELECT snapshot_file, category, count(*) AS n_rows, count(*) FILTER (WHERE score IS NULL) AS n_null,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       count(DISTINCT name) AS n_distinct_names
FROM scored GROUP BY snapshot_file, category
"""

BRAND_BEST_PER_CATEGORY_SQL = f"""
WITH {_SCORED}
SELECT snapshot_file, category, brand, crawl_id, page_url, card_pos, name, current_price, score
FROM scored WHERE brand IS NOT NULL AND score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_file, category, brand ORDER BY {RANK_ORDER_SQL}) = 1
"""

PRICE_BAND_TOP_SQL = f"""
WITH {_SCORED}, b AS (
  SELECT *, CAST(floor(current_price / 5000000) * 5000000 AS BIGINT) AS band FROM scored
  WHERE current_price IS NOT NULL AND score IS NOT NULL
), r AS (
  SELECT snapshot_file, category, band,
         CAST(row_number() OVER (PARTITION BY snapshot_file, category, band ORDER BY {RANK_ORDER_SQL}) AS INTEGER)
           AS rank,
         crawl_id, page_url, card_pos, name, current_price, score
  FROM b
)
SELECT * FROM r WHERE rank <= 3
"""
