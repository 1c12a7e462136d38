"""Picks for a session's own mix of past requests, instead of one usage category.

Most sessions share their mix with others, so laptops are ranked once for each
mix and snapshot and not for each session.  A snapshot is one crawl of at most
twelve listing pages, which bounds what a mix is compared with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsift.operators import snapshots as SN
from shopsift.operators.features import card_features
from shopsift.operators.scoring import with_category_scores
from shopsift.plans.messages import valid_category
from shopsift.plans.publishing import PUBLISHED_CTE, announced_snapshots, visible_snapshot
from shopsift.plans.rankings import TIE_BREAK
from shopsift.rules import PROFILES
from shopsift.sources.tables import category_requests, listing_cards, snapshot_notices
from shopsift.sources.workspace import materialize

CATEGORIES = [p.category for p in PROFILES]
#: Stands for a missing page number, which comes last.
NO_PAGE = 2_147_483_647


def session_mixes(requests: DataFrame, announced: DataFrame) -> DataFrame:
    """Each session's share of valid requests per category, and the snapshot that was out at its latest one.

    Requests without a session are left out, and so are sessions whose latest valid request came before any snapshot.
    """
    counts = requests.where(valid_category() & F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.max("requested_ts").alias("requested_ts"), F.count("*").alias("n"), *[F.count_if(F.col("category") == c).alias(c) for c in CATEGORIES])
    shares = counts.select("session_id", "requested_ts", F.struct(*[(F.col(c) / F.col("n")).alias(c) for c in CATEGORIES]).alias("mix"))
    return visible_snapshot(shares, announced).select("session_id", "snapshot_date", "mix")


def picks_for_mixes(mixes: DataFrame, cards: DataFrame, k: int) -> DataFrame:
    """The ``k`` best names for every row of ``mixes`` (snapshot_date, mix), among the ``cards`` of the snapshot.

    A card's score is its category scores weighted by the mix; a category that the mix lacks does not count.  Cards
    without a score or a name are left out, and a name takes one rank, that of its best card.
    """
    scored = SN.with_snapshot_date(with_category_scores(card_features(SN.snapshot_rows(cards)))).where("name is not null")
    rows = scored.select("snapshot_date", "page_no", "card_pos", "name", "current_price", *CATEGORIES)
    score = sum((F.when(F.col("mix")[c] > 0, F.col("mix")[c] * F.col(c)).otherwise(0.0) for c in CATEGORIES), F.lit(0.0))
    offers = mixes.join(rows, "snapshot_date").select(
        "snapshot_date", "mix", "name", (-score).alias("low"), F.coalesce("page_no", F.lit(NO_PAGE)).alias("page_no"), "card_pos", "current_price").where("low is not null")
    names = offers.groupBy("snapshot_date", "mix", "name").agg(F.min(F.struct("low", "page_no", "card_pos", "current_price")).alias("best"))
    order = Window.partitionBy("snapshot_date", "mix").orderBy("best", "name")
    return names.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "snapshot_date", "mix", "rank", "name", "best.current_price", (-F.col("best.low")).alias("score"))


def session_picks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` laptops that best suit each session's mix of past requests, from the snapshot that its latest request saw."""
    cards = listing_cards(spark, tables_dir)
    announced = materialize(announced_snapshots(snapshot_notices(spark, tables_dir), cards))
    sessions = materialize(session_mixes(category_requests(spark, tables_dir), announced))
    wanted = sessions.select("snapshot_date", "mix").distinct()
    files = announced.join(wanted.select("snapshot_date").distinct(), "snapshot_date", "left_semi").select("snapshot_file")
    picks = picks_for_mixes(wanted, cards.join(files, "snapshot_file", "left_semi"), k)
    return sessions.join(picks, ["snapshot_date", "mix"]).select("session_id", F.col("rank").cast("int"), "snapshot_date", "name", "current_price", "score")


_SHARED = ", ".join(f"count(*) FILTER (category = '{c}') / count(*) AS share_{c}" for c in CATEGORIES)
_SCORES = ", ".join(f"max(score) FILTER (category = '{c}') AS {c}" for c in CATEGORIES)
_MIXED = " + ".join(f"CASE WHEN share_{c} > 0 THEN share_{c} * {c} ELSE 0 END" for c in CATEGORIES)

SESSION_PICKS_SQL = f"""
WITH {PUBLISHED_CTE}, dates AS (
  SELECT first_ts, strptime(substr(snapshot_file, 1, 10), '%d-%m-%Y')::DATE AS snapshot_date, snapshot_file FROM ann
), s AS (
  SELECT session_id, max(requested_ts) AS latest, {_SHARED} FROM category_requests
  WHERE session_id IS NOT NULL AND category IN ('normal', 'gaming', 'office', 'business') GROUP BY 1
), seen AS (
  SELECT *, (SELECT max(snapshot_date) FROM dates WHERE first_ts <= latest) AS snapshot_date FROM s
), card AS (
  SELECT snapshot_file, page_no, card_pos, {', '.join(TIE_BREAK)}, {_SCORES} FROM scored
  WHERE name IS NOT NULL GROUP BY ALL
), offer AS (
  SELECT session_id, snapshot_date, name, current_price, page_no, card_pos, {_MIXED} AS score
  FROM seen JOIN dates USING (snapshot_date) JOIN card USING (snapshot_file)
), named AS (
  SELECT * FROM offer WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id, name ORDER BY score DESC, page_no NULLS LAST, card_pos, current_price) = 1
)
SELECT session_id, CAST(row_number() OVER w AS INTEGER) AS rank, snapshot_date, name, current_price, score
FROM named
WINDOW w AS (PARTITION BY session_id ORDER BY score DESC, page_no NULLS LAST, card_pos, current_price, name)
QUALIFY row_number() OVER w <= 10
"""
