"""The whole service as one job: from crawl triggers and fetched pages to stored snapshots and published rankings.

A crawl has at most twelve listing pages, so its cards are few however long the
archive is: each crawl is ranked inside one window, and the crawls are spread
over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.functions import text as T
from shopsift.functions.timefmt import snapshot_date
from shopsift.operators.ranking import listing_order, top_k
from shopsift.plans import crawls as C
from shopsift.plans.rankings import score_rows
from shopsift.sources.tables import crawl_triggers, shop_pages
from shopsift.sources.versions import read_dates, replace_dates
from shopsift.sources.workspace import materialize, run_folder

RANKED_TYPE = ("snapshot_date date, category string, rank int, crawl_id bigint, page_no int, card_pos int, name string, image string, "
               "current_price int, old_price int, brand string, cpu_model string, gpu_class string, ram_gb int, score double")
RANKED_COLUMNS = [c.split()[0] for c in RANKED_TYPE.split(", ")]
#: Beyond the cards that twelve pages can hold.
ALL_CARDS = 1 << 30


def ranked_cards(cards: DataFrame, crawl: str, k: int = ALL_CARDS) -> DataFrame:
    """The ``k`` best cards of each crawl in every usage category, with features and ``rank``; column ``crawl`` tells crawls apart."""
    scored = score_rows(cards).withColumn("image", T.image_url("image"))
    return top_k(scored, [crawl, "category"], listing_order(), k)


def publish_snapshots(cards: DataFrame, root: str) -> None:
    """Publish the rankings of the snapshots in ``cards`` (``crawls.snapshot_cards``) under ``root``, each date whole."""
    rows = cards.withColumn("snapshot_date", snapshot_date("snapshot_file"))
    days = rows.groupBy("snapshot_date").agg(F.max("crawl_ts").alias("crawl_ts")).select("snapshot_date", F.unix_micros("crawl_ts").alias("crawl")).collect()
    if days:
        replace_dates(ranked_cards(rows, "snapshot_date").select(*RANKED_COLUMNS), root, {d.snapshot_date: {"crawl": d.crawl} for d in days}, ("category",))


def rankings_from_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Crawl, store and publish everything that the triggers ask for; returns the published rankings.

    Under ``root``, by default a new folder, ``snapshots`` gets a CSV folder for each day with a column for every spec
    key, ``notices`` a notice for each folder written, ``rankings`` the published table, and ``failed``, ``no_pages`` and
    ``quarantined`` the crawls without cards, the triggers without pages and the invalid triggers.
    """
    root = root or run_folder(spark, "service")
    run = C.run_crawl_snapshots(crawl_triggers(spark, tables_dir), shop_pages(spark, tables_dir), root)
    publish_snapshots(materialize(run.rows), f"{root}/rankings")
    return read_dates(spark, f"{root}/rankings", RANKED_TYPE)
