"""Fetched shop pages to product cards, page reports and crawl checks.

Each page is parsed once, in an Arrow-batched ``mapInArrow`` task, into an
array of card structs next to the page's own columns (the HTML column is
dropped right there).  Reports are then plain aggregates over that array:
per-page quality counts need no shuffle at all, per-crawl counts need one
aggregation keyed by crawl.  Only the page's id, crawl, time and address
columns travel through shuffles, never the HTML.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType)

from shopsift.functions import html as H
from shopsift.functions import specs as S
from shopsift.functions.urls import listing_page
from shopsift.plans.messages import decode_triggers
from shopsift.sources.tables import crawl_triggers, shop_pages

CARD_TYPE = StructType([
    StructField("card_pos", IntegerType()),
    StructField("image", StringType()),
    StructField("name", StringType()),
    StructField("old_price_text", StringType()),
    StructField("current_price_text", StringType()),
    StructField("spec_rows", ArrayType(StringType())),
])

PAGE_COLUMNS = ("page_id", "crawl_id", "crawl_ts", "fetched_ts", "url")

FIRST_PAGE, LAST_PAGE = 1, 12

#: Pages whose cards a task holds as Python objects at the same time.
PAGES_AT_ONCE = 64


def _cards_arrow_type() -> pa.DataType:
    return pa.list_(pa.struct([
        ("card_pos", pa.int32()), ("image", pa.string()), ("name", pa.string()),
        ("old_price_text", pa.string()), ("current_price_text", pa.string()),
        ("spec_rows", pa.list_(pa.string())),
    ]))


def _parse_batches(keep: Sequence[str]):
    arrow_type = _cards_arrow_type()
    fields = ("card_pos", "image", "name", "old_price_text", "current_price_text", "spec_rows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(start, PAGES_AT_ONCE)
                cards = [[dict(zip(fields, c)) for c in H.extract_cards(page or "")]
                         for page in batch.column("html").to_pylist()]
                cols = [batch.column(c) for c in keep] + [pa.array(cards, type=arrow_type)]
                yield pa.RecordBatch.from_arrays(cols, names=[*keep, "cards"])

    return run


def page_cards(pages: DataFrame, keep: Sequence[str] = PAGE_COLUMNS) -> DataFrame:
    """Pages with their ``keep`` columns and ``cards``, an array of card structs.

    A page without cards has an empty array.  The parse runs in the page's
    own input partition; ``sources.tables`` has spread a table of few splits.
    """
    keep = list(keep)
    schema = StructType([*[pages.schema[c] for c in keep], StructField("cards", ArrayType(CARD_TYPE))])
    return pages.select(*keep, "html").mapInArrow(_parse_batches(keep), schema)


def card_rows(pages: DataFrame, keep: Sequence[str] = PAGE_COLUMNS) -> DataFrame:
    """One row per card: the page's ``keep`` columns and the card's fields with spec_rows."""
    return page_cards(pages, keep).select(*keep, F.inline("cards"))


def extract_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product card of every fetched page, with its spec map."""
    rows = card_rows(shop_pages(spark, tables_dir), ("page_id", "crawl_id"))
    return rows.select("page_id", "crawl_id", "card_pos", "image", "name", "old_price_text",
                       "current_price_text", S.spec_map("spec_rows").alias("specs"))


def listing_page_select(spark: SparkSession, tables_dir: str, first: int = FIRST_PAGE,
                        last: int = LAST_PAGE) -> DataFrame:
    """Fetched pages that are listing pages ``first`` to ``last``, with their page number."""
    pages = shop_pages(spark, tables_dir).select(
        "page_id", "crawl_id", "crawl_ts", "url", listing_page("url", first, last).alias("page_no"))
    return pages.where(F.col("page_no").isNotNull())


def page_extract_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: cards found and cards missing an image, a price text or a spec table.

    Counted with array functions over each page's own card array, so this
    report has no shuffle.
    """
    pages = page_cards(shop_pages(spark, tables_dir), ("page_id", "crawl_id"))
    cards = F.col("cards")

    def count(pred) -> F.Column:
        return F.size(F.filter(cards, pred)).cast("bigint")

    dropped = F.aggregate(cards, F.lit(0).cast("bigint"),
                          lambda acc, c: acc + S.dropped_rows(c["spec_rows"]))
    return pages.select(
        "page_id", "crawl_id", F.size(cards).cast("bigint").alias("n_cards"),
        count(lambda c: c["image"].isNull()).alias("no_image"),
        count(lambda c: c["old_price_text"] == "").alias("no_old_price"),
        count(lambda c: c["current_price_text"] == "").alias("no_current_price"),
        count(lambda c: F.cardinality(S.spec_map(c["spec_rows"])) == 0).alias("no_specs"),
        dropped.alias("n_dropped_rows"))


def crawl_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: fetches, listing pages fetched, missed and refetched, other pages, cards.

    Two aggregation levels: (crawl, page number), then crawl.  Cards count
    the latest fetch (fetched_ts, then page_id) of each page number.
    """
    pages = page_cards(shop_pages(spark, tables_dir)).select(
        "crawl_id", "crawl_ts", listing_page("url", FIRST_PAGE, LAST_PAGE).alias("page_no"),
        F.struct("fetched_ts", "page_id", F.size("cards").alias("n")).alias("fetch"))
    per_page = pages.groupBy("crawl_id", "page_no").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.min("crawl_ts").alias("crawl_ts"),
        F.max("fetch").alias("latest"))
    numbered = F.col("page_no").isNotNull()
    per_crawl = per_page.groupBy("crawl_id").agg(
        F.min("crawl_ts").alias("crawl_ts"),
        F.sum("n_fetches").cast("bigint").alias("n_fetches"),
        F.count(F.when(numbered, 1)).cast("bigint").alias("n_pages"),
        F.collect_set("page_no").alias("_seen"),
        F.count(F.when(numbered & (F.col("n_fetches") > 1), 1)).cast("bigint").alias("n_refetched"),
        F.coalesce(F.sum(F.when(~numbered, F.col("n_fetches"))), F.lit(0)).cast("bigint").alias("n_other"),
        F.coalesce(F.sum(F.when(numbered, F.col("latest.n"))), F.lit(0)).cast("bigint").alias("n_cards"))
    missing = F.array_sort(F.array_except(F.sequence(F.lit(FIRST_PAGE), F.lit(LAST_PAGE)), F.col("_seen")))
    return per_crawl.select("crawl_id", "crawl_ts", "n_fetches", "n_pages",
                            missing.alias("missing_pages"), "n_refetched", "n_other", "n_cards")


def crawl_counts(pages: DataFrame) -> DataFrame:
    """Per crawl instant: pages fetched and cards found on them (one row per crawl)."""
    return (page_cards(pages, ("crawl_ts",))
            .groupBy("crawl_ts")
            .agg(F.count(F.lit(1)).alias("n_pages"), F.sum(F.size("cards")).alias("n_cards")))


def trigger_crawl_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid trigger with its crawl's page and card counts and a status."""
    triggers = decode_triggers(crawl_triggers(spark, tables_dir)).select("message_id", "crawl_ts")
    counts = crawl_counts(shop_pages(spark, tables_dir))
    matched = triggers.join(counts, ["crawl_ts"], "left")
    n_pages = F.coalesce("n_pages", F.lit(0)).cast("bigint")
    n_cards = F.coalesce("n_cards", F.lit(0)).cast("bigint")
    status = (F.when(n_cards > 0, F.lit("ok")).when(n_pages > 0, F.lit("empty"))
              .otherwise(F.lit("missing")))
    return matched.select("message_id", "crawl_ts", n_pages.alias("n_pages"),
                          n_cards.alias("n_cards"), status.alias("status"))


LISTING_PAGE_SELECT_SQL = """
WITH p AS (
  SELECT page_id, crawl_id, crawl_ts, url,
         regexp_extract(url, '[?&]page=([^&#]*)', 1) AS v FROM shop_pages
)
SELECT page_id, crawl_id, crawl_ts, url, TRY_CAST(v AS INTEGER) AS page_no FROM p
WHERE regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS INTEGER) BETWEEN 1 AND 12
"""
