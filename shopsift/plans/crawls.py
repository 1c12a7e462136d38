"""Triggered crawls to daily snapshots, and the snapshot CSV folders.

For every valid crawl trigger, the pages fetched for that crawl instant are
narrowed to listing pages 1 to 12, the latest fetch of each page number is
parsed, and per UTC day the latest crawl that found any card becomes the
day's snapshot.  Every choice (latest fetch, successful crawl, latest crawl
of the day) is an aggregate with one row per page or per crawl, joined back,
and the cards parsed from the pages are stored once for all that follows.

Snapshots are stored as one header CSV folder per snapshot file, written
with dynamic partition overwrite so writing a day again replaces it.  A
notice naming the file is recorded only after that write has committed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift import rules
from shopsift.functions import specs as S
from shopsift.functions import text as T
from shopsift.functions.timefmt import snapshot_file, utc_date
from shopsift.functions.urls import listing_page
from shopsift.operators import snapshots as SN
from shopsift.plans.messages import decode_triggers, trigger_quarantine
from shopsift.plans.pages import FIRST_PAGE, LAST_PAGE, card_rows
from shopsift.plans.snapshots import SPEC_WIDEN_SQL
from shopsift.sources.tables import crawl_triggers, listing_cards, shop_pages
from shopsift.sources.workspace import hadoop_path, materialize, path_exists, run_folder

SNAPSHOT_CARD_COLUMNS = (
    "snapshot_file", "crawl_id", "crawl_ts", "page_no", "card_pos", "image", "name",
    "old_price_text", "current_price_text",
)

# CSV text columns of a stored snapshot, before the spec columns.
CSV_TEXT_COLUMNS = ("image", "name", "old_price_text", "current_price_text")

# Where a stored card was seen, and every spec of it as a JSON object.
CSV_CARD_COLUMNS = ("crawl_id", "crawl_ts", "page_no", "card_pos", "specs")

# Options that make a CSV folder round-trip any text: every value quoted,
# quotes doubled, spaces kept, values spanning lines allowed.
CSV_WRITE_OPTIONS = {"header": "true", "quoteAll": "true", "quote": '"', "escape": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "encoding": "UTF-8"}
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                    "inferSchema": "false", "encoding": "UTF-8"}


def triggered_crawls(triggers: DataFrame) -> DataFrame:
    """Distinct crawl instants asked for by valid triggers (one row per crawl)."""
    return decode_triggers(triggers).select("crawl_ts").distinct()


def latest_listing_fetches(pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """page_id of the latest fetch (fetched_ts, then page_id) per crawl and page number."""
    listed = pages.select("page_id", "crawl_ts", "fetched_ts",
                          listing_page("url", FIRST_PAGE, LAST_PAGE).alias("page_no"))
    listed = listed.where(F.col("page_no").isNotNull()).join(crawls, ["crawl_ts"], "left_semi")
    return (listed.groupBy("crawl_ts", "page_no")
            .agg(F.max(F.struct("fetched_ts", "page_id")).alias("_l"))
            .select(F.col("_l.page_id").alias("page_id")))


def crawl_cards(triggers: DataFrame, pages: DataFrame) -> DataFrame:
    """Cards of every triggered crawl, from the latest fetch of each listing page."""
    return cards_of_crawls(triggered_crawls(triggers), pages)


def cards_of_crawls(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Cards of the crawls whose instants ``crawls`` (crawl_ts) holds."""
    chosen = pages.join(latest_listing_fetches(pages, crawls), ["page_id"], "left_semi")
    cards = card_rows(chosen, ("page_id", "crawl_id", "crawl_ts", "url"))
    return cards.withColumn("page_no", listing_page("url", FIRST_PAGE, LAST_PAGE))


def snapshot_crawls(cards: DataFrame) -> DataFrame:
    """Per UTC day, the latest crawl instant that found at least one card."""
    found = cards.select("crawl_ts").distinct()
    return (found.groupBy(utc_date("crawl_ts").alias("_day"))
            .agg(F.max("crawl_ts").alias("crawl_ts")).select("crawl_ts"))


def snapshot_cards(cards: DataFrame) -> DataFrame:
    """Cards of each day's snapshot crawl, image made absolute, spec map built."""
    kept = cards.join(snapshot_crawls(cards), ["crawl_ts"], "left_semi")
    return kept.select(
        snapshot_file("crawl_ts").alias("snapshot_file"), "crawl_id", "crawl_ts", "page_no",
        "card_pos", T.image_url("image").alias("image"), "name", "old_price_text",
        "current_price_text", "spec_rows")


def crawl_snapshots(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Runs the crawl job over all triggers and pages and returns the rows of the snapshots that it stored.

    Snapshots, notices and reports go to ``root``, by default a new folder under the shared folder.
    """
    run = run_crawl_snapshots(crawl_triggers(spark, tables_dir), shop_pages(spark, tables_dir), root or run_folder(spark, "crawl-snapshots"))
    return run.rows.select(*SNAPSHOT_CARD_COLUMNS, S.spec_map("spec_rows").alias("specs"))


def failed_crawls(triggers: DataFrame, pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Triggered crawls whose pages exist but gave none of ``cards``, the cards of all triggered crawls."""
    fetched = pages.select("crawl_ts").distinct().join(triggered_crawls(triggers), ["crawl_ts"], "left_semi")
    return fetched.join(cards.select("crawl_ts").distinct(), "crawl_ts", "left_anti")


def triggers_without_pages(triggers: DataFrame, pages: DataFrame) -> DataFrame:
    """Valid triggers whose crawl instant has no fetched page."""
    valid = decode_triggers(triggers).select("message_id", "crawl_ts")
    return valid.join(pages.select("crawl_ts").distinct(), ["crawl_ts"], "left_anti")


# ---------------------------------------------------------------- CSV folders


def csv_frame(rows: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """snapshot_file, the text columns, one column per spec key, headed by the key itself, and the rest of the card.

    ``keys`` are by default the common ones.  A key whose name is taken, such as one that differs from another in case
    alone, gets a number added.  One JSON column holds all specs under their exact keys.
    """
    keys = [k for k, _ in rules.DEFAULT_SPEC_COLUMNS] if keys is None else keys
    heads = SN.distinct_names([k.strip() and k.replace("`", "'") or "spec" for k in keys], ["snapshot_file", *CSV_TEXT_COLUMNS, *CSV_CARD_COLUMNS])
    with_map = rows.withColumn("_specs", S.spec_map("spec_rows"))
    seen = {"specs": F.to_json("_specs", {"ignoreNullFields": "false"}), "crawl_ts": F.date_format("crawl_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")}
    return with_map.select("snapshot_file", *CSV_TEXT_COLUMNS,
                           *[S.spec_value("_specs", k).alias(head) for k, head in zip(keys, heads, strict=True)],
                           *[seen.get(c, F.col(c)).alias(c) for c in CSV_CARD_COLUMNS if c in rows.columns or c == "specs"])


def write_snapshot_csv(frame: DataFrame, root: str) -> None:
    """One header CSV folder per snapshot_file under ``root``, replacing those written before.

    The headers are noted beside the folders too, so that a reader gets all of them in one job.
    """
    (frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_WRITE_OPTIONS).partitionBy("snapshot_file").csv(root))
    header = F.array(*[F.lit(c) for c in frame.columns if c != "snapshot_file"])
    (frame.select("snapshot_file").distinct().select(header.alias("header"), "snapshot_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_file").parquet(_headers_path(root)))


def _headers_path(root: str) -> str:
    return f"{root.rstrip('/')}-headers"


def _list_folders(spark: SparkSession, root: str) -> list[str]:
    fs, path = hadoop_path(spark, root)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(path)
                  if s.isDirectory() and s.getPath().getName().startswith("snapshot_file="))


def read_snapshot_csv(spark: SparkSession, root: str) -> DataFrame:
    """All snapshot folders under ``root`` as string columns, aligned by header name.

    Folders are grouped by their header; each group is one scan, and the
    groups are unioned by column name, so snapshots whose spec keys differ
    line up.  Spec headers are renamed to their feature column names.
    """
    folders = _list_folders(spark, root)
    noted = {}
    if path_exists(spark, _headers_path(root)):
        noted = {r.snapshot_file: tuple(r.header) for r in spark.read.schema("header array<string>, snapshot_file string").parquet(_headers_path(root)).collect()}
    by_header: dict[tuple[str, ...], list[str]] = {}
    for folder in folders:
        # Only folders that came from elsewhere are opened for their header.
        header = noted.get(folder.rsplit("snapshot_file=", 1)[1]) or tuple(spark.read.options(**CSV_READ_OPTIONS).csv(folder).columns)
        by_header.setdefault(header, []).append(folder)
    fixed = (*CSV_TEXT_COLUMNS, *CSV_CARD_COLUMNS, "snapshot_file")
    names = SN.spec_columns(sorted({c for header in by_header for c in header if c not in fixed}), fixed)
    parts = []
    for header, paths in by_header.items():
        schema = ", ".join(f"`{c}` string" for c in header)
        df = (spark.read.options(**CSV_READ_OPTIONS).option("basePath", root).schema(schema)
              .csv(paths).withColumn("snapshot_file", F.regexp_extract(
                  F.input_file_name(), "snapshot_file=([^/]+)/", 1)))
        parts.append(df.select([F.col(f"`{c}`").alias(names.get(c, c)) for c in df.columns]))
    if not parts:
        raise FileNotFoundError(f"no snapshot folders under {root}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def snapshot_csv_roundtrip(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write every snapshot's spec-widened rows as CSV folders and read them back."""
    root = root or run_folder(spark, "snapshot-csv")
    rows = SN.snapshot_rows(listing_cards(spark, tables_dir))
    write_snapshot_csv(csv_frame(rows), root)
    back = read_snapshot_csv(spark, root)
    cols = ["snapshot_file", *CSV_TEXT_COLUMNS] + [name for _, name in rules.DEFAULT_SPEC_COLUMNS]
    return back.select(*[F.col(c) if c in back.columns else F.lit(None).cast("string").alias(c)
                         for c in cols])


# ---------------------------------------------------------------- the crawl job


@dataclass(frozen=True)
class CrawlRun:
    """The folders a crawl run wrote under its root, and the rows of its snapshots."""

    snapshots: str
    notices: str
    failed: str
    no_pages: str
    quarantined: str
    rows: DataFrame


def run_crawl_snapshots(triggers: DataFrame, pages: DataFrame, root: str) -> CrawlRun:
    """Write each day's snapshot as a CSV folder, then one notice per written file, then the reports.

    Pages are parsed once; a rerun replaces the days, notices and reports it writes.  The reports are the crawls that
    found no card (``failed``), valid triggers without pages (``no_pages``) and invalid triggers (``quarantined``).
    """
    root = root.rstrip("/")
    cards = materialize(crawl_cards(triggers, pages))
    rows = snapshot_cards(cards)
    run = CrawlRun(*(f"{root}/{name}" for name in ("snapshots", "notices", "failed", "no_pages", "quarantined")), rows)
    write_snapshot_csv(csv_frame(rows, SN.spec_keys(rows)), run.snapshots)
    # Written only after the CSV write above has committed.
    notices = rows.select("snapshot_file").distinct().select(
        F.current_timestamp().alias("written_ts"), F.to_json(F.struct(F.col("snapshot_file").alias("fileName"))).alias("body"), "snapshot_file")
    (notices.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_file").parquet(run.notices))
    for report, path in ((failed_crawls(triggers, pages, cards), run.failed), (triggers_without_pages(triggers, pages), run.no_pages),
                         (trigger_quarantine(triggers), run.quarantined)):
        report.write.mode("overwrite").parquet(path)
    return run


SNAPSHOT_CSV_ROUNDTRIP_SQL = f"""
WITH w AS ({SPEC_WIDEN_SQL})
SELECT snapshot_file, nullif(image, '') AS image, nullif(name, '') AS name,
       nullif(old_price_text, '') AS old_price_text, nullif(current_price_text, '') AS current_price_text,
       nullif(cpu_text, '') AS cpu_text, nullif(ram_text, '') AS ram_text,
       nullif(disk_text, '') AS disk_text, nullif(gpu_text, '') AS gpu_text,
       nullif(screen_text, '') AS screen_text
FROM w
"""
