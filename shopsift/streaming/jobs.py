"""Structured Streaming jobs: current listings, publishing, request answers, crawl snapshots.

Each job reads its message or row table as a file stream and handles every
micro-batch in ``foreachBatch`` with the same batch code the offline jobs
use.  Sinks are Parquet tables partitioned by their merge key and written
with dynamic partition overwrite, so every batch is idempotent: a batch
replayed after a restart rewrites the same partitions with the same rows.
Reports of a batch (skipped, malformed, invalid) are partitioned by batch id
and overwritten on replay, so they never double either.

Progress lives in a checkpoint folder under the job's root; a stopped job
resumes where it left off.  The registered queries run each stream with
``availableNow`` to drain what is there, then read the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsift.functions import specs as S
from shopsift.plans import crawls as C
from shopsift.plans import publishing as P
from shopsift.plans.messages import notice_quarantine, valid_category
from shopsift.plans.snapshots import SNAPSHOT_LISTINGS_SQL
from shopsift.sources.tables import listing_cards, shop_pages, table_path
from shopsift.sources.workspace import hadoop_path, materialize, path_exists, run_folder

#: Size of the files that one batch of a stream takes; a larger file makes a batch of its own.
BATCH_BYTES = 1 << 30
SLICE_TYPE = "after bigint, upto bigint, batch_id bigint"
CURRENT_TYPE = ("snapshot_file string, crawl_id bigint, crawl_ts timestamp, page_url string, card_pos int, name string, "
                "current_price_text string")
STATE_TYPE = "crawl_ts timestamp, crawl_id bigint, snapshot_file string"
ANSWER_TYPE = "request_id bigint, category string, snapshot_date date, rank int, name string, score double"
SNAPSHOT_TYPE = ("snapshot_file string, crawl_id bigint, crawl_ts timestamp, page_no int, card_pos int, image string, "
                 "name string, old_price_text string, current_price_text string, specs map<string,string>")
CURRENT_COLUMNS = ("snapshot_file", "crawl_id", "crawl_ts", "page_url", "card_pos", "name",
                   "current_price_text")


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def batch_report(df: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's report rows under its batch id, replacing a replay's."""
    replace_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, "batch_id")


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, found = hadoop_path(spark, path)
    return bool(fs.exists(found) and fs.getFileStatus(found).isDirectory())


def file_stream(spark: SparkSession, tables_dir: str, name: str,
                batch_bytes: int | None = None) -> DataFrame:
    """Table ``name`` of ``tables_dir`` read as a stream, schema taken from the table.

    A table stored as a folder is streamed as such; a single-file table is
    streamed from its folder with a file-name filter, so files landing there
    later under the same name pattern are picked up too.  ``batch_bytes``
    bounds the files of one batch by their size; what a batch costs besides its
    rows is then paid once for many small files.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(tables_dir)


def start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, **trigger) -> StreamingQuery:
    """Start a stream that hands every batch to ``handle``.

    ``trigger`` is that of Spark's stream writer, for instance ``processingTime="1 minute"`` for a stream that keeps
    running until it is stopped.
    """
    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything the stream has now, batch by batch, then stop."""
    start(stream, handle, checkpoint, availableNow=True).awaitTermination()


def keep_crawling(spark: SparkSession, tables_dir: str, root: str, every: str = "1 minute") -> StreamingQuery:
    """Build snapshots from crawl triggers as they arrive, until the returned query is stopped.

    A trigger's pages must have landed before it; ``live.keep_serving`` waits for them.
    """
    # Every batch opens the pages anew and so sees those that landed since.
    return start(file_stream(spark, tables_dir, "crawl_triggers"), lambda df, i: crawl_batch(spark, df, shop_pages(spark, tables_dir), root, i),
                 f"{root}/checkpoint", processingTime=every)


def keep_publishing(spark: SparkSession, tables_dir: str, root: str, every: str = "1 minute") -> StreamingQuery:
    """Publish the snapshots that notices announce as they arrive, until the returned query is stopped."""
    return start(file_stream(spark, tables_dir, "snapshot_notices"), lambda df, i: publish_batch(spark, df, listing_cards(spark, tables_dir), root, i),
                 f"{root}/checkpoint", processingTime=every)


# ---------------------------------------------------------------- current listings


def merge_cards(spark: SparkSession, batch: DataFrame, target: str, batch_id: int) -> None:
    """Merge card rows into the current table at ``target``, keyed by snapshot_file.

    Per snapshot file the newest crawl (crawl_ts, then crawl_id) wins: a
    batch's rows of a newer crawl replace the file's rows, rows of the same
    crawl are added, rows of an older crawl are ignored.  Rows carry the id
    of the batch that added them, and a replayed batch first drops its own
    earlier rows, so replays do not double rows.  Only the files the batch
    touches are read and rewritten.
    """
    rows = batch.select(*CURRENT_COLUMNS).withColumn("_batch", F.lit(batch_id))
    incoming = rows.groupBy("snapshot_file").agg(F.max(F.struct("crawl_ts", "crawl_id")).alias("_in"))
    if path_exists(spark, target):
        current = spark.read.parquet(target).join(incoming.select("snapshot_file"), ["snapshot_file"], "left_semi")
        current = current.where(F.col("_batch") != batch_id).select(*CURRENT_COLUMNS, "_batch")
        known = current.groupBy("snapshot_file").agg(F.max(F.struct("crawl_ts", "crawl_id")).alias("_cur"))
        winners = incoming.join(known, "snapshot_file", "left").select(
            "snapshot_file", F.greatest(F.col("_in"), F.coalesce(F.col("_cur"), F.col("_in"))).alias("_w"))
        candidates = current.unionByName(rows)
    else:
        winners = incoming.select("snapshot_file", F.col("_in").alias("_w"))
        candidates = rows
    kept = candidates.join(winners, ["snapshot_file"], "inner").where(
        (F.col("crawl_ts") == F.col("_w.crawl_ts")) & (F.col("crawl_id") == F.col("_w.crawl_id")))
    merged = materialize(kept.select(*[c for c in CURRENT_COLUMNS if c != "snapshot_file"], "_batch",
                                     "snapshot_file"))
    replace_partitions(merged, target, "snapshot_file")


def read_current(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], CURRENT_TYPE)
    return spark.read.schema(CURRENT_TYPE).parquet(target).select(*CURRENT_COLUMNS)


def current_listing_upsert(spark: SparkSession, tables_dir: str, root: str | None = None,
                           batches: int = 1) -> DataFrame:
    """Merge the card rows that landed since the last run into the current table under ``root``, in ``batches`` slices of time.

    Slices are noted down before they are merged and again afterwards.  A run that was stopped leaves slices that the next
    one merges first, with the same bounds and number, so no row is merged twice or left out.
    """
    root = root or run_folder(spark, "current-listings")
    cards, landed = listing_cards(spark, tables_dir), F.unix_micros("landed_ts")
    planned, merged = ({r.batch_id: r for r in _slices(spark, f"{root}/{name}").collect()} for name in ("planned", "merged"))
    reached = max((s.upto for s in planned.values()), default=-1 << 62)
    low, high = cards.where(landed > reached).agg(F.min(landed), F.max(landed)).first()
    if low is not None:
        step = -(-(high - low + 1) // batches)
        new = [(after, min(after + step, high), len(planned) + i) for i, after in enumerate(range(low - 1, high, step))]
        rows = spark.createDataFrame(new, SLICE_TYPE)
        replace_partitions(rows, f"{root}/planned", "batch_id")
        planned |= {r.batch_id: r for r in rows.collect()}
    for i in sorted(planned.keys() - merged.keys()):
        merge_cards(spark, cards.where((landed > planned[i].after) & (landed <= planned[i].upto)), f"{root}/current", i)
        replace_partitions(spark.createDataFrame([tuple(planned[i])], SLICE_TYPE), f"{root}/merged", "batch_id")
    return read_current(spark, f"{root}/current")


def _slices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SLICE_TYPE).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SLICE_TYPE)


def stream_current_listings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the current table up to date from card rows read as a stream."""
    root = root or run_folder(spark, "current-listings-stream")
    target = f"{root}/current"
    stream = file_stream(spark, tables_dir, "listing_cards", batch_bytes=BATCH_BYTES)
    run_available(stream, lambda df, i: merge_cards(spark, df, target, i), f"{root}/checkpoint")
    return read_current(spark, target)


# ---------------------------------------------------------------- publishing


def publish_batch(spark: SparkSession, notices: DataFrame, cards: DataFrame, root: str,
                  batch_id: int) -> None:
    """Publish the snapshots a batch of notices announces; report skipped and malformed ones."""
    notices = materialize(notices)
    P.publish_snapshots(P.announced_snapshots(notices, cards), cards, root)
    batch_report(P.skipped_notices(notices, cards), f"{root}/skipped", batch_id)
    batch_report(notice_quarantine(notices), f"{root}/quarantine", batch_id)


def stream_publish_rankings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish rankings for snapshot notices read as a stream; returns the published table."""
    root = root or run_folder(spark, "publication-stream")
    cards = listing_cards(spark, tables_dir)
    stream = file_stream(spark, tables_dir, "snapshot_notices", batch_bytes=BATCH_BYTES)
    run_available(stream, lambda df, i: publish_batch(spark, df, cards, root, i), f"{root}/checkpoint")
    return P.read_published(spark, root).select(
        "snapshot_date", "category", "rank", "crawl_id", "page_url", "card_pos", "name", "score")


# ---------------------------------------------------------------- request answers


def answer_batch(spark: SparkSession, requests: DataFrame, root: str, batch_id: int, k: int = 10) -> None:
    """Answer a batch of requests from what is published under ``root`` so far."""
    requests = materialize(requests)
    batch_report(requests.where(~valid_category()).agg(F.count(F.lit(1)).alias("n_invalid")),
                  f"{root}/invalid", batch_id)
    top = P.read_published(spark, root).where(F.col("rank") <= k)
    dates = P.read_published_dates(spark, root)
    answers = P.answer_requests(requests, top, dates)
    batch_report(answers, f"{root}/answers", batch_id)


def stream_request_answers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish from the notice stream, then answer the request stream from the publication."""
    root = root or run_folder(spark, "request-answers")
    stream_publish_rankings(spark, tables_dir, root)
    requests = file_stream(spark, tables_dir, "category_requests", batch_bytes=BATCH_BYTES)
    run_available(requests, lambda df, i: answer_batch(spark, df, root, i), f"{root}/checkpoint-requests")
    if not path_exists(spark, f"{root}/answers"):
        return spark.createDataFrame([], ANSWER_TYPE)
    return spark.read.schema(ANSWER_TYPE).parquet(f"{root}/answers").select(
        "request_id", "category", "snapshot_date", "rank", "name", "score")


def invalid_request_count(spark: SparkSession, root: str) -> int:
    """Invalid requests the answer stream has skipped so far."""
    if not path_exists(spark, f"{root}/invalid"):
        return 0
    return int(spark.read.parquet(f"{root}/invalid").agg(F.sum("n_invalid")).first()[0] or 0)


# ---------------------------------------------------------------- crawl snapshots


def crawl_batch(spark: SparkSession, triggers: DataFrame, pages: DataFrame, root: str,
                batch_id: int) -> None:
    """Build the snapshots a batch of triggers asks for, replacing only older ones.

    A day's snapshot is rewritten whole, and only when the batch's latest
    successful crawl of that day is newer than the stored one; then a notice
    naming the file is stored for the batch.
    """
    triggers = materialize(triggers)
    # Times of crawls reach the scan, so a batch reads the pages of its own crawls and few others.
    first, last = C.triggered_crawls(triggers).agg(F.min("crawl_ts"), F.max("crawl_ts")).first()
    pages = pages.where(F.col("crawl_ts").between(F.lit(first), F.lit(last)))
    parsed = materialize(C.crawl_cards(triggers, pages))
    cards = C.snapshot_cards(parsed)
    chosen = cards.groupBy("snapshot_file").agg(F.max(F.struct("crawl_ts", "crawl_id")).alias("_c"))
    state = f"{root}/state"
    if path_exists(spark, state):
        # A batch that found nothing leaves a folder without files, which has no schema of its own.
        stored = spark.read.schema(STATE_TYPE).parquet(state).select("snapshot_file", F.struct("crawl_ts", "crawl_id").alias("_s"))
        chosen = chosen.join(stored, "snapshot_file", "left").where(
            F.col("_s").isNull() | (F.col("_c") >= F.col("_s"))).drop("_s")
    newer = materialize(chosen)
    rows = cards.join(newer, ["snapshot_file"], "inner").where(
        (F.col("crawl_ts") == F.col("_c.crawl_ts")) & (F.col("crawl_id") == F.col("_c.crawl_id")))
    out = rows.select(*[c for c in C.SNAPSHOT_CARD_COLUMNS if c != "snapshot_file"],
                      S.spec_map("spec_rows").alias("specs"), "snapshot_file")
    replace_partitions(out, f"{root}/snapshots", "snapshot_file")
    replace_partitions(newer.select(F.col("_c.crawl_ts").alias("crawl_ts"), F.col("_c.crawl_id").alias("crawl_id"),
                          "snapshot_file"), state, "snapshot_file")
    # Notices are stored only after the snapshot write above has committed.
    notices = newer.select("snapshot_file", F.to_json(F.struct(F.col("snapshot_file").alias("fileName")))
                           .alias("body"))
    batch_report(notices, f"{root}/notices", batch_id)
    batch_report(C.failed_crawls(triggers, pages, parsed), f"{root}/failed", batch_id)


def stream_crawl_snapshots(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build daily snapshots from crawl triggers read as a stream; returns the snapshot table."""
    root = root or run_folder(spark, "crawl-stream")
    pages = shop_pages(spark, tables_dir)
    stream = file_stream(spark, tables_dir, "crawl_triggers", batch_bytes=BATCH_BYTES)
    run_available(stream, lambda df, i: crawl_batch(spark, df, pages, root, i), f"{root}/checkpoint")
    if not path_exists(spark, f"{root}/snapshots"):
        return spark.createDataFrame([], SNAPSHOT_TYPE)
    return spark.read.schema(SNAPSHOT_TYPE).parquet(f"{root}/snapshots").select(*C.SNAPSHOT_CARD_COLUMNS, "specs")


_CURRENT_SELECT = "SELECT snapshot_file, crawl_id, crawl_ts, page_url, card_pos, name, current_price_text"

CURRENT_LISTING_UPSERT_SQL = f"{_CURRENT_SELECT} FROM ({SNAPSHOT_LISTINGS_SQL})"
STREAM_CURRENT_LISTINGS_SQL = CURRENT_LISTING_UPSERT_SQL
STREAM_PUBLISH_RANKINGS_SQL = ("SELECT snapshot_date, category, rank, crawl_id, page_url, card_pos, name, score "
                               f"FROM ({P.PUBLISH_RANKINGS_SQL})")
STREAM_REQUEST_ANSWERS_SQL = ("SELECT request_id, category, snapshot_date, rank, name, score "
                              f"FROM ({P.SERVE_CATEGORY_REQUESTS_SQL})")
