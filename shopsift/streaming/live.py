"""The service running live: triggers, pages and requests keep arriving, and each request gets the best of the newest crawl.

One stream reads all three.  Triggers and requests wait in its state until event
time has passed them: a trigger until the pages of its crawl had their ten
minutes to land, a request until every crawl that was ready before it is known.
Event time is that of the input which lags most, so nothing is answered while
an earlier message may still be on its way.

What becomes due is handled batch by batch: first crawls are ranked and
published, then requests are answered.  A batch writes under its own number, so
one that is repeated after a stop replaces its rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopsift.functions import specs as S
from shopsift.functions.timefmt import snapshot_date
from shopsift.plans import crawls as C
from shopsift.plans.messages import checked_triggers, valid_category
from shopsift.plans.publishing import visible_snapshot
from shopsift.plans.service import publish_snapshots, ranked_cards
from shopsift.sources.tables import category_requests, crawl_triggers, shop_pages
from shopsift.sources.versions import current_dates, replace_dates
from shopsift.sources.workspace import materialize, path_exists, run_folder
from shopsift.streaming.jobs import batch_report, file_stream, run_available, start

#: How long after its start a crawl's pages may be fetched.
PAGE_TIME = 10 * 60 * 1_000_000
DAY = 24 * 3_600_000_000

#: ``ready`` is when a crawl is ready or a request was made, ``crawl`` the crawl's instant, both in microseconds.
EVENT_TYPE = "kind string, ready long, crawl long, id long, category string"
PICK_TYPE = "crawl_ts timestamp, ready_ts timestamp, category string, rank int, name string, image string, current_price int, score double"
ANSWER_TYPE = ("request_id bigint, requested_ts timestamp, category string, crawl_ts timestamp, rank int, name string, image string, "
               "current_price int, score double")
ANSWER_COLUMNS = [c.split()[0] for c in ANSWER_TYPE.split(", ")]


def _events(df: DataFrame, disorder: str, at: str, kind: F.Column, ready: F.Column, crawl: F.Column, id_: str, category: F.Column) -> DataFrame:
    columns = {"kind": kind, "ready": ready, "crawl": crawl, "id": F.col(id_), "category": category}
    df = df.withColumn("at", F.col(at)).withWatermark("at", disorder)
    return df.select("at", *[F.coalesce(c, F.lit("") if name in ("kind", "category") else F.lit(0).cast("long")).alias(name) for name, c in columns.items()])


def events(triggers: DataFrame, pages: DataFrame, requests: DataFrame, disorder: str) -> DataFrame:
    """The messages of three streams as one stream of :data:`EVENT_TYPE`; of the pages only those that came too late."""
    crawl, none = F.unix_micros("crawl_ts"), F.lit("")
    received = F.unix_micros("received_ts")
    asked = _events(checked_triggers(triggers), disorder, "received_ts", F.when(F.col("reason").isNull(), "crawl").otherwise("invalid trigger"),
                    F.greatest(crawl + PAGE_TIME, received), crawl, "message_id", none)
    late = _events(pages.select("page_id", "crawl_ts", "fetched_ts"), disorder, "fetched_ts", F.lit("late page"), F.unix_micros("at"), crawl, "page_id", none)
    wanted = _events(requests, disorder, "requested_ts", F.when(valid_category(), "request").otherwise("invalid request"),
                     F.unix_micros("requested_ts"), F.lit(0).cast("long"), "request_id", F.col("category"))
    return asked.union(late.where(F.col("ready") > F.col("crawl") + PAGE_TIME)).union(wanted)


def wait_until_due(_: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Hold crawls and requests back until event time has passed them; let everything else through."""
    waiting = json.loads(state.get[0]) if state.exists else []
    if not state.hasTimedOut:
        for frame in rows:
            waiting += frame[["kind", "ready", "crawl", "id", "category"]].values.tolist()
    now = state.getCurrentWatermarkMs()
    # Of a crawl and a request at the same instant, the crawl comes first.
    due = [w[1] // 1000 + (w[0] == "request") if w[0] in ("crawl", "request") else 0 for w in waiting]
    later = [w for w, d in zip(waiting, due, strict=True) if d > now]
    if later:
        state.update((json.dumps(later),))
        state.setTimeoutTimestamp(min(d for d in due if d > now))
    elif state.exists:
        state.remove()
    yield pd.DataFrame([w for w, d in zip(waiting, due, strict=True) if d <= now], columns=["kind", "ready", "crawl", "id", "category"])


def due_events(found: DataFrame) -> DataFrame:
    """The rows of ``found`` as they become due.

    Those of a day share their state, which holds only what still waits; handing a group over costs far more than a row does.
    """
    return found.withColumn("day", F.floor(F.col("ready") / DAY)).groupBy("kind", "day").applyInPandasWithState(
        wait_until_due, EVENT_TYPE, "waiting string", "append", GroupStateTimeout.EventTimeTimeout)


def crawl_cards(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Cards of ``crawls`` (crawl_ts) from the pages that were fetched in time."""
    first, last = crawls.agg(F.min("crawl_ts"), F.max("crawl_ts")).first()
    in_time = F.unix_micros("fetched_ts") <= F.unix_micros("crawl_ts") + PAGE_TIME
    return C.cards_of_crawls(crawls, pages.where(F.col("crawl_ts").between(F.lit(first), F.lit(last)) & in_time))


def best_picks(cards: DataFrame, crawls: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best cards of each crawl and category, as :data:`PICK_TYPE`; ``crawls`` (crawl_ts, ready_ts) says when each is ready."""
    return ranked_cards(cards, "crawl_ts", k).join(crawls, "crawl_ts").select(*[c.split()[0] for c in PICK_TYPE.split(", ")])


def answers(requests: DataFrame, picks: DataFrame) -> DataFrame:
    """Each request (request_id, requested_ts, category) with the picks of the latest crawl that was ready when it was made."""
    ready = picks.select(F.col("ready_ts").alias("first_notice_ts"), F.col("crawl_ts").alias("snapshot_date")).distinct()
    seen = visible_snapshot(requests, ready).withColumnRenamed("snapshot_date", "crawl_ts")
    return seen.join(picks.drop("ready_ts"), ["crawl_ts", "category"]).select(*ANSWER_COLUMNS)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    schema = f"{schema}, batch_id bigint"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def store_snapshots(cards: DataFrame, root: str) -> None:
    """Make the newest crawl of each day in ``cards`` the day's snapshot, unless a newer one is stored, and publish its rankings."""
    spark = cards.sparkSession
    stored = [(d, e["crawl"]) for d, e in current_dates(spark, f"{root}/rankings").items()]
    rows = C.snapshot_cards(cards).withColumn("snapshot_date", snapshot_date("snapshot_file"))
    rows = rows.join(spark.createDataFrame(stored, "snapshot_date date, stored long"), "snapshot_date", "left")
    newer = materialize(rows.where("stored is null or unix_micros(crawl_ts) > stored").drop("stored"))
    days = [r.snapshot_date for r in newer.select("snapshot_date").distinct().collect()]
    if days:
        snapshot = newer.select("snapshot_date", *C.SNAPSHOT_CARD_COLUMNS, S.spec_map("spec_rows").alias("specs"))
        replace_dates(snapshot, f"{root}/snapshots", {d: {} for d in days})
        publish_snapshots(newer.drop("snapshot_date"), f"{root}/rankings")


def serve_batch(spark: SparkSession, due: DataFrame, tables_dir: str, root: str, batch_id: int) -> None:
    """Rank and publish the crawls that became due, then answer the requests."""
    due = materialize(due)
    kinds = {r.kind for r in due.select("kind").distinct().collect()}
    if "crawl" in kinds:
        known = _read(spark, f"{root}/picks", PICK_TYPE).where(F.col("batch_id") != batch_id).select("crawl_ts").distinct()
        crawls = due.where("kind = 'crawl'").groupBy(F.timestamp_micros("crawl").alias("crawl_ts")).agg(F.timestamp_micros(F.min("ready")).alias("ready_ts"))
        crawls = materialize(crawls.join(known, "crawl_ts", "left_anti"))
        cards = materialize(crawl_cards(crawls.select("crawl_ts"), shop_pages(spark, tables_dir)))
        store_snapshots(cards, root)
        batch_report(best_picks(cards, crawls), f"{root}/picks", batch_id)
        batch_report(crawls.join(cards.select("crawl_ts").distinct(), "crawl_ts", "left_anti"), f"{root}/without_cards", batch_id)
    if "request" in kinds:
        requests = due.where("kind = 'request'").select(F.col("id").alias("request_id"), F.timestamp_micros("ready").alias("requested_ts"), "category")
        batch_report(answers(requests, _read(spark, f"{root}/picks", PICK_TYPE).drop("batch_id")), f"{root}/answers", batch_id)
    if kinds - {"crawl", "request"}:
        batch_report(due.where("kind not in ('crawl', 'request')").select("kind", "id", "category"), f"{root}/rejected", batch_id)


def _service(spark: SparkSession, tables_dir: str, disorder: str) -> DataFrame:
    return due_events(events(*(file_stream(spark, tables_dir, t) for t in ("crawl_triggers", "shop_pages", "category_requests")), disorder))


def keep_serving(spark: SparkSession, tables_dir: str, root: str, every: str = "1 minute", disorder: str = "1 minute") -> StreamingQuery:
    """Serve what arrives until the returned query is stopped; started again with the same ``root``, it goes on from there.

    ``root`` gets ``answers``, ``picks`` (each crawl's ten best), ``snapshots``, ``rankings``, ``without_cards`` (crawls)
    and ``rejected`` (invalid messages and late pages).  A message that lands more than ``disorder`` after later ones of
    its kind is left to :func:`answers_so_far`.
    """
    return start(_service(spark, tables_dir, disorder), lambda df, i: serve_batch(spark, df, tables_dir, root, i), f"{root}/checkpoint", processingTime=every)


def answers_so_far(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """All answers as if the inputs ended now: those given, and those to requests that still wait or landed too late for the stream."""
    given = materialize(_read(spark, f"{root}/answers", ANSWER_TYPE).select(*ANSWER_COLUMNS))
    picks = _read(spark, f"{root}/picks", PICK_TYPE).drop("batch_id")
    triggers = checked_triggers(crawl_triggers(spark, tables_dir)).where("reason is null").groupBy("crawl_ts").agg(F.min(F.unix_micros("received_ts")).alias("received"))
    ready = F.timestamp_micros(F.greatest(F.unix_micros("crawl_ts") + PAGE_TIME, F.col("received"))).alias("ready_ts")
    waiting = materialize(triggers.select("crawl_ts", ready).join(picks.select("crawl_ts").distinct(), "crawl_ts", "left_anti"))
    new = best_picks(crawl_cards(waiting.select("crawl_ts"), shop_pages(spark, tables_dir)), waiting)
    requests = category_requests(spark, tables_dir).where(valid_category()).select("request_id", "requested_ts", "category")
    open_ = requests.join(given.select("request_id").distinct(), "request_id", "left_anti")
    return given.union(answers(open_, materialize(picks.union(new))))


def live_service_answers(spark: SparkSession, tables_dir: str, root: str | None = None, disorder: str = "1 minute") -> DataFrame:
    """Run the live service over everything that has landed and return every request's answer."""
    root = root or run_folder(spark, "live-service")
    run_available(_service(spark, tables_dir, disorder), lambda df, i: serve_batch(spark, df, tables_dir, root, i), f"{root}/checkpoint")
    return answers_so_far(spark, tables_dir, root)
