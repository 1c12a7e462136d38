"""Publishing each announced snapshot's rankings, and the readers built on them.

A snapshot-ready notice announces a snapshot file.  Publishing scores that
snapshot's rows for every usage profile, numbers them within (date,
category) and writes them to a Parquet table partitioned by ``snapshot_date``
and ``category``.  Publishing a date again replaces that date whole and in one
step: repeated notices and re-runs change nothing, other dates stay in place,
and readers never see a date half old and half new.  The table also keeps the
earliest notice of each date, which is when the date became visible to readers.

Readers (best picks, rank movement, category documents and views, category
scans and request answers) work either on the published table or, for the
registered queries, on the same rows computed from the source tables.  Only
the snapshots a reader needs are scored: the latest one for the best picks,
the top ten of each for rank movement.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsift import rules
from shopsift.functions import text as T
from shopsift.functions.timefmt import utc_date
from shopsift.operators import snapshots as SN
from shopsift.operators.ranking import listing_order, rank_all, top_k
from shopsift.plans.messages import (SNAPSHOT_NOTICE_DECODE_SQL, decode_notices, notice_quarantine,
                                     valid_category)
from shopsift.plans.rankings import RANK_ORDER_SQL, TIE_BREAK, rank_order, score_rows
from shopsift.plans.reference_sql import SCORES_CTE, on_snapshot
from shopsift.sources.tables import category_requests, listing_cards, snapshot_notices
from shopsift.sources.versions import Entry, current_dates, read_dates, replace_dates
from shopsift.sources.workspace import materialize, run_folder

CATEGORIES = tuple(p.category for p in rules.PROFILES)

PUBLISHED_COLUMNS = (
    "snapshot_date", "category", "rank", "crawl_id", "page_url", "card_pos", "name", "image",
    "current_price", "old_price", "brand", "cpu_model", "gpu_class", "ram_gb", "score",
)
PUBLISHED_TYPE = ("snapshot_date date, category string, rank int, crawl_id bigint, page_url string, card_pos int, name string, image string, "
                  "current_price int, old_price int, brand string, cpu_model string, gpu_class string, ram_gb int, score double")
DATES_TYPE = "snapshot_date date, snapshot_file string, first_notice_ts timestamp"
PARTITION_COLUMNS = ("snapshot_date", "category")

# Feature and spec columns a category document carries beyond the published ones.
DOCUMENT_EXTRA_COLUMNS = (
    "ram_text", "disk_text", "gpu_text", "screen_text", "item_condition", "disk_gb",
    "cpu_vendor", "cpu_tier", "screen_in", "cpu_gen", "cpu_suffix",
)

# Score of 0 means "no score" when shown for these categories.
ZERO_IS_ABSENT = ("normal", "office", "gaming")


# ---------------------------------------------------------------- which snapshots


def announced_snapshots(notices: DataFrame, cards: DataFrame) -> DataFrame:
    """Snapshots named by a valid notice and holding card rows, one row each.

    Columns snapshot_file, snapshot_date and first_notice_ts (earliest valid
    notice naming it).  One row per day, so the table stays small.
    """
    decoded = decode_notices(notices, cards).where(F.col("has_rows"))
    return decoded.groupBy("snapshot_file", "snapshot_date").agg(
        F.min("received_ts").alias("first_notice_ts"))


def skipped_notices(notices: DataFrame, cards: DataFrame) -> DataFrame:
    """Valid notices naming a snapshot without card rows; nothing is published for them."""
    decoded = decode_notices(notices, cards).where(~F.col("has_rows"))
    return decoded.select("message_id", "received_ts", "snapshot_file",
                          F.lit("snapshot has no card rows").alias("reason"))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The row of the largest snapshot_date (a one-row semi join, no sort)."""
    newest = snapshots.agg(F.max("snapshot_date").alias("snapshot_date"))
    return snapshots.join(newest, "snapshot_date", "left_semi")


# ---------------------------------------------------------------- ranked rows


def ranked_rows(cards: DataFrame, snapshots: DataFrame, k: int | None = None,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Published rows of the given snapshots: every row ranked, or the top ``k``.

    ``snapshots`` holds snapshot_file values (one row per day); card rows of other files are dropped before anything is
    scored.
    """
    chosen = cards.join(F.broadcast(snapshots.select("snapshot_file").distinct()), ["snapshot_file"], "left_semi")
    scored = SN.with_snapshot_date(score_rows(SN.snapshot_rows(chosen)))
    cols = [c for c in PUBLISHED_COLUMNS if c != "rank"] + ["page_no", *TIE_BREAK, *extra]
    scored = scored.select(*dict.fromkeys(cols))
    group = list(PARTITION_COLUMNS)
    if k is None:
        ranked = rank_all(scored, group, rank_order(), "rank", range_columns=len(listing_order()))
    else:
        ranked = top_k(scored, group, rank_order(), k)
    return ranked.select(*[F.col(c).cast("int") if c == "rank" else F.col(c)
                           for c in PUBLISHED_COLUMNS], *extra)


def publication_rows(notices: DataFrame, cards: DataFrame, k: int | None = None,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows publishing every announced snapshot would write (top ``k`` if given)."""
    return ranked_rows(cards, announced_snapshots(notices, cards), k, extra)


# ---------------------------------------------------------------- the published table


@dataclass(frozen=True)
class Publication:
    """Where a publication run wrote, and the notices it did not publish."""

    root: str
    skipped: DataFrame
    quarantined: DataFrame

    @property
    def rankings(self) -> str:
        return rankings_path(self.root)


def rankings_path(root: str) -> str:
    return f"{root.rstrip('/')}/rankings"


def _earliest_notice(old: Entry, new: Entry) -> Entry:
    return new | {"first_notice": min(old["first_notice"], new["first_notice"])}


def publish_snapshots(announced: DataFrame, cards: DataFrame, root: str) -> None:
    """Publish the snapshots of ``announced`` (one row per day) under ``root``, each date whole.

    A date keeps the earliest notice that it was ever published for.  Without snapshots nothing is written.
    """
    days = announced.select("snapshot_date", "snapshot_file", F.unix_micros("first_notice_ts").alias("first_notice")).collect()
    if days:
        files = announced.sparkSession.createDataFrame([(d.snapshot_file,) for d in days], "snapshot_file string")
        entries: dict[dt.date, Entry] = {d.snapshot_date: {"snapshot_file": d.snapshot_file, "first_notice": d.first_notice} for d in days}
        replace_dates(ranked_rows(cards, files), rankings_path(root), entries, ("category",), _earliest_notice)


def publish(notices: DataFrame, cards: DataFrame, root: str) -> Publication:
    """Publish every snapshot that ``notices`` announce under ``root``."""
    publish_snapshots(announced_snapshots(notices, cards), cards, root)
    return Publication(root, skipped_notices(notices, cards), notice_quarantine(notices))


def read_published(spark: SparkSession, root: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """The published rankings of all dates or of one; no rows where nothing was published."""
    return read_dates(spark, rankings_path(root), PUBLISHED_TYPE, None if snapshot_date is None else {snapshot_date})


def read_published_dates(spark: SparkSession, root: str) -> DataFrame:
    """Published dates: snapshot_date, snapshot_file, first_notice_ts."""
    days = [(d, e["snapshot_file"], e["first_notice"]) for d, e in current_dates(spark, rankings_path(root)).items()]
    rows = spark.createDataFrame(days, "snapshot_date date, snapshot_file string, first_notice long")
    return rows.select("snapshot_date", "snapshot_file", F.timestamp_micros("first_notice").alias("first_notice_ts"))


def publish_rankings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish every announced snapshot and return the published table.

    Without ``root`` the table goes to a new folder under the shared folder.
    Notices without rows are reported in ``root/skipped``, invalid ones in ``root/quarantine``.
    """
    root = root or run_folder(spark, "publication")
    done = publish(snapshot_notices(spark, tables_dir), listing_cards(spark, tables_dir), root)
    done.skipped.write.mode("overwrite").parquet(f"{root}/skipped")
    done.quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    return read_published(spark, root)


# ---------------------------------------------------------------- readers


def display_score(category: Column | str = "category", score: Column | str = "score") -> Column:
    """The score as shown: a 0 counts as absent (NULL) for normal, office and gaming."""
    cat = F.col(category) if isinstance(category, str) else category
    s = F.col(score) if isinstance(score, str) else score
    return F.when(cat.isin(*ZERO_IS_ABSENT) & (s == 0), F.lit(None).cast("double")).otherwise(s)


def best_picks(published: DataFrame, k: int = 10) -> DataFrame:
    """Ranks 1 to ``k`` of the latest published date per category, with display fields."""
    top = published.where(F.col("rank") <= k)
    latest = top.agg(F.max("snapshot_date").alias("snapshot_date"))
    top = top.join(latest, "snapshot_date", "left_semi")
    return top.select("snapshot_date", "category", "rank", "name", "image", "cpu_model",
                      "gpu_class", "ram_gb", T.price_text("current_price").alias("price_text"),
                      display_score().alias("display_score"))


def best_picks_latest(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best laptops per category of the latest announced snapshot.

    Only the latest snapshot is scored, and only its top ``k`` rows per
    category leave the map side.
    """
    notices, cards = snapshot_notices(spark, tables_dir), listing_cards(spark, tables_dir)
    latest = latest_snapshot(announced_snapshots(notices, cards))
    return best_picks(ranked_rows(cards, latest, k), k)


def distinct_title_picks(published: DataFrame, k: int = 10) -> DataFrame:
    """Per category the ``k`` best distinct titles of the published rows given.

    Each title keeps its best (smallest-rank) row, found by a map-side
    combined ``min`` per (category, title); titles are then numbered by that
    rank.
    """
    best = (published.where(F.col("name").isNotNull())
            .groupBy("snapshot_date", "category", "name")
            .agg(F.min(F.struct("rank", "current_price", "score")).alias("_b"))
            .select("snapshot_date", "category", "name", "_b.*"))
    top = top_k(best, ["snapshot_date", "category"], [F.col("rank").asc()], k, "title_rank")
    return top.select("snapshot_date", "category", F.col("title_rank").cast("int"), "name",
                      "rank", "current_price", "score")


def best_picks_distinct_titles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each category's ``k`` best distinct titles of the latest announced snapshot."""
    notices, cards = snapshot_notices(spark, tables_dir), listing_cards(spark, tables_dir)
    latest = latest_snapshot(announced_snapshots(notices, cards))
    return distinct_title_picks(ranked_rows(cards, latest), k)


def movement(top: DataFrame, dates: DataFrame) -> DataFrame:
    """Best rank of each title per (date, category) and its rank on the previous date.

    ``top`` holds published rows (already cut to the top ten); ``dates`` the
    published dates, one row per day, so the date chain is tiny.
    """
    best = (top.where(F.col("name").isNotNull())
            .groupBy("snapshot_date", "category", "name").agg(F.min("rank").alias("rank")))
    chain = dates.select("snapshot_date").distinct().select(
        "snapshot_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("prev_date"))
    cur = best.join(F.broadcast(chain), "snapshot_date")
    prev = best.select(F.col("snapshot_date").alias("prev_date"), "category", "name",
                       F.col("rank").alias("prev_rank"))
    both = cur.join(prev, ["prev_date", "category", "name"], "left")
    return both.select("snapshot_date", "category", "name", F.col("rank").cast("int"),
                       F.col("prev_rank").cast("int"),
                       (F.col("prev_rank") - F.col("rank")).cast("int").alias("change"))


def rank_movement(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How each title's best rank in every category's top ``k`` moved since the previous date."""
    notices, cards = snapshot_notices(spark, tables_dir), listing_cards(spark, tables_dir)
    announced = announced_snapshots(notices, cards)
    return movement(ranked_rows(cards, announced, k), announced)


def _doc_struct(category: str) -> Column:
    c = F.col
    members = [
        c("image").alias("image"), c("name").alias("name"),
        c("current_price").alias("currentPrice"), c("cpu_model").alias("CPU"),
        c("ram_text").alias("RAM"), c("disk_text").alias("Disk"), c("gpu_text").alias("Card"),
        c("screen_text").alias("Monitor"), c("item_condition").alias("itemType"),
        c("disk_gb").alias("diskCapacityGB"), c("ram_gb").alias("ramCapacityGB"),
        c("cpu_vendor").alias("chip"), c("cpu_tier").alias("chipNum"),
        c("gpu_class").alias("vipCard"), c("screen_in").alias("screenWidth"),
        c("brand").alias("LaptopType"), c("cpu_gen").alias("gen"), c("cpu_suffix").alias("chipLevel"),
    ]
    if category == "normal":
        members += [c("old_price").alias("oldPrice"), c("score").alias("score")]
    else:
        members += [c("score").alias(f"{category}_score")]
    return F.struct(*members)


def document(category: Column | str = "category") -> Column:
    """The JSON document a category stores for one row; NULL members are left out."""
    cat = F.col(category) if isinstance(category, str) else category
    expr = None
    for name in CATEGORIES:
        doc = F.to_json(_doc_struct(name), {"ignoreNullFields": "true"})
        expr = F.when(cat == name, doc) if expr is None else expr.when(cat == name, doc)
    return expr


def category_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published row as the JSON document its category stores."""
    rows = publication_rows(snapshot_notices(spark, tables_dir), listing_cards(spark, tables_dir),
                            extra=DOCUMENT_EXTRA_COLUMNS)
    return rows.select("snapshot_date", "category", "rank", document().alias("doc"))


def register_category_views(spark: SparkSession, published: DataFrame) -> list[str]:
    """One temporary view per category over the published rows; returns their names."""
    for name in CATEGORIES:
        published.where(F.col("category") == name).createOrReplaceTempView(name)
    return list(CATEGORIES)


def category_views(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish, expose each category as a view, and return every view's rows, tagged."""
    published = publish_rankings(spark, tables_dir, root)
    views = register_category_views(spark, published)
    parts = [spark.table(v).select(F.lit(v).alias("view"), "snapshot_date", "rank", "name", "score")
             for v in views]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_category(spark: SparkSession, root: str, category: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """All published rows of one category and date (default: the latest published date).

    Only that date's and category's folder is read.  A date that was not published gives no rows.
    """
    rules.profile(category)
    if snapshot_date is None:
        snapshot_date = max(current_dates(spark, rankings_path(root)), default=dt.date.min)
    rows = read_published(spark, root, snapshot_date).where(F.col("category") == F.lit(category))
    return rows.select("snapshot_date", "category", "rank", "crawl_id", "page_url", "card_pos",
                       "name", "current_price", "score")


def category_scan(spark: SparkSession, tables_dir: str, category: str = "normal",
                  snapshot_date: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Publish one date, the latest announced by default, under ``root`` (a new folder by default) and scan one category of it."""
    rules.profile(category)
    root = root or run_folder(spark, "publication")
    cards = listing_cards(spark, tables_dir)
    announced = announced_snapshots(snapshot_notices(spark, tables_dir), cards)
    wanted = latest_snapshot(announced) if snapshot_date is None else announced.where(F.col("snapshot_date") == F.lit(snapshot_date))
    publish_snapshots(wanted, cards, root)
    return scan_category(spark, root, category, snapshot_date)


def request_quarantine(requests: DataFrame) -> DataFrame:
    """Requests whose category is not a profile name, with the valid names in the reason."""
    reason = "category must be one of " + ", ".join(CATEGORIES)
    return (requests.where(~valid_category()).select(
        "request_id", "requested_ts", "category", F.lit(reason).alias("reason")))


def visible_snapshot(requests: DataFrame, dates: DataFrame) -> DataFrame:
    """Each request with the latest snapshot_date announced at or before it (as-of join).

    The published dates (one row per day) become a step function of time:
    from each first notice on, the visible date is the largest date announced
    so far.  Steps are spread over the UTC days they cover, so requests join
    them on their day (an equi join) and then
    pick the step containing their instant.  Requests before the first
    notice get no row.
    """
    visible = F.max("snapshot_date").over(
        Window.orderBy("first_notice_ts").rowsBetween(Window.unboundedPreceding, 0))
    firsts = dates.groupBy("first_notice_ts").agg(F.max("snapshot_date").alias("snapshot_date"))
    steps = firsts.select(
        F.col("first_notice_ts").alias("_start"),
        F.lead("first_notice_ts").over(Window.orderBy("first_notice_ts")).alias("_end"),
        visible.alias("snapshot_date"))
    last_day = requests.agg(F.max(utc_date("requested_ts"))).first()[0]
    if last_day is None:
        return requests.select("*", F.lit(None).cast("date").alias("snapshot_date")).where(F.lit(False))
    end_day = F.coalesce(utc_date(F.col("_end")),
                         F.greatest(utc_date(F.col("_start")), F.lit(last_day)))
    by_day = steps.select("*", F.explode(F.sequence(utc_date(F.col("_start")), end_day)).alias("_day"))
    keyed = requests.withColumn("_day", utc_date("requested_ts"))
    joined = keyed.join(by_day, ["_day"], "inner")
    inside = (F.col("requested_ts") >= F.col("_start")) & (
        F.col("_end").isNull() | (F.col("requested_ts") < F.col("_end")))
    return joined.where(inside).drop("_day", "_start", "_end")


def answer_requests(requests: DataFrame, top: DataFrame, dates: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid requests, with their columns ``extra``, joined with the top rows of their category and visible snapshot."""
    valid = requests.where(valid_category()).select("request_id", "requested_ts", "category", *extra)
    asof = visible_snapshot(valid, dates)
    picks = top.select("snapshot_date", "category", "rank", "name", "current_price", "score")
    answered = asof.join(picks, ["snapshot_date", "category"], "inner")
    return answered.select("request_id", "requested_ts", "category", "snapshot_date", "rank",
                           "name", "current_price", "score", *extra)


def title_exposure_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How many requests and sessions were shown each title, per UTC day and category.

    Counts the answers with ranks 1 to ``k`` that requests get; a request counts once for a title that takes several
    ranks.  ``share`` is that of the day's answered requests of the category.
    """
    cards = listing_cards(spark, tables_dir)
    announced = materialize(announced_snapshots(snapshot_notices(spark, tables_dir), cards))
    answers = answer_requests(category_requests(spark, tables_dir), ranked_rows(cards, announced, k), announced, ("session_id",))
    group = ["request_date", "category"]
    shown = answers.select(utc_date("requested_ts").alias("request_date"), "category", "name", "request_id", "session_id", "rank")
    answered = shown.groupBy(*group).agg(F.count_distinct("request_id").alias("n_answered"))
    titles = shown.where("name is not null").groupBy(*group, "name").agg(
        F.count_distinct("request_id").alias("n_requests"), F.count_distinct("session_id").alias("n_sessions"), F.min("rank").alias("best_rank"))
    return titles.join(answered, group).select(
        *group, "name", "n_requests", "n_sessions", "best_rank", (F.col("n_requests") / F.col("n_answered")).alias("share"))


def serve_category_requests(spark: SparkSession, tables_dir: str, k: int = 10, root: str | None = None) -> DataFrame:
    """Each valid category request with ranks 1 to ``k`` of the snapshot visible then.

    Requests for unknown categories are stored with the reason in ``root/quarantine``.
    """
    root = root or run_folder(spark, "request-answers")
    request_quarantine(category_requests(spark, tables_dir)).write.mode("overwrite").parquet(f"{root}/quarantine")
    notices, cards = snapshot_notices(spark, tables_dir), listing_cards(spark, tables_dir)
    announced = materialize(announced_snapshots(notices, cards))
    top = ranked_rows(cards, announced, k)
    return answer_requests(category_requests(spark, tables_dir), top, announced)


# ---------------------------------------------------------------- reference SQL


# Published rows of every announced snapshot that has card rows, as CTE ``pub``.
PUBLISHED_CTE = on_snapshot(SCORES_CTE) + f""",
_dec AS ({SNAPSHOT_NOTICE_DECODE_SQL}),
ann AS (SELECT snapshot_file, min(received_ts) AS first_ts FROM _dec WHERE has_rows GROUP BY 1),
pub AS (
  SELECT snapshot_date, category,
         CAST(row_number() OVER (PARTITION BY snapshot_file, category ORDER BY {RANK_ORDER_SQL}) AS INTEGER) AS rank,
         crawl_id, page_url, card_pos, name, image, current_price, old_price, brand, cpu_model,
         gpu_class, ram_gb, score
  FROM scored WHERE snapshot_file IN (SELECT snapshot_file FROM ann)
)"""

PUBLISH_RANKINGS_SQL = f"WITH {PUBLISHED_CTE}\nSELECT * FROM pub"

BEST_PICKS_LATEST_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT snapshot_date, category, rank, name, image, cpu_model, gpu_class, ram_gb,
       CASE WHEN current_price IS NOT NULL THEN format('{{:,}}', current_price) || 'đ' END AS price_text,
       CASE WHEN category IN ('normal', 'office', 'gaming') AND score = 0 THEN NULL ELSE score END
         AS display_score
FROM pub WHERE rank <= 10 AND snapshot_date = (SELECT max(snapshot_date) FROM pub)
"""

BEST_PICKS_DISTINCT_TITLES_SQL = f"""
WITH {PUBLISHED_CTE}, b AS (
  SELECT snapshot_date, category, name, rank, current_price, score FROM pub
  WHERE name IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM pub)
  QUALIFY row_number() OVER (PARTITION BY category, name ORDER BY rank) = 1
), t AS (
  SELECT snapshot_date, category,
         CAST(row_number() OVER (PARTITION BY category ORDER BY rank) AS INTEGER) AS title_rank,
         name, rank, current_price, score
  FROM b
)
SELECT * FROM t WHERE title_rank <= 10
"""

RANK_MOVEMENT_SQL = f"""
WITH {PUBLISHED_CTE}, t AS (
  SELECT snapshot_date, category, name, min(rank) AS rank FROM pub
  WHERE rank <= 10 AND name IS NOT NULL GROUP BY ALL
), d AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM pub)
)
SELECT t.snapshot_date, t.category, t.name, t.rank, p.rank AS prev_rank, p.rank - t.rank AS change
FROM t JOIN d ON t.snapshot_date = d.snapshot_date
LEFT JOIN t p ON p.snapshot_date = d.prev_date AND p.category = t.category AND p.name = t.name
"""

CATEGORY_VIEWS_SQL = f"WITH {PUBLISHED_CTE}\nSELECT category AS view, snapshot_date, rank, name, score FROM pub"

CATEGORY_SCAN_SQL = f"""
WITH {PUBLISHED_CTE}
SELECT snapshot_date, category, rank, crawl_id, page_url, card_pos, name, current_price, score
FROM pub WHERE category = 'normal' AND snapshot_date = (SELECT max(snapshot_date) FROM pub)
"""

SERVE_CATEGORY_REQUESTS_SQL = f"""
WITH {PUBLISHED_CTE}, dates AS (
  SELECT DISTINCT a.first_ts, p.snapshot_date FROM ann a
  JOIN (SELECT DISTINCT snapshot_date FROM pub) p
    ON p.snapshot_date = try_strptime(substr(a.snapshot_file, 1, 10), '%d-%m-%Y')::DATE
), r AS (
  SELECT q.request_id, q.requested_ts, q.category,
         (SELECT max(snapshot_date) FROM dates WHERE first_ts <= q.requested_ts) AS snapshot_date
  FROM category_requests q WHERE q.category IN ('normal', 'gaming', 'office', 'business')
)
SELECT r.request_id, r.requested_ts, r.category, r.snapshot_date, p.rank, p.name, p.current_price, p.score
FROM r JOIN pub p ON p.snapshot_date = r.snapshot_date AND p.category = r.category AND p.rank <= 10
"""
