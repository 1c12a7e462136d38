"""Decoding the service's JSON messages: crawl triggers and snapshot notices.

A message is valid only when its body is a complete JSON object whose named
field holds a string of the exact expected form.  Every other message goes to
a quarantine with its id, body and the reason, so nothing is dropped silently.
Re-deliveries stay separate rows and are flagged: a message repeats an
earlier one when an earlier-received message (received_ts, then message_id)
decodes to the same value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsift import rules
from shopsift.functions.timefmt import SNAPSHOT_NAME_PATTERN, snapshot_date, snapshot_file, utc_date
from shopsift.sources.tables import category_requests, crawl_triggers, listing_cards, snapshot_notices

# An ISO-8601 instant with a zone: date, 'T', time, optional fraction, Z or offset.
ISO_INSTANT_PATTERN = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                       r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z")
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _field(body: Column, name: str) -> tuple[Column, Column, Column]:
    """(body is a JSON object, it has key ``name``, the key's value as text).

    The JSON functions stop reading after the first value.  As the only element of an array, a body with more after its
    object is no JSON.
    """
    keys = F.json_object_keys(body)
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    whole = alone & body.rlike(r"\}\s*\z")
    return keys.isNotNull() & whole, F.array_contains(keys, F.lit(name)), F.get_json_object(body, f"$.{name}")


def _reason(is_object: Column, has_key: Column, value_ok: Column, key: str) -> Column:
    return (F.when(~F.coalesce(is_object, F.lit(False)), F.lit("not a complete JSON object"))
            .when(~F.coalesce(has_key, F.lit(False)), F.lit(f"no field named {key}"))
            .when(~F.coalesce(value_ok, F.lit(False)), F.lit(f"field {key} is not a valid value")))


def _with_redelivery(df: DataFrame, value: str) -> DataFrame:
    """Adds is_redelivery: whether an earlier message of ``df`` names the same ``value``.

    The first message of each value is found by aggregation, so a value that most messages name is never sorted in one
    place.  Of rows that repeat a first message, one counts as first.
    """
    message = F.struct("received_ts", "message_id")
    first = df.groupBy(value).agg(F.min(message).alias("_first"))
    copies = Window.partitionBy(value, "received_ts", "message_id").orderBy("message_id")
    later = ~message.eqNullSafe(F.col("_first")) | (F.row_number().over(copies) > 1)
    return df.join(first, value).withColumn("is_redelivery", later).drop("_first")


def _decoded_notices(notices: DataFrame) -> DataFrame:
    body = F.col("body")
    is_object, has_key, value = _field(body, "fileName")
    date = snapshot_date(value)
    return notices.select(
        "message_id", "received_ts", "body", value.alias("snapshot_file"),
        date.alias("snapshot_date"),
        _reason(is_object, has_key, value.rlike(SNAPSHOT_NAME_PATTERN) & date.isNotNull(),
                "fileName").alias("reason"))


def decode_notices(notices: DataFrame, cards: DataFrame) -> DataFrame:
    """Valid notices with the file and date they announce, has_rows and is_redelivery.

    Whether a file has rows is read from the distinct snapshot files of the
    card rows, one row per day.
    """
    valid = _decoded_notices(notices).where(F.col("reason").isNull())
    files = cards.select("snapshot_file").distinct().withColumn("has_rows", F.lit(True))
    flagged = _with_redelivery(valid, "snapshot_file").join(files, "snapshot_file", "left")
    return flagged.select(
        "message_id", "received_ts", "snapshot_file", "snapshot_date",
        F.coalesce("has_rows", F.lit(False)).alias("has_rows"), "is_redelivery")


def notice_quarantine(notices: DataFrame) -> DataFrame:
    """Invalid notices: message_id, body and why it was rejected."""
    return (_decoded_notices(notices).where(F.col("reason").isNotNull())
            .select("message_id", "body", "reason"))


def snapshot_notice_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid snapshot-ready notices: file, date, whether it has card rows, re-delivery."""
    return decode_notices(snapshot_notices(spark, tables_dir), listing_cards(spark, tables_dir))


def snapshot_notice_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot-ready notices that were rejected, with the reason."""
    return notice_quarantine(snapshot_notices(spark, tables_dir))


def _decoded_triggers(triggers: DataFrame) -> DataFrame:
    is_object, has_key, value = _field(F.col("body"), "date")
    ts = F.when(value.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(value, F.lit(ISO_INSTANT_FORMAT)))
    return triggers.select(
        "message_id", "received_ts", "body", ts.alias("crawl_ts"),
        _reason(is_object, has_key, ts.isNotNull(), "date").alias("reason"))


def checked_triggers(triggers: DataFrame) -> DataFrame:
    """All triggers, also those of a stream, with the crawl instant they ask for or the reason why they are invalid."""
    return _decoded_triggers(triggers).select("message_id", "received_ts", "body", "crawl_ts", "reason")


def decode_triggers(triggers: DataFrame) -> DataFrame:
    """Valid crawl triggers with the crawl instant they ask for and is_redelivery."""
    valid = _decoded_triggers(triggers).where(F.col("reason").isNull())
    return _with_redelivery(valid, "crawl_ts").select("message_id", "received_ts", "crawl_ts", "is_redelivery")


def trigger_quarantine(triggers: DataFrame) -> DataFrame:
    """Invalid crawl triggers: message_id, body and why it was rejected."""
    return (_decoded_triggers(triggers).where(F.col("reason").isNotNull())
            .select("message_id", "body", "reason"))


def crawl_trigger_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid crawl-trigger messages and the UTC crawl instant each asks for."""
    return decode_triggers(crawl_triggers(spark, tables_dir))


def crawl_trigger_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl-trigger messages that were rejected, with the reason."""
    return trigger_quarantine(crawl_triggers(spark, tables_dir))


def crawl_trigger_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many crawl-trigger messages were valid and how many were quarantined."""
    decoded = _decoded_triggers(crawl_triggers(spark, tables_dir))
    return decoded.agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
                       F.count("reason").alias("n_invalid"))


def snapshot_name(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Snapshot file each valid trigger's crawl belongs to, by its date in ``zone``."""
    valid = decode_triggers(crawl_triggers(spark, tables_dir))
    return valid.select("message_id", "crawl_ts", snapshot_file("crawl_ts", zone).alias("snapshot_file"))


def notice_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot file: card rows, valid notices naming it, first notice and status.

    Both sides are aggregated to one row per file before the full outer join,
    so the join is between two tables with one row per day.
    """
    rows = (listing_cards(spark, tables_dir).groupBy("snapshot_file")
            .agg(F.count(F.lit(1)).alias("_rows")))
    notes = (_decoded_notices(snapshot_notices(spark, tables_dir)).where(F.col("reason").isNull())
             .groupBy("snapshot_file")
             .agg(F.count(F.lit(1)).alias("_notices"), F.min("received_ts").alias("first_notice_ts")))
    both = rows.join(notes, "snapshot_file", "full_outer")
    n_rows = F.coalesce("_rows", F.lit(0)).cast("bigint")
    n_notices = F.coalesce("_notices", F.lit(0)).cast("bigint")
    status = (F.when((n_rows > 0) & (n_notices > 0), F.lit("announced"))
              .when(n_rows > 0, F.lit("unannounced")).otherwise(F.lit("orphan")))
    return both.select("snapshot_file", n_rows.alias("n_rows"), n_notices.alias("n_notices"),
                       "first_notice_ts", status.alias("status"))


def valid_category(category: Column | str = "category") -> Column:
    """True when the text is exactly one of the profile names, false otherwise (NULL too)."""
    c = F.col(category) if isinstance(category, str) else category
    return F.coalesce(c.isin(*[p.category for p in rules.PROFILES]), F.lit(False))


def category_request_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct sessions per UTC day and category text, with validity."""
    reqs = category_requests(spark, tables_dir).select(
        utc_date("requested_ts").alias("request_date"), "category", "session_id")
    counts = reqs.groupBy("request_date", "category").agg(
        F.count(F.lit(1)).alias("n_requests"), F.countDistinct("session_id").alias("n_sessions"))
    return counts.select("request_date", "category", valid_category().alias("valid"),
                         "n_requests", "n_sessions")


_NOTICE_VALID = """
  json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.fileName') = 'VARCHAR'
  AND regexp_full_match(body ->> '$.fileName', '[0-9]{2}-[0-9]{2}-[0-9]{4}\\.csv')
  AND try_strptime(substr(body ->> '$.fileName', 1, 10), '%d-%m-%Y') IS NOT NULL"""

SNAPSHOT_NOTICE_DECODE_SQL = f"""
WITH v AS (
  SELECT message_id, received_ts, body ->> '$.fileName' AS snapshot_file FROM snapshot_notices
  WHERE {_NOTICE_VALID}
)
SELECT message_id, received_ts, snapshot_file,
       strptime(substr(snapshot_file, 1, 10), '%d-%m-%Y')::DATE AS snapshot_date,
       snapshot_file IN (SELECT snapshot_file FROM listing_cards) AS has_rows,
       row_number() OVER (PARTITION BY snapshot_file ORDER BY received_ts, message_id) > 1 AS is_redelivery
FROM v
"""

_TRIGGER_VALUE = "(body ->> '$.date')"
_TRIGGER_TS = f"""try_strptime(regexp_replace({_TRIGGER_VALUE}, 'Z$', '+00:00'),
    ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z'])"""

CRAWL_TRIGGER_DECODE_SQL = f"""
WITH v AS (
  SELECT message_id, received_ts, body, {_TRIGGER_TS} AS crawl_ts FROM crawl_triggers
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.date') = 'VARCHAR'
    AND regexp_full_match({_TRIGGER_VALUE},
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
)
SELECT message_id, received_ts, crawl_ts,
       row_number() OVER (PARTITION BY crawl_ts ORDER BY received_ts, message_id) > 1 AS is_redelivery
FROM v WHERE crawl_ts IS NOT NULL
  AND try_strptime(substr((body ->> '$.date'), 1, 10), '%Y-%m-%d') IS NOT NULL
"""

SNAPSHOT_NAME_SQL = f"""
WITH d AS ({CRAWL_TRIGGER_DECODE_SQL})
SELECT message_id, crawl_ts, strftime(crawl_ts AT TIME ZONE 'UTC', '%d-%m-%Y') || '.csv' AS snapshot_file
FROM d
"""

NOTICE_COVERAGE_SQL = f"""
WITH v AS ({SNAPSHOT_NOTICE_DECODE_SQL}),
r AS (SELECT snapshot_file, count(*) AS n FROM listing_cards GROUP BY snapshot_file),
n AS (SELECT snapshot_file, count(*) AS n, min(received_ts) AS first_ts FROM v GROUP BY snapshot_file)
SELECT coalesce(r.snapshot_file, n.snapshot_file) AS snapshot_file,
       coalesce(r.n, 0) AS n_rows, coalesce(n.n, 0) AS n_notices, n.first_ts AS first_notice_ts,
       CASE WHEN r.n IS NOT NULL AND n.n IS NOT NULL THEN 'announced'
            WHEN r.n IS NOT NULL THEN 'unannounced' ELSE 'orphan' END AS status
FROM r FULL OUTER JOIN n ON r.snapshot_file = n.snapshot_file
"""

CATEGORY_REQUEST_STATS_SQL = """
SELECT CAST(requested_ts AT TIME ZONE 'UTC' AS DATE) AS request_date, category,
       coalesce(category IN ('normal', 'gaming', 'office', 'business'), false) AS valid,
       count(*) AS n_requests, count(DISTINCT session_id) AS n_sessions
FROM category_requests GROUP BY 1, 2
"""
