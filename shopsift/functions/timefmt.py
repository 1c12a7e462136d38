"""Instant, date and snapshot-name expressions that ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

SNAPSHOT_NAME_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\.csv\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant's UTC wall-clock time as a timestamp without time zone."""
    d = utc_date(ts)
    rem = F.unix_micros(_col(ts)) - F.unix_date(d).cast("long") * MICROS_PER_DAY
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.floor(rem / MICROS_PER_HOUR).cast("int"),
        F.floor((rem % MICROS_PER_HOUR) / 60_000_000).cast("int"),
        ((rem % 60_000_000) / F.lit(1_000_000)).cast("decimal(8,6)"))


def local_date(ts: Column | str, zone: str = "UTC") -> Column:
    """Calendar date of an instant in the IANA ``zone``, whatever the session zone."""
    if zone == "UTC":
        return utc_date(ts)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts)))


def snapshot_file_of_date(d: Column | str) -> Column:
    """``dd-MM-yyyy.csv`` name of a date."""
    return F.concat(F.date_format(_col(d), "dd-MM-yyyy"), F.lit(".csv"))


def snapshot_file(ts: Column | str, zone: str = "UTC") -> Column:
    """Name of the snapshot file an instant belongs to, by its date in ``zone``."""
    return snapshot_file_of_date(local_date(ts, zone))


def snapshot_date(name: Column | str) -> Column:
    """Date a ``DD-MM-YYYY.csv`` name stands for; NULL if malformed or impossible."""
    n = _col(name)
    return F.when(n.rlike(SNAPSHOT_NAME_PATTERN),
                  F.try_to_date(F.substring(n, 1, 10), "dd-MM-yyyy"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1_000_000)
