"""Which card rows form each dated snapshot, and their spec columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsift import rules
from shopsift.functions import specs as S
from shopsift.functions.timefmt import snapshot_date
from shopsift.functions.urls import page_number

SNAPSHOT_COLUMNS = (
    "snapshot_file", "crawl_id", "crawl_ts", "page_url", "page_no", "card_pos", "image",
    "name", "old_price_text", "current_price_text", "spec_rows",
)


def latest_crawls(cards: DataFrame) -> DataFrame:
    """Per snapshot_file its latest crawl: largest crawl_ts, then largest crawl_id.

    One row per snapshot file, so the result is bounded by the number of days.
    """
    latest = F.max(F.struct("crawl_ts", "crawl_id")).alias("_latest")
    return (cards.groupBy("snapshot_file").agg(latest)
            .select("snapshot_file", F.col("_latest.crawl_ts").alias("crawl_ts"),
                    F.col("_latest.crawl_id").alias("crawl_id")))


def snapshot_rows(cards: DataFrame) -> DataFrame:
    """Card rows of each snapshot's latest crawl, repeats kept, plus ``page_no``.

    Rows of earlier crawls of the same snapshot file are left out; late rows
    count like any other.
    """
    # One row per day goes to the card rows, which stay where they are.
    kept = cards.join(F.broadcast(latest_crawls(cards)), ["snapshot_file", "crawl_ts", "crawl_id"], "left_semi")
    return kept.withColumn("page_no", page_number("page_url"))


def with_snapshot_date(df: DataFrame, file_col: str = "snapshot_file") -> DataFrame:
    return df.withColumn("snapshot_date", snapshot_date(file_col))


def distinct_names(names: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """``names`` with numbers added where a name is taken already; case makes no difference, as in Spark's column names."""
    used, out = {t.lower() for t in taken}, []
    for name in names:
        n, own = 1, name
        while own.lower() in used:
            n += 1
            own = f"{name}_{n}"
        used.add(own.lower())
        out.append(own)
    return out


def spec_columns(keys: Sequence[str], taken: Sequence[str] = ()) -> dict[str, str]:
    """A column name of its own for each spec key: the set name of a common key, else the key in lower case with ``_`` for the rest."""
    common = dict(rules.DEFAULT_SPEC_COLUMNS)
    others = sorted(k for k in set(keys) if k not in common)
    names = [re.sub(r"\W+", "_", k.strip().lower()).strip("_") or "spec" for k in others]
    found = common | dict(zip(others, distinct_names(names, [*common.values(), *taken]), strict=True))
    return {k: found[k] for k in keys}


def spec_keys(rows: DataFrame, rows_col: str = "spec_rows") -> list[str]:
    """Every spec key of ``rows``, in code-point order.  They become columns, so their number is that of a table's columns."""
    keys = rows.select(F.explode(F.map_keys(S.spec_map(rows_col))).alias("key")).distinct()
    return sorted(r.key for r in keys.collect())


def widen_specs(rows: DataFrame, keys: Sequence[str] | None = None,
                rows_col: str = "spec_rows") -> DataFrame:
    """One string column per spec key, aligned by key, NULL where a row lacks it.

    Without ``keys`` these are the common ones; :func:`spec_keys` finds all.  Keys that differ in case or spaces alone
    keep columns of their own.
    """
    keys = [k for k, _ in rules.DEFAULT_SPEC_COLUMNS] if keys is None else list(keys)
    specs = S.spec_map(rows_col)
    with_map = rows.withColumn("_specs", specs)
    return with_map.withColumns(
        {name: S.spec_value("_specs", k) for k, name in spec_columns(keys, rows.columns).items()}).drop("_specs")
