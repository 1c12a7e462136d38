"""Tables by date whose dates are replaced whole: readers see a date's old rows or its new ones, never some of both.

A write puts the rows of its dates into a new folder.  Then one small pointer
file, which names the folder of every date, takes the place of the one before.
Readers open the pointer first, so what they see changes in that single step,
and a write that fails halfway changes nothing.  Folders that no pointer names
any more stay, since readers may still hold them open.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.sources.workspace import hadoop_path

#: What a pointer holds for one date: its folder and what else the writer notes down.
Entry = dict[str, object]


def _pointers(spark: SparkSession, root: str) -> list[str]:
    fs, folder = hadoop_path(spark, f"{root}/pointers")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if n.endswith(".json"))


def current_dates(spark: SparkSession, root: str) -> dict[dt.date, Entry]:
    """The dates that the table at ``root`` holds now, with their entries; none before the first write."""
    names = _pointers(spark, root)
    if not names:
        return {}
    fs, path = hadoop_path(spark, f"{root}/pointers/{names[-1]}")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return {dt.date.fromisoformat(d): entry for d, entry in json.loads(text).items()}


def replace_dates(rows: DataFrame, root: str, entries: Mapping[dt.date, Entry], partition_by: tuple[str, ...] = (),
                  merge: Callable[[Entry, Entry], Entry] = lambda old, new: new) -> None:
    """Store ``rows`` as the whole content of the dates in ``entries``; their column ``snapshot_date`` holds only these.

    ``merge`` makes a date's entry from the one before and the new one.  Writers may run at the same time: the one that
    comes second starts from the first one's pointer.
    """
    spark, version = rows.sparkSession, uuid.uuid4().hex
    rows.write.partitionBy("snapshot_date", *partition_by).parquet(f"{root}/data/version={version}")
    while True:
        names, dates = _pointers(spark, root), current_dates(spark, root)
        for date, entry in entries.items():
            dates[date] = merge(dates.get(date, entry), entry) | {"version": version}
        body = json.dumps({d.isoformat(): e for d, e in sorted(dates.items())})
        fs, draft = hadoop_path(spark, f"{root}/pointers/_{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(body, "utf-8"))
        out.close()
        number = int(names[-1].removesuffix(".json")) + 1 if names else 1
        _, target = hadoop_path(spark, f"{root}/pointers/{number:012d}.json")
        if not fs.exists(target) and fs.rename(draft, target):
            return
        fs.delete(draft, False)


def read_dates(spark: SparkSession, root: str, schema: str, dates: set[dt.date] | None = None) -> DataFrame:
    """The rows of all dates, or of those in ``dates``, as they are now.

    ``schema`` names the columns, ``snapshot_date`` and other partition columns too.  Dates without rows give none.
    """
    stored = {d: e["version"] for d, e in current_dates(spark, root).items() if dates is None or d in dates}
    fs, _ = hadoop_path(spark, root)
    paths = [f"{root}/data/version={version}/snapshot_date={date}" for date, version in sorted(stored.items())]
    paths = [p for p in paths if fs.exists(hadoop_path(spark, p)[1])]
    empty = spark.createDataFrame([], schema)
    if not paths:
        return empty
    return spark.read.schema(f"{schema}, version string").option("basePath", f"{root}/data").parquet(*paths).select(*[F.col(c) for c in empty.columns])
