"""Token counts of documents in flat binary token files that have no index.

A token file is nothing but ids, and an end id closes each document.  Tasks
read blocks at any offset, find the end ids in each with one vectorised
search, and a running total over the blocks of a file joins the documents that
blocks cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsift.llm.tables import stored

MOST_TASKS = 20_000


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark lists it, such as ``file:/data/x`` or ``s3a://bucket/x``, and the path in it."""
    scheme, _, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        path = f"s3:{rest}"
    return (fs.LocalFileSystem(), "/" + rest.lstrip("/")) if scheme == "file" else fs.FileSystem.from_uri(path)


def document_token_counts(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 4, block_ids: int = 1 << 21) -> DataFrame:
    """One row for each document in the files of ``folder``: path, ``document`` (from 0), ``start``, ``n_tokens``, ``closed``.

    Ids are little-endian and unsigned, ``id_bytes`` long.  ``start`` is the place of the document's first id in its
    file, and ``n_tokens`` leaves the end id out, so two end ids in a row hold an empty document between them.  Ids after
    the last end id are a document that is not ``closed``.  An empty file has no documents; bytes at the end of a file
    that are too few for an id are not read.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / id_bytes).alias("ids")).where("ids > 0")
    blocks = files.select("path", "ids", F.explode(F.sequence(F.lit(0), F.floor((F.col("ids") - 1) / block_ids))).alias("block"))
    tasks = max(1, min(MOST_TASKS, blocks.count()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, ids, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = file_system(path)
                with store.open_input_file(name) as f:
                    f.seek(block * block_ids * id_bytes)
                    found = np.frombuffer(f.read(min(block_ids, ids - block * block_ids) * id_bytes), f"<u{id_bytes}")
                ends = np.flatnonzero(found == end_id) + block * block_ids
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([ids]), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                                                 names=["path", "ids", "block", "ends"])

    searched = stored(blocks.repartition(tasks, "path", "block").mapInArrow(search, "path string, ids long, block long, ends array<long>"), "document_ends")
    # Only three numbers of each block take part in the running total.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    carried = (searched.select("path", "block", F.size("ends").alias("closed"), last.alias("last"))
               .select("path", "block", F.coalesce(F.sum("closed").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("open")))
    final = F.col("block") == F.floor((F.col("ids") - 1) / block_ids)
    rest = F.coalesce(last, F.col("open")) + 1 < F.col("ids")
    ends = F.when(final & rest, F.concat("ends", F.array("ids"))).otherwise(F.col("ends"))
    cut = searched.join(carried, ["path", "block"]).select("path", "ids", "before", "open", ends.alias("ends"))
    each = cut.select("path", "ids", "before", F.posexplode(F.arrays_zip(F.concat(F.array("open"), "ends").alias("previous"), F.col("ends").alias("end"))).alias("k", "d"))
    return each.where("d.end is not null").select(
        "path", (F.col("before") + F.col("k")).alias("document"), (F.col("d.previous") + 1).alias("start"),
        (F.col("d.end") - F.col("d.previous") - 1).alias("n_tokens"), (F.col("d.end") < F.col("ids")).alias("closed"))
