"""Token ids of a corpus in compressed shards that can be searched without unpacking.

Each shard is one Parquet file with one row: the documents' ids and token
counts, and the bit-planes of a wavelet matrix over all their token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsift.llm.bytetext import text_bytes, text_slices
from shopsift.llm.encoding import shared_encoder, tokenizer_json
from shopsift.llm.tables import corpus_table
from shopsift.llm.wavelet import WaveletMatrix
from shopsift.sources.workspace import run_folder

SHARD = pa.schema([("range", pa.int32()), ("part", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("doc_tokens", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])
SHARD_TYPE = ("range int, part int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
              "zeros array<long>, planes array<binary>")
SPAN_TYPE = "range int, part int, place long, doc_id long, before long, n_tokens long, ids_crc32 long"


def write_token_shards(docs: DataFrame, folder: str, definition: str, end_id: int = 0, shard_tokens: int = 1 << 22) -> None:
    """Encodes ``docs`` (doc_id, text) and writes shards to the new folder ``folder``.

    Documents go in ascending doc_id order (null first, ties by text), each
    followed by ``end_id``; a null text counts as empty.  ``definition`` is a
    tokenizer's JSON.  A shard closes with the document that takes it past
    ``shard_tokens`` ids.  Other columns of ``docs`` are not read.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition = shared_encoder(definition), TaskContext.get().partitionId()
        part, held, ids, counts = 0, 0, [], []
        names: list[int | None] = []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids))
            row = {"range": partition, "part": part, "n_tokens": matrix.size, "doc_ids": names, "doc_tokens": np.concatenate(counts),
                   "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes]}
            return pa.RecordBatch.from_pylist([row], schema=SHARD)

        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in text_slices(offsets):
                found, bounds = encoder.encode(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], end_id)
                ids.append(found)
                counts.append(np.diff(bounds))
                names += batch.column(0)[i:j].to_pylist()
                held += len(found)
                if held >= shard_tokens:
                    yield shard()
                    part, held, ids, counts, names = part + 1, 0, [], [], []
        if names:
            yield shard()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARD_TYPE)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(folder))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of :func:`write_token_shards`, one row each."""
    return spark.read.schema(SHARD_TYPE).parquet(folder)


def shard_matrix(row) -> WaveletMatrix:
    """The wavelet matrix of one row of :func:`read_shards`."""
    return WaveletMatrix(row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]], list(row["zeros"]))


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand, read back from the shards.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` with the end id, and ``ids_crc32``, the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {k: v[0] for k, v in batch.slice(row, 1).to_pydict().items()}
                ids = shard_matrix(one).ids().astype("<u4")
                n = np.asarray(one["doc_tokens"], np.int64)
                ends = np.cumsum(n)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - n, ends, strict=True)]
                same = len(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(same, one["range"], np.int32)), pa.array(np.full(same, one["part"], np.int32)), pa.array(np.arange(same)),
                     pa.array(one["doc_ids"], pa.int64()), pa.array(ends - n), pa.array(n), pa.array(sums, pa.int64())],
                    names=["range", "part", "place", "doc_id", "before", "n_tokens", "ids_crc32"])

    shards = read_shards(spark, folder)
    # One row for each shard: the running total needs no more than their sizes.
    order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("range", "part", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("shard_start"))
    return (shards.mapInArrow(spans, SPAN_TYPE).join(starts, ["range", "part"])
            .select("doc_id", (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def token_output(spark: SparkSession, docs: DataFrame, folder: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Writes ``docs`` as token shards and returns the spans read back from them.

    ``folder`` defaults to a new one in the shared folder, ``tokenizer`` to the byte-level BPE file in ``TOKENIZER_DIR``.
    """
    folder = folder or run_folder(spark, "token_shards")
    write_token_shards(docs, folder, tokenizer_json(tokenizer))
    return document_spans(spark, folder)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of every document and returns each document's place, size and checksum."""
    return token_output(spark, corpus_table(spark, tables_dir, "documents"))
