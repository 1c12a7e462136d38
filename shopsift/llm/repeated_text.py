"""Removal of long strings that a corpus already holds, found by prefix doubling.

A position's rank for a length stands for the string of that length that
starts there.  Ranks double: two ranks side by side make the rank of twice the
length.  Ranks are hashes, so a text's own ranks need no exchange; Spark sorts
(rank, position) pairs twice, at a short length and at the full one, and
positions whose short rank is unique drop out in between.

Neighbouring positions mostly repeat together.  Those whose full string has
the same smallest short rank at the same place form a run, and equal strings
always have it at the same distance.  So a run is sorted as one pair, and single
positions only where runs agree in part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.llm.bytetext import byte_codes, mix, ragged, text_bytes, text_slices
from shopsift.llm.tables import corpus_table

LAST_ID = (1 << 63) - 1
SLICE = 1 << 18
#: Runs of one rank that are compared in one place; larger groups are split by the positions' full ranks.
GROUP = 4096

RUN_TYPE = "rank long, whole long, doc long, twin long, start int, size int, settled boolean"
REQUEST_TYPE = "rank long, parts int, doc long, twin long, start int, size int, repeated boolean"
PLACE_TYPE = "rank long, part int, doc long, twin long, start int, steps binary, ranks binary"
SPAN_TYPE = "doc long, twin long, start int, size int"
RESULT_TYPE = "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes from each position, doubling from single bytes; the last step may overlap."""
    rank, reach = byte_codes(False)[data], 1
    while reach < length:
        step = min(reach, length - reach)
        if len(rank) <= step:
            return np.zeros(0, np.uint64)
        rank = rank[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * reach) + (rank[step:] ^ (rank[step:] >> np.uint64(29)))
        reach += step
    return mix(rank)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position, again by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def runs(data: np.ndarray, offsets: np.ndarray, length: int, short: int) -> tuple[np.ndarray, ...]:
    """The runs of all texts: smallest short rank, rank of the whole run, text, first position in it, and number of positions."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    grams = ranks(data, short)
    low = smallest(grams, length - short + 1)
    full = ranks(data, length)
    inside = np.ones(len(full), bool)
    # Strings that cross into the next text are none.
    last = np.minimum(offsets[1:-1], len(full))
    first = np.clip(offsets[1:-1] - length + 1, 0, last)
    inside[ragged(first, last - first)] = False
    opens = np.ones(len(full), bool)
    # A run also ends where its smallest short rank, in its first place, is left behind; so no string repeats within a run.
    opens[1:] = (low[1:] != low[:-1]) | (grams[:len(full) - 1] == low[:-1]) | (inside[1:] != inside[:-1])
    opens[offsets[:-1][offsets[:-1] < len(full)]] = True
    starts = np.flatnonzero(opens)
    sizes = np.diff(np.append(starts, len(full)))
    starts, sizes = starts[inside[starts]], sizes[inside[starts]]
    whole = mix(full[starts] * np.uint64(3) + full[starts + sizes - 1] + sizes.astype(np.uint64))
    text = np.searchsorted(offsets, starts, "right") - 1
    return low[starts], whole, text, starts - offsets[text], sizes


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False) for c in batch.columns]


def _batch(names: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[x.split()[0] for x in names.split(", ")])


def _first_of(*keys: np.ndarray) -> np.ndarray:
    """Marks rows, which are sorted, that differ from the row before in any key."""
    out = np.zeros(len(keys[0]), bool)
    out[:1] = True
    for k in keys:
        out[1:] |= k[1:] != k[:-1]
    return out


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of sorted ``batches``, cut only where one of the first ``keys`` columns changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        cut = int(np.flatnonzero(_first_of(*columns))[-1])
        new = held and any(held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in range(keys))
        if cut or new:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def repeated_spans(texts: DataFrame, length: int, short: int) -> DataFrame:
    """Runs of positions in ``texts`` (doc, twin, text) whose ``length`` bytes also start earlier: doc, twin, start, size."""
    # A run has fewer positions than a string has bytes.
    step_type = np.min_scalar_type(length)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            found = []
            for i, j in text_slices(offsets, SLICE):
                rank, whole, text, start, size = runs(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], length, short)
                found.append((rank, whole, text + i, start, size))
            if not found:
                continue
            rank, whole, text, start, size = (np.concatenate(x) for x in zip(*found, strict=True))
            doc, twin = (batch.column(k).to_numpy(zero_copy_only=False)[text] for k in (0, 1))
            # Of equal runs in this batch only the first needs comparing with other batches.
            order = np.lexsort((start, twin, doc, whole))
            again = np.zeros(len(order), bool)
            again[order] = ~_first_of(whole[order])
            rank = np.where(again, mix(doc.astype(np.uint64)), rank)
            yield _batch(RUN_TYPE, rank.view(np.int64), whole.view(np.int64), doc, twin, start.astype(np.int32), size.astype(np.int32), again)

    def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, 1):
            rank, whole, doc, twin, start, size, settled = (c.to_numpy() for c in table.columns)
            again = settled.copy()
            left = np.flatnonzero(~settled)
            again[left] = ~_first_of(rank[left], whole[left])
            first = np.flatnonzero(~again)
            group = np.cumsum(_first_of(rank[first])) - 1
            members = np.bincount(group)[group] if len(first) else group
            ask = first[members > 1]
            parts = np.zeros(len(rank), np.int32)
            parts[first] = -(-members // GROUP)
            keep = np.sort(np.concatenate([np.flatnonzero(again), ask]))
            yield _batch(REQUEST_TYPE, rank[keep], parts[keep], doc[keep], twin[keep], start[keep], size[keep], again[keep])

    def rank_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            rows = []
            for i, (doc, twin, asked) in enumerate(zip(*(batch.column(k).to_pylist() for k in (0, 1, 3)), strict=True)):
                full = ranks(data[offsets[i]:offsets[i + 1]], length)
                for ask in asked:
                    start, size, parts = ask["start"], ask["size"], ask["parts"]
                    own = full[start:start + size]
                    part = (own >> np.uint64(20)) % np.uint64(parts) if parts > 1 else np.zeros(size, np.uint64)
                    for p in np.unique(part):
                        at = np.flatnonzero(part == p)
                        rows.append((ask["rank"], int(p), doc, twin, start, at.astype(step_type).tobytes(), own[at].tobytes()))
                if len(rows) > 20_000:
                    yield places(rows)
                    rows = []
            if rows:
                yield places(rows)

    def places(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        return _batch(PLACE_TYPE, *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)))

    def compare_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, 2):
            full = np.frombuffer(b"".join(table["ranks"].to_pylist()), np.uint64)
            steps = table["steps"].to_pylist()
            row = np.repeat(np.arange(len(steps)), [len(s) // step_type.itemsize for s in steps])
            step = np.frombuffer(b"".join(steps), step_type).astype(np.int64)
            order = np.argsort(full, kind="stable")
            again = np.zeros(len(full), bool)
            again[order] = ~_first_of(full[order])
            row, step = row[again], step[again]
            opens = np.flatnonzero(_first_of(row, step - np.arange(len(step))))
            sizes = np.diff(np.append(opens, len(row)))
            doc, twin, start = (table[c].to_numpy()[row[opens]] for c in ("doc", "twin", "start"))
            yield _batch(SPAN_TYPE, doc, twin, (start + step[opens]).astype(np.int32), sizes.astype(np.int32))

    compared = (texts.mapInArrow(find_runs, RUN_TYPE).repartition("rank").sortWithinPartitions("rank", "whole", "doc", "twin", "start")
                .mapInArrow(compare_runs, REQUEST_TYPE))
    asked = (compared.where("not repeated").groupBy("doc", "twin")
             .agg(F.collect_list(F.struct("rank", "parts", "start", "size")).alias("asked")))
    partial = (texts.join(asked, ["doc", "twin"]).select("doc", "twin", "text", "asked").mapInArrow(rank_places, PLACE_TYPE)
               .repartition("rank", "part").sortWithinPartitions("rank", "part", "doc", "twin", "start")
               .mapInArrow(compare_places, SPAN_TYPE))
    return compared.where("repeated").select("doc", "twin", "start", "size").unionByName(partial)


def remove_repeats(docs: DataFrame, length: int = 100, short: int = 40) -> DataFrame:
    """What stays of each text of ``docs`` (doc_id, text) once repeated strings are gone.

    A byte goes when a string of ``length`` bytes that covers it also starts earlier, in a text with a smaller doc_id
    or before it in the same text.  Overlaps count, and strings are judged on the input.  A null text is empty and a
    null doc_id comes last.  Rows that share a doc_id are ordered by a hash of their texts; equal rows get equal results.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (longest removed runs) and ``kept_sha256``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), F.coalesce(F.xxhash64(text) % 32768, F.lit(0)).alias("twin"), text.alias("text"))
    spans = (repeated_spans(texts, length, short).groupBy("doc", "twin")
             .agg(F.collect_list(F.struct("start", "size")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            n = np.diff(offsets)
            removed, parts, digests = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64), []
            spans = batch.column(2)
            bounds = spans.offsets.to_numpy()
            starts, sizes = (spans.values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            missing = spans.is_null().to_numpy(zero_copy_only=False)
            for i in range(len(n)):
                body = data[offsets[i]:offsets[i + 1]]
                if not missing[i]:
                    own = slice(bounds[i], bounds[i + 1])
                    change = np.zeros(len(body) + 1, np.int64)
                    np.add.at(change, starts[own], 1)
                    np.add.at(change, starts[own] + sizes[own] + length - 1, -1)
                    gone = np.cumsum(change)[:-1] > 0
                    removed[i] = gone.sum()
                    parts[i] = gone[0] + (gone[1:] & ~gone[:-1]).sum()
                    body = body[~gone]
                digests.append(hashlib.sha256(body).hexdigest())
            yield _batch(RESULT_TYPE, batch.column(0), n, removed, parts, digests)

    result = texts.join(spans, ["doc", "twin"], "left").select("doc", "text", "spans").mapInArrow(cut, RESULT_TYPE)
    return result.select(F.when(F.col("doc") != LAST_ID, F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes every string of 100 bytes that an earlier place of the corpus holds."""
    return remove_repeats(corpus_table(spark, tables_dir, "documents"))
