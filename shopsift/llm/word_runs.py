"""Periodic runs of words: stretches in which the same words come round again and again.

A run whose words repeat at least four times holds each of them at least four
times, so words that are rarer in a stretch of text end every run there.  A
text is split at such words, and its parts again, until no part has any.  Few
texts leave a part of useful length, and only these are compared with
themselves at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsift.llm.bytetext import BASE, mix, ragged, span_hashes, text_bytes, text_slices, word_bounds

#: How often a run holds its period at least, and its least number of words.
REPEATS = 4
WORDS = 6

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS_SCHEMA = "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string"


def frequent_parts(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches of ``words`` that can hold runs; ``first`` holds the n + 1 offsets of the texts' words."""
    place, part = np.arange(len(words)), np.repeat(np.arange(len(first) - 1), np.diff(first))
    found: list[tuple[int, int]] = []
    while len(place):
        codes, _ = pd.factorize(mix(part.astype(np.uint64) * BASE) + words[place])
        often = np.bincount(codes)[codes] >= REPEATS
        sizes = np.bincount(part)
        place, part = place[often], part[often]
        starts = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(part) != 0))) if len(place) else np.zeros(0, np.int64)
        lengths = np.diff(np.append(starts, len(place)))
        long = lengths >= WORDS
        whole = lengths == sizes[part[starts]]
        found += [(place[s], place[s] + n) for s, n in zip(starts[long & whole], lengths[long & whole], strict=True)]
        again = long & ~whole
        kept = ragged(starts[again], lengths[again])
        place, part = place[kept], np.repeat(np.arange(again.sum()), lengths[again])
    return sorted(found)


def runs_in(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in ``words``, by start and period.

    Lags are scanned by doubling ranges.  A run with a period from ``size`` to ``2 * size - 1`` holds one of the windows
    that start at multiples of ``size`` and are ``2 * size`` long, and holds it again one period later.  The first lag at
    which such a window comes back is the run's period, so each range takes one comparison a word.
    """
    n, size = len(words), 1
    window = words[:-1] * BASE + mix(words[1:])
    best: dict[tuple[int, int], int] = {}
    while REPEATS * size <= n:
        anchors = np.arange(0, len(window) - size, size)
        later = np.zeros(len(anchors) * size, np.uint64)
        rest = window[size:size + len(later)]
        later[:len(rest)] = rest
        same = later.reshape(-1, size) == window[anchors, None]
        at = np.flatnonzero(same.any(1))
        lags = size + same[at].argmax(1)
        for lag in np.unique(lags).tolist():
            breaks = np.concatenate([[-1], np.flatnonzero(words[lag:] != words[:-lag]), [n - lag]])
            after = np.unique(np.searchsorted(breaks, anchors[at[lags == lag]]))
            for start, end in zip((breaks[after - 1] + 1).tolist(), (breaks[after] + lag).tolist(), strict=True):
                if end - start >= max(WORDS, REPEATS * lag):
                    best[start, end] = min(lag, best.get((start, end), lag))
        window = window[:-2 * size] * BASE + mix(window[2 * size:])
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in best.items())


def collapsed_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and the text without the repeats, its words joined by single spaces."""
    starts, ends, first = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    runs: list[list[dict[str, int]]] = [[] for _ in offsets[1:]]
    change = np.zeros(len(words) + 1, np.int64)
    for low, high in frequent_parts(words, first):
        text = int(np.searchsorted(first, low, "right")) - 1
        for start, length, period in runs_in(words[low:high]):
            runs[text].append({"start": int(low - first[text]) + start, "length": length, "period": period})
            change[low + start + period] += 1
            change[low + start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    upto = np.concatenate([[0], np.cumsum(kept)])[first]
    starts, sizes = starts[kept], (ends - starts)[kept] + 1
    body = np.append(data, np.uint8(0x20))[ragged(starts, sizes)]
    behind = np.concatenate([[0], np.cumsum(sizes)])
    body[behind[1:] - 1] = 0x20
    # The last word of a text has no space behind it.
    filled = upto[1:] > upto[:-1]
    inside = np.ones(len(body), bool)
    inside[behind[upto[1:][filled]] - 1] = False
    bounds = behind[upto] - np.concatenate([[0], np.cumsum(filled)])
    return pa.array(runs, pa.list_(RUN_TYPE)), pa.StringArray.from_buffers(len(runs), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(body[inside]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text in ``docs`` (doc_id, text), and the text with each run cut to its first period.

    Words are stretches without spaces, tabs and line breaks, numbered from 0, and equal only when all bytes are.  A run
    is a longest stretch of at least six words that has ``period`` as its smallest period and holds it four times or
    more; runs may overlap.  ``collapsed`` joins what is left with single spaces.  A null, empty or blank text has no
    runs and collapses to an empty one.  Repeated rows stay, and other columns are not read.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in text_slices(offsets):
                runs, texts = collapsed_texts(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), runs, texts], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(collapse, RUNS_SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and checksums of each text of ``docs``; of equally long runs the first, then the one with the smallest period."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).select("doc_id", "runs", "collapsed", longest.alias("longest"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
