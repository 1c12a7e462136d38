"""Vectorised work on the UTF-8 bytes of many texts at once.

Arrow hands a batch of texts over as one byte buffer with offsets.  The
functions here find words and hash them with numpy over that buffer, so no
Python object is made for a word or a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Bytes of letters and digits, and of every character beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

PIECE = 1 << 17
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
STEP = np.uint64(0xD6E8FEB86659FD93)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of ``column`` as one uint8 array, and the n + 1 offsets of the texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, data = column.buffers()
    if not len(column) or places is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def byte_codes(fold_case: bool) -> np.ndarray:
    """A 64-bit value for each byte; with ``fold_case``, A-Z share those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def base_powers(inverse: bool = False) -> np.ndarray:
    return powers(BASE_INVERSE if inverse else BASE, PIECE)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it (n + 1 values).

    A word is a longest run of bytes that are marked in ``inside``, by default those not in :data:`SPACES`; it never crosses texts.
    """
    inside = ~SPACES[data] if inside is None else inside
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    opens[first] = inside[first]
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words_inside(data: np.ndarray) -> np.ndarray:
    """Marks bytes of letters and digits.  Typographic quotes, dashes and other general punctuation count as gaps."""
    inside = LETTER[data]
    for lead, size in ((0xC2, 2), (0xE2, 3)):
        at = np.flatnonzero(data == lead)
        for k in range(size):
            inside[np.minimum(at + k, len(data) - 1)] = False
    return inside


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes.  Spans are in order and do not overlap.

    A polynomial over the whole piece gives every span's hash as a difference
    of two prefix sums; pieces keep the work inside the processor's cache.
    """
    codes, up, down = byte_codes(fold_case), base_powers(), base_powers(True)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + PIECE, "right")))
        size = int(ends[j - 1] - base)
        scale = up[:size] if size <= PIECE else powers(BASE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base:base + size]] * scale, out=sums[1:])
        at = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[at]) * down[np.minimum(at, PIECE - 1)]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * STEP)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, and the n + 1 offsets of the texts' runs.

    ``first`` holds the number of words before each text.  A text of fewer
    words gives its whole word sequence as one run; one without words gives none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    out = np.zeros(bounds[-1], np.uint64)
    scales = powers(STEP, size)
    n = len(words) - size + 1
    if n > 0:
        sums = words[:n] * scales[0]
        for k in range(1, size):
            sums += words[k:k + n] * scales[k]
        long = counts >= size
        out[ragged(bounds[:-1][long], runs[long])] = sums[ragged(first[:-1][long], runs[long])] + np.uint64(size * int(BASE) % (1 << 64))
    short = np.flatnonzero((counts > 0) & (counts < size))
    for k in range(size - 1):
        own = short[counts[short] > k]
        out[bounds[own]] += words[first[own] + k] * scales[k]
    out[bounds[short]] += counts[short].astype(np.uint64) * BASE
    return mix(out), bounds


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length`` of every span, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def text_slices(offsets: np.ndarray, most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold up to ``most`` bytes together, or one longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, min(j, n)
        i = j
