"""A succinct index over a sequence of token ids: one bit-plane for each bit of an id.

The matrix stores the ids' highest bits in order, then sorts the ids stably by
that bit, stores the next bits, and so on.  Counts of set bits before every
512th position turn rank into one lookup and one short count, so single ids,
numbers of occurrences and places of occurrences come from the planes without
unpacking the sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512


@dataclass
class WaveletMatrix:
    """``planes`` hold the packed bits from the highest to the lowest; ``zeros`` the unset bits of each plane."""

    size: int
    planes: list[np.ndarray]
    zeros: list[int]

    def __post_init__(self):
        self.ranks = []
        for plane in self.planes:
            padded = np.zeros(-(-self.size // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
            padded[:len(plane)] = plane
            ones = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(1, dtype=np.int64)
            self.ranks.append(np.concatenate([[0], np.cumsum(ones)]))

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes, zeros = [], []
        for shift in range(width - 1, -1, -1):
            bits = (ids >> shift & 1).astype(bool)
            planes.append(np.packbits(bits, bitorder="little"))
            low = ids[~bits]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[bits]])
        return cls(int(len(ids)), planes, zeros)

    def _ones(self, level: int, i: int) -> int:
        """Set bits of a plane before position ``i``."""
        block, rest = divmod(i, BLOCK_BITS)
        at = block * BLOCK_BITS // 8
        count = int(self.ranks[level][block])
        count += int(np.bitwise_count(self.planes[level][at:at + rest // 8]).sum())
        return count + (int(self.planes[level][at + rest // 8]) & ((1 << rest % 8) - 1)).bit_count() if rest % 8 else count

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> i % 8 & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand after the last sort."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        a, b = 0, min(end, self.size)
        for level in range(len(self.planes)):
            before_a, before_b = self._ones(level, a), self._ones(level, b)
            if token >> len(self.planes) - 1 - level & 1:
                a, b = self.zeros[level] + before_a, self.zeros[level] + before_b
            else:
                a, b = a - before_a, b - before_b
        return a, b

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end``, by default in the whole sequence."""
        a, b = self._range(token, self.size if end is None else end)
        return b - a

    def find(self, token: int, k: int) -> int:
        """The position of occurrence ``k`` (from 0) of ``token``."""
        a, b = self._range(token, self.size)
        if not 0 <= k < b - a:
            raise IndexError(k)
        i = a + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> len(self.planes) - 1 - level & 1
            i = self._select(level, i - self.zeros[level] if one else i, bool(one))
        return i

    def _select(self, level: int, k: int, one: bool) -> int:
        """The position of set (or unset) bit ``k`` of a plane."""
        ranks = self.ranks[level]
        before = ranks if one else np.arange(len(ranks)) * BLOCK_BITS - ranks
        block = int(np.searchsorted(before, k, "right")) - 1
        at = block * BLOCK_BITS // 8
        bits = np.unpackbits(self.planes[level][at:at + BLOCK_BITS // 8], bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(bits == one)[k - int(before[block])])

    def ids(self) -> np.ndarray:
        """The whole sequence, undoing the sorts from the last plane to the first."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, (plane, zeros) in enumerate(zip(self.planes[::-1], self.zeros[::-1], strict=True)):
            bits = np.unpackbits(plane, count=self.size, bitorder="little").astype(bool)
            order = np.empty_like(out)
            order[~bits] = out[:zeros]
            order[bits] = out[zeros:] | out.dtype.type(1 << shift)
            out = order
        return out
