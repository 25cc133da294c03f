"""Whole-batch views of Arrow text columns as UTF-8 bytes, words, lines and rolling hashes.

Every function works on all rows of a batch at once with numpy, so no Python object is made per
word or character. Batches are cut into slices of bounded size first; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that close inputs share no bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def parities(row: np.ndarray, item: np.ndarray, rows: int, size: int) -> pa.Array:
    """For each row 64 * ``size`` bits, as a list of longs: whether an odd number of its items (hashes) fell on each of them.

    An item that only one of two rows has changes one bit, so rows differ in at least as many items as in bits.
    """
    bits = np.zeros(rows * size, np.uint64)
    np.bitwise_xor.at(bits, row * size + (item % np.uint64(size)).astype(np.int64), np.uint64(1) << (item >> np.uint64(58)))
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * size, bits.view(np.int64))


class Texts:
    """Rows of one slice: ``data`` holds their bytes end to end, row i spans starts[i]:ends[i]."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends = data, starts, ends
        self._sums: np.ndarray | None = None

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that holds each byte position."""
        return np.searchsorted(self.ends, positions, side="right")

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range begin:end; equal bytes give equal hashes anywhere."""
        powers, inverses = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_LETTERS[self.data] * powers[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[begin]) * inverses[begin])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each maximal run of marked bytes that stays in one row."""
        n = len(self.data)
        edge = np.zeros(n + 1, bool)
        edge[self.starts] = True
        edge[n] = True
        before = np.empty(n, bool)
        before[:1] = False
        before[1:] = inside[:-1]
        begin = np.flatnonzero(inside & (~before | edge[:n]))
        after = np.empty(n, bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        return begin, np.flatnonzero(inside & (~after | edge[1:])) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each word: a run of bytes other than space, tab and line ends."""
        return self.runs(~is_space(self.data))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each non-empty line."""
        return self.runs(self.data != 10)


def joined(strings: list[bytes]) -> Texts:
    """Byte strings as the rows of one slice."""
    ends = np.cumsum([len(x) for x in strings], dtype=np.int64)
    return Texts(np.frombuffer(b"".join(strings), np.uint8), ends - [len(x) for x in strings], ends)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES * 5 // 4)
        tables = []
        for factor in (_BASE, _INVERSE):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column into row ranges of about ``limit`` bytes; nulls count as empty texts."""
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    body = filled.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(filled):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(filled))
        base = offsets[first]
        yield first, last, Texts(data[base : offsets[last]], offsets[first:last] - base, offsets[first + 1 : last + 1] - base)
        first = last
