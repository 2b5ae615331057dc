"""Vectorised words and word windows over Arrow string columns.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Words are cut and hashed over the UTF-8 buffer of many rows at once, so the
cost is a few array passes per byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes that one vectorised step works on; a longer single text is a step of its own.
SLICE_BYTES = 2 << 20

_rng = np.random.Generator(np.random.PCG64(20240607))
_SEEDS = _rng.integers(1, 2**62, size=2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WINDOW_BASES = _rng.integers(1, 2**61, size=2, dtype=np.uint64) * np.uint64(8) + np.uint64(3)
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit value.
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class TextSlice:
    """Consecutive rows of a string column and the words in them."""

    first_row: int
    data: np.ndarray        # UTF-8 bytes of the rows
    offsets: np.ndarray     # first byte of each row in data, and the end
    starts: np.ndarray      # first byte of each word
    ends: np.ndarray        # byte after each word
    row_words: np.ndarray   # index of each row's first word, and the number of words

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.row_words)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_rows), self.counts())

    def hashes(self, variant: int = 0, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``fold_case`` treats A-Z as a-z.

        Each step takes in the next eight bytes of every word that still has some."""
        data = np.concatenate([self.data, np.zeros(8, np.uint8)])
        if fold_case:
            data += ((data >= 65) & (data <= 90)).view(np.uint8) << 5
        eights = np.ndarray((len(data) - 7,), "<u8", data.data, strides=(1,))
        at, left = self.starts, self.ends - self.starts
        hashes = mix(left.astype(np.uint64) + _SEEDS[variant])
        hashes = mix(hashes ^ (eights[at] & _MASKS[np.minimum(left, 8)]))
        rest = np.flatnonzero(left > 8)
        at, left = at[rest] + 8, left[rest] - 8
        while len(rest):
            hashes[rest] = mix(hashes[rest] * _SEEDS[variant] ^ (eights[at] & _MASKS[np.minimum(left, 8)]))
            more = left > 8
            rest, at, left = rest[more], at[more] + 8, left[more] - 8
        return hashes

    def window_starts(self, k: int) -> np.ndarray:
        """Indexes of the words that begin a window of ``k`` words of one row."""
        inside = np.arange(len(self.starts)) + k <= np.repeat(self.row_words[1:], self.counts())
        return np.flatnonzero(inside)


def window_hashes(words: np.ndarray, k: int, variant: int = 0) -> np.ndarray:
    """Hash of each run of ``k`` consecutive word hashes, at the index of its first word.

    Built by doubling: a window of 2m words is a window of m words and the next one."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done = np.zeros(n, np.uint64), 0
    block, size, base = words, 1, _WINDOW_BASES[variant]
    power, shift = base, np.uint64(1)     # base ** size, base ** done
    with np.errstate(over="ignore"):
        while True:
            if k & size:
                total += block[done:done + n] * shift
                shift = shift * power
                done += size
            if done == k:
                return mix(total)
            block = block[:-size] + block[size:] * power
            power = power * power
            size *= 2


def text_slices(column: pa.Array) -> Iterator[TextSlice]:
    """The rows of a string column in slices of bounded bytes; a null row has no words."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(column))
        yield _cut(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def _cut(first_row: int, data: np.ndarray, offsets: np.ndarray) -> TextSlice:
    solid = (data != 32) & ((data < 9) | (data > 13))
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]   # a row's text never runs on into the next row
    begins[edges] |= solid[edges]
    stops[edges - 1] |= solid[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return TextSlice(first_row, data, offsets, starts, ends, np.searchsorted(starts, offsets))
