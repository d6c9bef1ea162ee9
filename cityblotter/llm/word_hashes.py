"""Hashes of words and of word windows, computed for many texts at once in numpy.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return in the UTF-8 form of a text.  All functions work
on flat arrays over a batch of texts, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are processed in slices of about this many bytes, which bounds the
# memory of a task whatever the size of an Arrow batch.
SLICE_BYTES = 1 << 21

_MASK = (1 << 64) - 1
_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xC2B2AE3D27D4EB4F | 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            self.tables = tuple(self._table(b, size) for b in self.bases)
        return self.tables[0][:n], self.tables[1][:n]

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)


_BYTE_POWERS = _Powers(_BYTE_BASE)
_WORD_POWERS = _Powers(_WORD_BASE)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLAIN = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_FOLDED = _PLAIN.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _PLAIN[ord("a") : ord("z") + 1]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, bytes, offsets)`` for consecutive slices of a text column.

    A NULL text is an empty one.  A slice holds at least one text and otherwise
    stays under ``limit`` bytes.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every text (one more entry than texts)."""
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=solid[1:-1])
    starts = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    touching = cuts[solid[cuts] & solid[cuts + 1]]  # a word ends and the next text's word begins
    starts[touching] = True
    ends[touching] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``fold_case`` lower-cases A-Z first."""
    powers, inverses = _BYTE_POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _PLAIN)[data] * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def window_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every window of ``size`` consecutive words of one text.

    Returns the hashes and the index of each window's first word.
    """
    powers, inverses = _WORD_POWERS.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:-1], out=sums[1:])
    room = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(words))
    at = np.flatnonzero(room >= size)
    return mix((sums[at + size] - sums[at]) * inverses[at]), at


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row's index and its sorted distinct shingle hashes.

    Words are compared with A-Z lower-cased.  A text with fewer than ``size``
    words has its whole word sequence as its only shingle; one without words has
    none.
    """
    for first_row, data, offsets in text_slices(column):
        starts, ends, firsts = word_spans(data, offsets)
        words = word_hashes(data, starts, ends, fold_case=True)
        hashes, at = window_hashes(words, firsts, size)
        bounds = np.searchsorted(at, firsts)
        for i in range(len(firsts) - 1):
            own = hashes[bounds[i] : bounds[i + 1]]
            if not len(own) and firsts[i + 1] > firsts[i]:
                own, _ = window_hashes(words[firsts[i] : firsts[i + 1]], np.array([0, firsts[i + 1] - firsts[i]]), int(firsts[i + 1] - firsts[i]))
            yield first_row + i, np.unique(own)
