"""Words and their hashes, computed with NumPy over the buffers of an Arrow text column.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts are handled a few megabytes at a
time, so memory does not depend on the size of an Arrow batch.

Hashes are polynomials modulo 2**64 followed by a bit mixer. They are the same
wherever a word or a run of words stands, in any task.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MARK = np.isin(np.arange(256), list(b".,;:!?"))
_PLAIN = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64.

    A Python worker keeps one table for all its tasks, outside the functions
    that each task receives anew.
    """
    kept = sys.modules.setdefault("shelfwise_worker_state", types.ModuleType("shelfwise_worker_state"))
    known = getattr(kept, "powers", None)
    if known is None or len(known[0]) < n:
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        known = kept.powers = both[0], both[1]
    return known[0][:n], known[1][:n]


def byte_values(buffer: np.ndarray) -> np.ndarray:
    """A well-mixed value for each byte, to be hashed in runs."""
    return _BYTE[buffer]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, equal for equal runs."""
    power, inverse = _powers(max(1 << 16, 1 << int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class Words:
    """The words of some consecutive texts.

    ``starts`` and ``ends`` are byte offsets into ``buffer``; the words of text
    ``i`` are ``first[i]`` to ``first[i + 1]``. ``lower`` reads A-Z as a-z.
    ``split_marks`` also begins a word at a mark such as a comma after an ASCII
    letter or digit, and lower-cases texts that are all ASCII: far fewer
    distinct words, for callers to whom neither makes a difference.
    """

    def __init__(self, buffer: np.ndarray, offsets: np.ndarray, lower: bool = False, split_marks: bool = False):
        if split_marks:
            high = np.r_[0, np.cumsum(buffer > 127)]
            plain = np.repeat(high[offsets[1:]] == high[offsets[:-1]], np.diff(offsets))
            buffer = np.where(plain, _LOWER[buffer], buffer)
        self.buffer = buffer
        self.offsets = offsets
        inside = ~_SPACE[buffer]
        breaks = offsets[(offsets > 0) & (offsets < len(buffer))]
        before = np.zeros(len(buffer), bool)
        before[1:] = inside[:-1]
        before[breaks] = False
        after = np.zeros(len(buffer), bool)
        after[:-1] = inside[1:]
        after[breaks - 1] = False
        if split_marks and len(buffer):
            cuts = np.flatnonzero(_MARK[buffer[1:]] & _PLAIN[buffer[:-1]]) + 1
            before[cuts] = False
            after[cuts - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self._read = _LOWER[buffer] if lower else buffer

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return run_hashes(_BYTE[self._read], self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def place(self) -> np.ndarray:
        """Each word's position within its own text."""
        return np.arange(len(self)) - np.repeat(self.first[:-1], self.counts)


def runs(word_hashes: np.ndarray, words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words that stay within one text, and the words they start at."""
    room = np.repeat(words.first[1:], words.counts) - np.arange(len(words))
    at = np.flatnonzero(room >= n)
    return run_hashes(word_hashes, at, at + n), at


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields the first row, the bytes and the row offsets into them; null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
