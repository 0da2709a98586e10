"""Array operations on the UTF-8 bytes of a batch of texts.

A string column arrives from Spark as one buffer of bytes and the offsets of its
rows.  The functions here find words and hash them for all rows at once, so the
cost per word is a few array operations instead of a Python call.  Batches are
taken in slices of a few megabytes, so memory stays bounded whatever the batch
size; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_GAP, _STOP = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_GAP[[10, 32]], _STOP[[44, 46]] = True, True
#: 1: visible ASCII, 2: an ASCII letter.
_KIND = np.array([2 if chr(b).isalpha() and b < 128 else 1 if 32 < b < 127 else 0 for b in range(256)], dtype=np.uint8)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; kept, as every slice needs them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n > 8 * SLICE_BYTES:
            return have
        _powers[base] = have
    return have[:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets) of each slice; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each span: equal spans, equal hashes."""
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    values = (data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n)
    np.cumsum(values, out=sums[1:])
    return mixed((sums[end] - sums[start]) * powers(_INVERSE, n + 1)[start] + (end - start).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each run of non-space bytes (spaces: 0x20, 0x09 to 0x0D), and each row's bounds among them."""
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    before[1:], after[:-1] = ~word[:-1], ~word[1:]
    start = np.flatnonzero(word & (before | edge[:-1]))
    end = np.flatnonzero(word & (after | edge[1:])) + 1
    return start, end, np.searchsorted(start, offsets)


def chunk_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts only where every pre-tokeniser cuts them, so that chunks tokenised on their own give the tokens of the whole text.

    There is a cut before a space or line feed that follows visible ASCII or a
    two-byte character from U+00C0 on (none of these is white space), and before
    a full stop or comma that follows a Latin letter.  Elsewhere the chunk just
    goes on.
    """
    n = len(data)
    cut = np.zeros(n + 1, dtype=bool)
    if n > 1:
        kind = _KIND[data]
        seen, letter = kind == 1, kind >= 2
        wide = (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        seen |= letter
        seen[1:] |= wide
        letter[1:] |= wide & (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:n] = (_GAP[data[1:]] & seen[:-1]) | (_STOP[data[1:]] & letter[:-1])
    cut[offsets] = True
    cut[n] = False
    start = np.flatnonzero(cut)
    return start, np.append(start[1:], n) if len(start) else start, np.searchsorted(start, offsets)


def expand(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions first, first + 1, ... of each run, one run after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - size), size)


def grouped_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, given the rows' bounds."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


class ChunkMemory:
    """Results of chunks seen before, so that a frequent word is tokenised once per worker.

    ``work`` gives one array for each new chunk.  A chunk is known by its 64-bit
    hash.  When ``limit`` chunks are held the memory starts anew, which bounds it.
    """

    def __init__(self, work: Callable[[list[str]], list], limit: int = 800_000) -> None:
        self.work, self.limit = work, limit
        self.clear()

    def clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.used = 0
        self.first = np.zeros(1 << 16, dtype=np.int64)
        self.size = np.zeros(1 << 16, dtype=np.int64)
        self.values = np.zeros(1 << 18, dtype=np.uint32)

    def slots_of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The slot of each chunk of a slice; new chunks are worked out first."""
        if len(self.slots) > self.limit:
            self.clear()
        codes, distinct = pd.factorize(span_hashes(data, start, end))
        keys = distinct.tolist()
        slots = [self.slots.get(k, -1) for k in keys]
        new = [i for i, s in enumerate(slots) if s < 0]
        if new:
            where = np.empty(len(keys), dtype=np.int64)
            where[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            at = where[new]
            results = self.work([raw[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())])
            sizes = np.fromiter(map(len, results), dtype=np.int64, count=len(new))
            flat = np.fromiter((x for r in results for x in r), dtype=np.uint32, count=int(sizes.sum()))
            n, total = len(self.slots), self.used + len(flat)
            while n + len(new) > len(self.first):
                self.first = np.append(self.first, np.zeros_like(self.first))
                self.size = np.append(self.size, np.zeros_like(self.size))
            while total > len(self.values):
                self.values = np.append(self.values, np.zeros_like(self.values))
            self.values[self.used : total] = flat
            self.size[n : n + len(new)] = sizes
            self.first[n : n + len(new)] = self.used + np.cumsum(sizes) - sizes
            self.used = total
            for k, i in enumerate(new):
                self.slots[keys[i]] = slots[i] = n + k
        return np.array(slots, dtype=np.int64)[codes]

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all texts of a slice in order, and each text's bounds among them."""
        start, end, bounds = chunk_spans(data, offsets)
        if not len(start):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        slots = self.slots_of(data, start, end)
        size = self.size[slots]
        ends = np.append(0, np.cumsum(size))
        return self.values[expand(self.first[slots], size)], ends[bounds]
