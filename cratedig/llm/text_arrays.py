"""Words of many texts at once: numpy passes over the bytes of an Arrow column.

Texts stay UTF-8 bytes. The separators used here are all ASCII, and no byte of a
multi-byte character is ASCII, so splitting bytes splits characters correctly.
Passes take a few megabytes of text at a time (`slices`), or one text if it is longer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 1 << 17
_BASE = 0x9E3779B97F4A7C17
SPACES = bytes([0x20, *range(0x09, 0x0E)])


def byte_table(members: bytes) -> np.ndarray:
    """A table of 256 booleans, true for the bytes in `members`."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Words are runs of anything but ASCII white space.
NOT_SPACE = ~byte_table(SPACES)
#: Words are runs of digits, lower-case ASCII letters and all non-ASCII characters.
LETTER_OR_DIGIT = byte_table(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """Words of a run of texts: word i is data[starts[i]:ends[i]]; text d has words first[d] to first[d + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text(self, a: int, b: int) -> bytes:
        """Words a to b - 1, joined by one space."""
        data = self.data
        return b" ".join(data[s:e].tobytes() for s, e in zip(self.starts[a:b], self.ends[a:b]))

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All words, each followed by one space, and where each begins, with the end last."""
        sizes = self.ends - self.starts
        begin = np.concatenate([[0], np.cumsum(sizes + 1)])
        out, before = np.full(begin[-1], 0x20, np.uint8), np.cumsum(sizes) - sizes
        at = np.arange(int(sizes.sum()))
        out[at + np.repeat(begin[:-1] - before, sizes)] = self.data[at + np.repeat(self.starts - before, sizes)]
        return out, begin


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end last. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], at: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most about `most` bytes of text in column `at`, or one row."""
    for batch in batches:
        ends, row = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy()), 0
        while row < len(batch):
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(row, end - row)
            row = end


def find_words(column: pa.Array | pa.ChunkedArray, member: np.ndarray, lower: bool) -> Words:
    """Every longest run of `member` bytes inside one text, after lower-casing A-Z if asked."""
    data, bounds = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = member[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(bounds), np.int64))
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edge] = inside[edge]
    finishes[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@cache
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, 256, dtype=np.uint64)


def _weights(n: int) -> np.ndarray:
    """An odd number for each of n places, without any pattern that texts could have too."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


_SHORT = _weights(_STEP)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of data[starts[i]:ends[i]] for each i; spans are in order and do not overlap.

    It adds up a number for each byte times one for its place in the span.
    """
    out, values, i = np.empty(len(starts), np.uint64), _byte_values(seed), 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _STEP, "right")))
        length = int(ends[j - 1] - at)
        weights = _SHORT if length <= _STEP else _weights(length)
        begin = starts[i:j] - at
        place = np.arange(length) - np.repeat(begin, np.diff(begin, append=length))
        total = np.zeros(length + 1, np.uint64)
        np.cumsum(values[data[at : at + length]] * weights[place], out=total[1:])
        out[i:j] = total[ends[i:j] - at] - total[begin]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def hash_windows(words: np.ndarray, k: int, base: int = _BASE) -> np.ndarray:
    """A 64-bit hash of each k consecutive word hashes; windows may cross texts, which `inside` tells.

    Hashes of one word are joined to those of two, four and so on; the last two may overlap.
    """
    n = len(words) - k + 1
    out = np.empty(max(n, 0), np.uint64)
    for i in range(0, n, _STEP):
        part, size = words[i : i + min(_STEP, n - i) + k - 1], 1
        while size < k:
            step = min(size, k - size)
            part = part[:-step] * np.uint64(base) + part[step:]
            part = (part ^ (part >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            size += step
        out[i : i + len(part)] = mix(part)
    return out


def inside(first: np.ndarray, k: int) -> np.ndarray:
    """For each window of k words over all texts, whether it lies in one text."""
    n = int(first[-1]) - k + 1
    if n <= 0:
        return np.zeros(0, bool)
    crossing = np.zeros(n + 1, np.int32)
    edge = first[1:-1]
    edge = np.unique(edge[(edge > 0) & (edge < first[-1])])
    np.add.at(crossing, np.clip(edge - k + 1, 0, n), 1)
    np.add.at(crossing, np.clip(edge, 0, n), -1)
    return np.cumsum(crossing[:-1]) == 0


def cover(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """For each of n words, whether any span of `lengths` words from `starts` holds it."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths, -1)
    return np.cumsum(steps[:-1]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of a per-word array over each text."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[first[1:]] - total[first[:-1]]
