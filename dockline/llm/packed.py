"""Texts of an Arrow batch as one byte array, with fingerprints of any of its spans.

A fingerprint is a polynomial hash modulo 2**64 over a fixed random value per
byte. Prefix sums over the array give the fingerprint of every short span in two
multiplications, so that windows, words and word runs cost a few numpy passes
however long the texts are. Equal byte spans always have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# Texts are worked on in runs of whole documents, of about so many bytes and at most so many documents.
RUN_BYTES = 2 << 20
RUN_TEXTS = 4096

# Bytes from which on a span's fingerprint is a digest of its bytes.
LONG_SPAN = 512

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, RUN_BYTES + (1 << 16))
        _powers[:] = [
            np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
            for base in (_BASE & _MASK, pow(_BASE, -1, 1 << 64))
        ]
    return _powers


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """Some whole texts, one after another, as bytes. Nulls count as empty texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)

    def prints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the spans ``[start, end)``."""
        powers, inverse = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * powers[: len(self.data)], out=self._sums[1:])
        found = scramble((self._sums[ends] - self._sums[starts]) * inverse[starts])
        # Sums modulo 2**64 can be equal for long texts that were made to collide, so long spans get a digest of their own.
        for at in np.flatnonzero(ends - starts >= LONG_SPAN):
            found[at] = int.from_bytes(blake2b(self.data[starts[at] : ends[at]], digest_size=8).digest(), "little")
        return found

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words (runs without white space), and each text's first word's index."""
        solid = ~_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before, after = np.r_[False, solid[:-1]], np.r_[solid[1:], False]
        starts = np.flatnonzero(solid & (~before | edge[:-1]))
        ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def runs(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, Texts]]:
    """The column's texts in runs of bounded size, each with the index of its first text."""
    at = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1] if len(chunk) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        lo = 0
        while lo < len(chunk):
            hi = max(lo + 1, min(lo + RUN_TEXTS, int(np.searchsorted(offsets, offsets[lo] + RUN_BYTES, "right")) - 1))
            yield at + lo, Texts(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            lo = hi
        at += len(chunk)


def word_runs(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``length`` words that lie in one text, and the index of each run's first word.

    ``words`` holds the words' fingerprints, ``first`` each text's first word's index.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words[:n].copy()
    for k in range(1, length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : n + k]
    inside = np.arange(length, n + length) <= np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(inside)
    return scramble(total[at]), at


def nested(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive parts of ``values`` as one array value for each length."""
    ends = pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32))
    return pa.ListArray.from_arrays(ends, values if isinstance(values, pa.Array) else pa.array(values))


def binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive parts of ``values`` as one binary value for each length."""
    ends = (np.r_[0, np.cumsum(lengths)] * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(pa.binary())
