"""Vectorised access to text columns inside Arrow tasks.

Texts are handled as one flat array of UTF-8 bytes plus offsets, so hashing and
cutting run as a few numpy passes over a block instead of per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def as_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(bytes, offsets)`` of a string column; nulls are empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``limit`` bytes, a longer text alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int, lane: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    known = _powers.get(lane)
    if known is None or len(known[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        base = np.uint64(_BASE[lane])
        inverse = np.uint64(pow(_BASE[lane], -1, 2**64))
        known = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)])) for b in (base, inverse))
        if size <= BLOCK_BYTES + 1:
            _powers[lane] = known
    return known


class SpanHash:
    """Constant-time 64-bit hashes of any byte span of one block."""

    def __init__(self, data: np.ndarray, lane: int = 0):
        power, self._inverse = _power_table(len(data) + 1, lane)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[lane][data] * power[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


class Words:
    """Words (runs without ASCII white space) of a block of whole texts.

    ``start``/``end`` are byte positions, ``first[i]:first[i + 1]`` are the
    words of text ``i``; no word crosses a text border.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        inside = ~_SPACE[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cut = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[cut] = inside[cut]
        if len(cut):
            last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
            ends[last] = inside[last]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.count = np.diff(self.first)

    def hashes(self, lane: int = 0) -> np.ndarray:
        return SpanHash(self.data, lane)(self.start, self.end)

    def runs(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash every run of ``size`` words of one text.

        Returns the index of each run's first word and the run's hash.
        """
        n = len(hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        value = np.zeros(n, np.uint64)
        for k in range(size):
            value *= np.uint64(0xD6E8FEB86659FD93)
            value += hashes[k : k + n]
        text = np.repeat(np.arange(len(self.count)), self.count)
        whole = text[:n] == text[size - 1 :]
        at = np.flatnonzero(whole)
        return at, mix(value[at])
