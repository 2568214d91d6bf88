"""Vectorised words and word shingles of Arrow text columns.

Texts stay UTF-8 bytes.  A batch is cut into slices of whole documents with
about ``SLICE_BYTES`` of text, so working memory follows the slice (or one
longer document), not the batch.  Words are runs of bytes other than space
and ``\\t``..``\\r``; their 64-bit hashes come from one prefix sum per slice
and ignore the case of A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of unsigned 64-bit integers (SplitMix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One scrambled value for each byte value, the same for both cases of A-Z.
_BYTE = mix(_FOLD.astype(np.uint64) + np.uint64(0x1234567))
_BYTE_EXACT = mix(np.arange(256, dtype=np.uint64) + np.uint64(0x7654321))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** k`` modulo 2**64 for k below ``n`` at least; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 2 * SLICE_BYTES)
        have = np.full(size, np.uint64(base))
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


_INVERSE = pow(int(_BASE), -1, 1 << 64)


class PrefixHash:
    """Hashes of any substrings of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        table = _BYTE if fold_case else _BYTE_EXACT
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * _power_table(int(_BASE), len(data)), out=self.sums[1:])
        self.back = _power_table(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self.sums[end] - self.sums[start]) * self.back[start]
        return mix(raw + (end - start).astype(np.uint64))

    def rolling(self, width: int) -> np.ndarray:
        """Hash of every substring of ``width`` bytes; the upper bits are the good ones."""
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.back[:n] * np.uint64(0xD6E8FEB86659FD93)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, data, bounds)`` for runs of rows of a binary column.

    Row ``first + i`` is ``data[bounds[i]:bounds[i + 1]]``; null rows are empty.
    """
    if column.null_count:
        column = column.fill_null(b"")
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    n = len(column)
    if not n:
        return
    _, where, body = column.buffers()
    where = np.frombuffer(where, width)[column.offset : column.offset + n + 1].astype(np.int64)
    body = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(where, where[first] + limit, "right")) - 1)
        yield first, last, body[where[first] : where[last]], where[first : last + 1] - where[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of each document; no word crosses documents."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_WHITE[data]
    opens = solid[1:] & ~solid[:-1]
    closes = solid[:-1] & ~solid[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    cut = inner[solid[inner] & solid[inner + 1]]
    opens[cut] = closes[cut] = True
    return np.flatnonzero(opens), np.flatnonzero(closes)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and, for each document, where its words begin in that array."""
    start, end = word_bounds(data, bounds)
    return PrefixHash(data, fold_case=True).of(start, end), np.searchsorted(start, bounds)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """For each document the sorted distinct hashes of its ``n``-word shingles.

    Fewer words than ``n`` make one shingle of the whole sequence; no words, an empty set.
    """
    hashes, at = words(data, bounds)
    joined = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        joined = joined * _BASE + hashes[k : k + len(joined)]
    joined = mix(joined)
    for a, b in zip(at[:-1], at[1:], strict=True):
        if b - a >= n:
            yield np.unique(joined[a : b - n + 1])
        elif b > a:
            short = np.uint64(b - a)
            for h in hashes[a:b]:
                short = np.uint64((int(short) * int(_BASE) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            yield mix(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
