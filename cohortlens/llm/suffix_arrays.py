"""Suffix arrays of byte strings by induced sorting, and permuted common prefixes.

The two induction scans take a bucket of equal first bytes at a time instead
of one suffix at a time, which keeps them inside NumPy.
"""

from __future__ import annotations

import numpy as np

from cohortlens.llm.text_arrays import PrefixHash


def _classify(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes are smaller than the next one, and the leftmost of each run of those."""
    n = len(s)
    change = np.append(np.flatnonzero(s[:-1] != s[1:]), n - 1)
    following = change[np.searchsorted(change, np.arange(n))]
    smaller = np.append(s[following[:-1]] < s[np.minimum(following[:-1] + 1, n - 1)], True)
    return smaller, np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1


def _induce(s: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of the leftmost-smaller suffixes."""
    sizes = np.bincount(s, minlength=257)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    order = np.full(len(s), -1, np.int64)

    def spread(found: np.ndarray, fill: np.ndarray, step: int) -> None:
        # Put suffixes, in this order, at the free end of the buckets of their first bytes.
        first = s[found]
        by = np.argsort(first, kind="stable")
        n = np.bincount(first, minlength=257)
        rank = np.arange(len(found)) - (np.cumsum(n) - n)[first[by]]
        order[fill[first[by]] + step * rank] = found[by]
        fill += step * n

    # Larger suffixes, from the smallest bucket up; each bucket's own ones come before its smaller ones.
    seeds = leftmost[np.argsort(s[leftmost], kind="stable")]
    where = np.searchsorted(s[seeds], np.arange(258))
    head = begin[:-1].copy()
    for c in np.flatnonzero(sizes):
        done = begin[c]
        while True:
            now = order[done : head[c]] if done < head[c] else None
            if now is None:
                break
            done = head[c]
            before = now[now > 0] - 1
            spread(before[~smaller[before]], head, 1)
        before = seeds[where[c] : where[c + 1]]
        before = before[before > 0] - 1
        spread(before[~smaller[before]], head, 1)
    # Smaller suffixes, from the largest bucket down.
    tail = begin[1:] - 1
    for c in np.flatnonzero(sizes)[::-1]:
        done = begin[c + 1] - 1
        while tail[c] < done:
            now, done = order[tail[c] + 1 : done + 1][::-1], tail[c]
            before = now[now > 0] - 1
            spread(before[smaller[before]], tail, -1)
        now = order[begin[c] : head[c]][::-1]
        before = now[now > 0] - 1
        spread(before[smaller[before]], tail, -1)
    return order


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``data`` (bytes) in the order of their first ``depth`` bytes at least.

    The substrings between leftmost-smaller suffixes are sorted by one
    induction and named; the string of names is ranked by doubling, which
    numpy does faster than a recursion over its large alphabet; a second
    induction gives the array.
    """
    s = np.append(data.astype(np.int64) + 1, 0)
    smaller, leftmost = _classify(s)
    # The end marker is the smallest suffix; it seeds the induction like a leftmost-smaller one.
    if leftmost[-1:] != len(s) - 1:
        leftmost = np.append(leftmost, len(s) - 1)
    if len(leftmost) > 1:
        is_seed = np.zeros(len(s), bool)
        is_seed[leftmost] = True
        order = _induce(s, smaller, leftmost)
        order[0] = len(s) - 1
        order = order[is_seed[order]]
        end = np.append(leftmost[1:] + 1, len(s))
        end = end[np.searchsorted(leftmost, order)]
        text = PrefixHash(np.append(data, np.uint8(0)))
        found = text.of(order, np.minimum(end, len(s))) + (end == len(s)).astype(np.uint64)
        name = np.empty(len(order), np.int64)
        name[np.searchsorted(leftmost, order)] = np.cumsum(np.append(False, found[1:] != found[:-1]))
        reach = 1
        # Each name covers two bytes or more.
        while reach * 2 < depth and name.max() + 1 < len(name):
            pair = name * (len(name) + 1) + np.append(name[reach:] + 1, np.zeros(min(reach, len(name)), np.int64))[: len(name)]
            name = np.unique(pair, return_inverse=True)[1]
            reach *= 2
        leftmost = leftmost[np.argsort(name, kind="stable")]
    order = _induce(s, smaller, leftmost)
    return order[1:]


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, in text order, how many first bytes it shares with the one before it in ``order``.

    Counts stop at ``most``.  Eight bytes are compared at a time, only for suffixes that still agree.
    """
    padded = np.concatenate([data, np.zeros(most + 16, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), "<u8", padded.tobytes(), strides=(1,))
    shared = np.zeros(len(data), np.int64)
    a, b = order[:-1], order[1:]
    for k in range(0, most, 8):
        differ = eight[a + k] ^ eight[b + k]
        stop = differ != 0
        lowest = differ[stop] & (~differ[stop] + np.uint64(1))
        shared[b[stop]] = k + np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        a, b = a[~stop], b[~stop]
    shared[b] = most
    return np.minimum(shared, np.minimum(most, len(data) - np.arange(len(data))))
