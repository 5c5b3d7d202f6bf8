"""Suffix arrays by induced sorting, with common prefixes, in array operations.

Suffixes are classified by whether they sort before (S) or after (L) the suffix that
follows them. The *leftmost S* positions cut the text into short substrings. Once
these are sorted, all other suffixes follow in two passes over the 256 buckets of
first bytes. Equal substrings are told apart by what follows them: their names form a
text of at most half the length, whose suffixes are sorted by names, then by pairs of
the sorted pairs, and so on, until all differ.
"""

from __future__ import annotations

import numpy as np

from reqscope.llm.spans import SpanHash

_HASH = SpanHash()


def _sorts_before_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that follows it; a text's end is smallest."""
    n = len(text)
    differs = np.append(text[1:] != text[:-1], True)
    at = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    return np.append(text[:-1] < text[1:], False)[at]


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the given order of the leftmost S ones."""
    size_l = np.bincount(text[~small], minlength=256)
    size_s = np.bincount(text[small], minlength=256)
    first_l = np.cumsum(size_l + size_s) - size_l - size_s
    last_s = np.cumsum(size_l + size_s)
    out = np.empty(len(text), dtype=np.int64)

    def put(found: np.ndarray, free: np.ndarray, step: int) -> None:
        first = text[found]
        order = np.argsort(first, kind="stable")
        first = first[order]
        counts = np.bincount(first, minlength=256)
        rank = np.arange(len(first)) - (np.cumsum(counts) - counts)[first]
        out[free[first] + step * rank] = found[order]
        free += step * counts

    starts = text[leftmost]
    order = np.argsort(starts, kind="stable")
    seeds = leftmost[order]
    seed_end = np.cumsum(np.bincount(starts, minlength=256))
    seed_start = np.append(0, seed_end[:-1])

    buckets = np.flatnonzero(size_l + size_s).tolist()
    free = first_l.copy()
    put(np.array([len(text) - 1]), free, 1)
    for c in buckets:
        done = first_l[c]
        while done < free[c]:
            before = out[done : free[c]] - 1
            done = free[c]
            before = before[before >= 0]
            put(before[~small[before]], free, 1)
        if seed_start[c] < seed_end[c]:
            put(seeds[seed_start[c] : seed_end[c]] - 1, free, 1)

    free = last_s - 1
    for c in reversed(buckets):
        done = last_s[c] - 1
        while done > free[c]:
            before = out[free[c] + 1 : done + 1][::-1] - 1
            done = free[c]
            before = before[before >= 0]
            put(before[small[before]], free, -1)
        if size_l[c]:
            before = out[first_l[c] : first_l[c] + size_l[c]][::-1] - 1
            before = before[before >= 0]
            put(before[small[before]], free, -1)
    return out


def _sort_names(names: np.ndarray) -> np.ndarray:
    """The sorted suffixes of a text of numbers, over spans that double in each step."""
    rank, span = names + 1, 1
    while True:
        after = np.zeros(len(rank), dtype=np.int64)
        after[:-span] = rank[span:]
        keys = rank * (len(rank) + 2) + after
        order = np.argsort(keys)
        found = keys[order]
        numbers = np.concatenate(([1], 1 + np.cumsum(found[1:] != found[:-1])))
        if numbers[-1] == len(rank):
            return order
        rank[order] = numbers
        span *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a text of bytes, in sorted order."""
    if len(text) < 2:
        return np.arange(len(text))
    small = _sorts_before_next(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        is_leftmost = np.zeros(len(text), dtype=bool)
        is_leftmost[leftmost] = True
        found = _induce(text, small, leftmost)
        found = found[is_leftmost[found]]
        place = np.searchsorted(leftmost, found)
        ends = np.append(leftmost[1:] + 1, len(text))[place]
        hashes = _HASH.of(_HASH.sums(text), found, ends)
        hashes[place == len(leftmost) - 1] = 0  # the last one ends with the text, so it is like no other
        names = np.concatenate(([0], np.cumsum(hashes[1:] != hashes[:-1])))
        if names[-1] + 1 < len(leftmost):
            reduced = np.empty(len(leftmost), dtype=np.int64)
            reduced[place] = names
            leftmost = leftmost[_sort_names(reduced)]
        else:
            leftmost = found
    return _induce(text, small, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """By text position: the length a suffix shares with the one sorted before it.

    In text order a length is the previous one less one wherever both suffixes follow
    the same byte. Only the others are measured, eight bytes at a time.
    """
    n = len(text)
    prior = np.full(n, -1, dtype=np.int64)
    prior[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (prior <= 0) | (at == 0)
    fresh[1:] |= text[at[1:] - 1] != text[prior[1:] - 1]
    live = np.flatnonzero(fresh & (prior >= 0))
    lengths = np.zeros(n, dtype=np.int64)
    padded = np.concatenate((text, np.zeros(16, dtype=np.uint8))).tobytes()
    eight = np.empty((n // 8 + 1, 8), dtype="<u8")
    for i in range(8):
        eight[:, i] = np.frombuffer(padded, dtype="<u8", count=len(eight), offset=i)
    eight = eight.ravel()
    a, b = live, prior[live]
    same = 0
    while len(live):
        apart = eight[np.minimum(a + same, n)] ^ eight[np.minimum(b + same, n)]
        over = (apart != 0) | (np.maximum(a, b) + same + 8 > n)
        low = np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)).astype(np.int64) // 8
        lengths[live[over]] = same + low[over]
        live, a, b = live[~over], a[~over], b[~over]
        same += 8
    lengths = np.minimum(lengths, n - np.maximum(at, prior))
    source = np.maximum.accumulate(np.where(fresh, at, 0))
    return np.where(fresh, lengths, lengths[source] - (at - source))
