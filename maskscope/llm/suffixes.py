"""Suffix order of a byte string by induced sorting, deep enough to find repeats of a given length.

NumPy has no loop fast enough to place suffixes one by one, so each pass of
induced sorting places all suffixes that a bucket of one byte value induces at once.
"""

from __future__ import annotations

import numpy as np


_PLACE = np.int32  # strings are shorter than 2 GiB


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data), np.uint64)
    for shift in range(min(8, len(data))):
        part = out[shift::8]
        part[:] = padded[shift : shift + 8 * len(part)].view("<u8")
    return out


def _smaller_types(data: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one after them; the end of the string is smaller than anything."""
    n = len(data)
    changes = np.flatnonzero(data[1:] != data[:-1])
    up = np.zeros(n, bool)
    up[changes] = data[changes] < data[changes + 1]
    run_end = np.append(changes, n - 1)
    return np.repeat(up[run_end], np.diff(run_end, prepend=-1))


class _Sorter:
    """Induced sorting over one string."""

    def __init__(self, data: np.ndarray):
        self.data, self.smaller = data, _smaller_types(data)
        self.leftmost = (np.flatnonzero(self.smaller[1:] & ~self.smaller[:-1]) + 1).astype(_PLACE)
        sizes = np.bincount(data, minlength=256)
        self.values = np.flatnonzero(sizes).tolist()
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.larger_ends = self.starts + np.bincount(data[~self.smaller], minlength=256)

    def _place(self, order: np.ndarray, source: np.ndarray, free: np.ndarray, step: int) -> None:
        """Put the suffixes one to the left of ``source`` into the next free places of their buckets."""
        left = source[source > 0] - 1
        left = left[self.smaller[left] == (step < 0)]
        if not len(left):
            return
        values = self.data[left]
        by_value = np.argsort(values, kind="stable")
        sizes = np.bincount(values, minlength=256)
        first = free - step * (np.cumsum(sizes) - sizes)
        at = first[values[by_value]] + step * np.arange(len(left))
        order[at if step > 0 else at - 1] = left[by_value]
        free += step * sizes

    def induce(self, leftmost: np.ndarray) -> np.ndarray:
        """The order of all suffixes, given that of the leftmost smaller ones."""
        order = np.zeros(len(self.data), _PLACE)
        values = self.data[leftmost]
        by_value = leftmost[np.argsort(values, kind="stable")]
        seeds = np.split(by_value, np.cumsum(np.bincount(values, minlength=256))[:-1])
        free = self.starts.copy()
        self._place(order, np.array([len(self.data)], _PLACE), free, 1)
        for value in self.values:
            done = self.starts[value]
            while done < free[value]:
                batch, done = order[done : free[value]].copy(), free[value]
                self._place(order, batch, free, 1)
            self._place(order, seeds[value], free, 1)
        free = self.ends.copy()
        for value in reversed(self.values):
            done = self.ends[value]
            while done > free[value]:
                batch, done = order[free[value] : done][::-1].copy(), free[value]
                self._place(order, batch, free, -1)
            self._place(order, order[self.starts[value] : self.larger_ends[value]][::-1].copy(), free, -1)
        return order

    def name_substrings(self, order: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Ranks of the substrings between leftmost smaller suffixes, in text order; equal ones share a rank."""
        number = np.full(len(self.data), -1, _PLACE)
        number[self.leftmost] = np.arange(len(self.leftmost), dtype=_PLACE)
        found = number[order]
        found = found[found >= 0]
        lengths = np.append(np.diff(self.leftmost) + 1, len(self.data) + 1)
        a, b = found[:-1], found[1:]
        same = lengths[a] == lengths[b]
        open_, at = np.flatnonzero(same), 0
        while len(open_):
            rest = np.minimum(lengths[a[open_]] - at, 8)
            mask = np.uint64(0xFFFFFFFFFFFFFFFF) >> (8 * (8 - rest)).astype(np.uint64)
            differ = (words[self.leftmost[a[open_]] + at] ^ words[self.leftmost[b[open_]] + at]) & mask != 0
            same[open_[differ]] = False
            at += 8
            open_ = open_[~differ]
            open_ = open_[lengths[a[open_]] > at]
        ranks = np.empty(len(found), np.int64)
        ranks[found] = np.concatenate([[0], np.cumsum(~same)])
        return ranks


def _rank_runs(ranks: np.ndarray, runs: int) -> np.ndarray:
    """Order of the positions by at least ``runs`` ranks from there on: rank pairs, then pairs of pairs, and so on."""
    covered = 1
    while True:
        if covered >= runs or ranks.max() == len(ranks) - 1:
            return np.argsort(ranks, kind="stable")
        after = np.zeros_like(ranks)
        after[:-covered] = ranks[covered:] + 1
        pairs = (ranks << 32) | after
        order = np.argsort(pairs)
        ranks = np.empty_like(ranks)
        ranks[order] = np.concatenate([[0], np.cumsum(np.diff(pairs[order]) != 0)])
        covered *= 2


def suffix_order(data: np.ndarray, depth: int, words: np.ndarray | None = None) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` bytes."""
    if not len(data):
        return np.zeros(0, np.int64)
    sorter = _Sorter(data)
    leftmost = sorter.leftmost
    if len(leftmost) > 1:
        ranks = sorter.name_substrings(sorter.induce(leftmost), words_at(data) if words is None else words)
        leftmost = leftmost[_rank_runs(ranks, depth // 2 + 1)]
    return sorter.induce(leftmost)


def repeats_previous(order: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """For each text position, whether its first ``depth`` (8 or more) bytes equal those of the suffix sorted before it.

    This is the permuted array of common prefixes, cut off at ``depth``.
    """
    n = len(order)
    before = np.zeros(n, _PLACE)
    before[order[1:]] = order[:-1]
    same = np.ones(n, bool)
    same[order[:1]] = False
    same[max(0, n - depth + 1) :] = False
    same &= before <= n - depth
    here = np.flatnonzero(same)
    for at in [*range(0, depth - 8, 8), depth - 8]:
        here = here[words[here + at] == words[before[here] + at]]
    same[:] = False
    same[here] = True
    return same
