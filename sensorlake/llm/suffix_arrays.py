"""Suffix arrays by induced sorting, one bucket at a time as numpy operations.

The suffixes are classified as larger or smaller than their successor. The
leftmost smaller ones (a smaller suffix after a larger one) are sorted first:
their substrings are put in order by induction and named, and the string of
names is sorted recursively, where each step joins the names of neighbours to
names of twice the length. All other suffixes follow from them in two linear
passes over the buckets of first symbols.
"""

from __future__ import annotations

import numpy as np


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last counts as smaller."""
    step = np.diff(text.astype(np.int32), append=0)
    step[-1] = 1
    at = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


class _Buckets:
    def __init__(self, text: np.ndarray, smaller: np.ndarray):
        self.text, self.smaller = text, smaller
        self.symbols = int(text.max()) + 1
        self.ends = np.cumsum(np.bincount(text, minlength=self.symbols))
        self.starts = np.concatenate([[0], self.ends[:-1]])

    def _put(self, out: np.ndarray, suffixes: np.ndarray, free: np.ndarray, step: int) -> None:
        """Append suffixes, in order, to the free end of their buckets."""
        symbols = self.text[suffixes]
        order = np.argsort(symbols, kind="stable")
        symbols = symbols[order]
        counts = np.bincount(symbols, minlength=self.symbols)
        nth = np.arange(len(symbols)) - (np.cumsum(counts) - counts)[symbols]
        out[free[symbols] + step * nth] = suffixes[order]
        free += step * counts

    def induce(self, leftmost: np.ndarray) -> np.ndarray:
        """The suffix array that follows from the leftmost smaller suffixes, given in order."""
        out = np.zeros(len(self.text), np.int64)
        symbols = self.text[leftmost]
        bounds = np.searchsorted(symbols, np.arange(self.symbols + 1))
        free = self.starts.copy()
        for c in range(self.symbols):
            done, waves = self.starts[c], [None]
            while free[c] > done or waves:
                waves = []
                wave, done = out[done : free[c]], free[c]
                self._step(out, wave, free, 1, False)
            self._step(out, leftmost[bounds[c] : bounds[c + 1]], free, 1, False)
        larger_ends = free
        free = self.ends - 1
        out[0] = len(self.text) - 1
        for c in range(self.symbols - 1, -1, -1):
            done = self.ends[c] - 1
            while free[c] < done:
                wave, done = out[free[c] + 1 : done + 1][::-1], free[c]
                self._step(out, wave, free, -1, True)
            self._step(out, out[self.starts[c] : larger_ends[c]][::-1], free, -1, True)
        return out

    def _step(self, out: np.ndarray, wave: np.ndarray, free: np.ndarray, step: int, smaller: bool) -> None:
        before = wave[wave > 0] - 1
        before = before[self.smaller[before] == smaller]
        if len(before):
            self._put(out, before, free, step)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` symbols at least.

    The last symbol of ``text`` must be 0, the smallest.
    """
    smaller = _is_smaller(text)
    is_leftmost = smaller.copy()
    is_leftmost[1:] &= ~smaller[:-1]
    is_leftmost[0] = False
    is_leftmost[-1] = True
    leftmost = np.flatnonzero(is_leftmost)
    buckets = _Buckets(text, smaller)
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    order = buckets.induce(by_symbol)
    order = order[is_leftmost[order]]

    # names of the substrings from one leftmost smaller suffix to the next
    length = np.zeros(len(text), np.int64)
    length[leftmost] = np.diff(leftmost, append=len(text))
    a, b = order[:-1], order[1:]
    differs = length[a] != length[b]
    open_ = np.flatnonzero(~differs)
    for k in range(int(length.max()) + 1):
        open_ = open_[length[a[open_]] >= k]
        if not len(open_):
            break
        ends = np.minimum(b[open_] + k, len(text) - 1), np.minimum(a[open_] + k, len(text) - 1)
        unlike = text[ends[0]] != text[ends[1]]
        differs[open_[unlike]] = True
        open_ = open_[~unlike]
    names = np.zeros(len(text), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(differs)])
    names = names[leftmost]

    joined = 1
    while 2 * joined < depth and names.max() + 1 < len(names):
        after = np.zeros(len(names), np.int64)
        after[:-joined] = names[joined:] + 1
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
        joined *= 2
    return buckets.induce(leftmost[np.argsort(names, kind="stable")])


def common_prefixes(text: np.ndarray, order: np.ndarray, usable: np.ndarray, depth: int) -> np.ndarray:
    """For each position whether its ``depth`` bytes also start elsewhere.

    Neighbours of the suffix array among the ``usable`` positions are compared
    eight bytes at a time, and the outcome is kept by place in the text.
    """
    order = order[usable[order]]
    data = np.concatenate([text, np.zeros(8, text.dtype)]).astype(np.uint8)
    eight = np.lib.stride_tricks.as_strided(data.view(np.uint8), (len(text), 8), (1, 1))
    a, b = order[:-1], order[1:]
    open_ = np.arange(len(a))
    for k in range(0, depth, 8):
        at = min(k, depth - 8)
        same = (eight[a[open_] + at].view(np.uint64) == eight[b[open_] + at].view(np.uint64)).ravel()
        open_ = open_[same]
    found = np.zeros(len(text), bool)
    found[a[open_]] = True
    found[b[open_]] = True
    return found
