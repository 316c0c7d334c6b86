"""Suffix arrays by induced sorting, and permuted common prefixes.

A suffix is *rising* if it is smaller than the suffix after it. The leftmost
rising suffixes of all runs are sorted first: their substrings are sorted by
induction and named, and the string of names is sorted by the same method.
From their order that of all other suffixes follows in two linear passes, one
up and one down the first letters. Each pass handles all suffixes of a letter
that are known so far at once.
"""

from __future__ import annotations

import numpy as np

LETTERS = 64


def rising_suffixes(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is not."""
    rising = np.zeros(len(s), bool)
    run_ends = np.flatnonzero(s[:-1] != s[1:])
    if len(run_ends):
        rising[:run_ends[-1] + 1] = np.repeat(s[run_ends] < s[run_ends + 1], np.diff(run_ends, prepend=-1))
    return rising


def _place(order: np.ndarray, free: np.ndarray, s: np.ndarray, found: np.ndarray, step: int) -> None:
    """Puts suffixes, in the order found, into the next free places of their first letters."""
    if not len(found):
        return
    letters = s[found]
    by_letter = np.argsort(letters, kind="stable")
    letters = letters[by_letter]
    firsts = np.flatnonzero(np.concatenate(([True], letters[1:] != letters[:-1])))
    sizes = np.diff(firsts, append=len(letters))
    groups = letters[firsts]
    rank = np.arange(len(letters)) - np.repeat(firsts, sizes)
    order[np.repeat(free[groups], sizes) + step * rank] = found[by_letter]
    free[groups] += step * sizes


def induced(s: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from ``seeds``, the leftmost rising
    suffixes sorted by their first letters at least."""
    counts = np.bincount(s)
    starts = np.cumsum(counts) - counts
    used = np.flatnonzero(counts)
    order = np.empty(len(s), np.int32)

    free = starts.copy()
    _place(order, free, s, np.array([len(s) - 1], np.int32), 1)
    bounds = np.searchsorted(s[seeds], np.arange(len(counts) + 1))
    for letter in used:
        done = starts[letter]
        while done < free[letter]:
            wave, done = order[done:free[letter]], free[letter]
            before = wave[wave > 0] - 1
            _place(order, free, s, before[~rising[before]], 1)
        _place(order, free, s, seeds[bounds[letter]:bounds[letter + 1]] - 1, 1)

    falling_ends = free
    free = starts + counts - 1
    for letter in used[::-1]:
        done = starts[letter] + counts[letter] - 1
        while done > free[letter]:
            wave, done = order[free[letter] + 1:done + 1][::-1], free[letter]
            before = wave[wave > 0] - 1
            _place(order, free, s, before[rising[before]], -1)
        wave = order[starts[letter]:falling_ends[letter]][::-1]
        before = wave[wave > 0] - 1
        _place(order, free, s, before[rising[before]], -1)
    return order


def _names(s: np.ndarray, seeds: np.ndarray, by_substring: np.ndarray) -> np.ndarray:
    """The rank of each seed's substring, which ends with the next seed; equal
    substrings share a rank. ``by_substring`` has the seeds in sorted order."""
    size_at = np.zeros(len(s), np.int32)
    size_at[seeds] = np.diff(seeds, append=len(s)) + 1
    sizes = size_at[by_substring]
    changed = np.ones(len(seeds), bool)
    changed[1:] = sizes[1:] != sizes[:-1]
    last = by_substring == seeds[-1]
    changed |= last
    changed[1:] |= last[:-1]
    pairs = np.flatnonzero(~changed)
    if len(pairs):
        firsts = np.cumsum(sizes[pairs]) - sizes[pairs]
        within = np.arange(sizes[pairs].sum()) - np.repeat(firsts, sizes[pairs])
        differ = s[np.repeat(by_substring[pairs], sizes[pairs]) + within] != s[np.repeat(by_substring[pairs - 1], sizes[pairs]) + within]
        changed[pairs] = np.logical_or.reduceat(differ, firsts)
    names = np.zeros(len(s), np.int32)
    names[by_substring] = np.cumsum(changed) - 1
    return names[seeds]


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an array of small non-negative integers,
    in sorted order; empty for an empty array."""
    if len(s) < 2:
        return np.arange(len(s), dtype=np.int32)
    rising = rising_suffixes(s)
    seeds = (np.flatnonzero(rising[1:] & ~rising[:-1]) + 1).astype(np.int32)
    if len(seeds) > 1:
        is_seed = np.zeros(len(s), bool)
        is_seed[seeds] = True
        order = induced(s, rising, seeds[np.argsort(s[seeds], kind="stable")])
        names = _names(s, seeds, order[is_seed[order]])
        seeds = seeds[_order_of_names(names, len(s))]
    return induced(s, rising, seeds)


def _order_of_names(names: np.ndarray, parent: int) -> np.ndarray:
    """The suffix array of a string of names. Many names are written as two
    digits each, so that the passes go over few letters, if the string is still
    clearly shorter than its parent."""
    distinct = int(names.max()) + 1
    if distinct == len(names):
        return np.argsort(names)
    if distinct <= LETTERS or 5 * len(names) > 2 * parent:
        return suffix_array(names.astype(np.uint16) if distinct <= 1 << 16 else names)
    base = int(np.ceil(np.sqrt(distinct)))
    digits = np.stack([names // base, names % base], axis=1).ravel()
    order = suffix_array(digits.astype(np.uint16) if base <= 1 << 16 else digits)
    return order[order % 2 == 0] // 2


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of ``data`` (bytes), how many bytes its suffix shares with
    the one sorted before it; 0 for the first.

    Where the bytes before both suffixes agree, the length is that of the
    position before, less one. Only the others are compared, eight bytes at a time.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    follows = before > 0
    follows[0] = False
    at = np.flatnonzero(follows)
    follows[at] = data[at - 1] == data[before[at] - 1]
    heads = np.flatnonzero(~follows)

    words = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] | (words[width:] << np.uint64(8 * width))
    lengths = np.zeros(n, np.int64)
    open_ = heads[before[heads] >= 0]
    while len(open_):
        a, b = open_ + lengths[open_], before[open_] + lengths[open_]
        differ = words[a] ^ words[b]
        equal = np.where(differ == 0, 8, 0)
        for width in range(1, 8):
            equal += (differ != 0) & (differ & np.uint64((1 << 8 * width) - 1) == 0)
        room = n - np.maximum(a, b)
        lengths[open_] += np.minimum(equal, room)
        open_ = open_[(equal == 8) & (room > 8)]
    head = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return lengths[head] - (np.arange(n) - head)
