"""Suffix arrays by induced sorting, a whole bucket at a time."""

from __future__ import annotations

import numpy as np

from reachlist.llm.text_arrays import Hashed


def _places(chars: np.ndarray, sizes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable order by character, each one's rank among its equals in that order, and the counts."""
    order = np.argsort(chars.astype(np.uint16), kind="stable")
    counts = np.bincount(chars, minlength=sizes)
    return order, np.arange(len(chars)) - np.repeat(np.cumsum(counts) - counts, counts), counts


def _sorted_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of pairs of ranks, and the pairs in that order as one number each."""
    bits = len(first).bit_length()
    keys = first << bits | second
    if 3 * bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << bits | np.arange(len(first)))  # sorting values is far faster than sorting places
    return packed & ((1 << bits) - 1), packed >> bits


class _Induced:
    """Places all suffixes from the order of the leftmost-smaller ones."""

    def __init__(self, text: np.ndarray) -> None:
        self.text, n = text, len(text)
        # A suffix is of the smaller kind if it is less than the next one: the first difference decides.
        turn = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
        rises = np.append(text[turn[:-1]] < text[turn[:-1] + 1], True)
        self.smaller = np.repeat(rises, np.diff(turn, prepend=-1))
        self.leftmost = np.flatnonzero(self.smaller[1:] & ~self.smaller[:-1]) + 1
        self.sizes = np.bincount(text)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes

    def sort(self, leftmost: np.ndarray) -> np.ndarray:
        text, kinds = self.text, len(self.sizes)
        out = np.zeros(len(text), dtype=np.int64)
        order, rank, counts = _places(text[leftmost], kinds)
        out[(self.ends - counts)[text[leftmost[order]]] + rank] = leftmost[order]
        first, heads, tails = self.ends - counts, self.starts.copy(), self.ends.copy()

        def push_larger(found: np.ndarray) -> None:
            before = found[found > 0] - 1
            before = before[~self.smaller[before]]
            if len(before):
                order, rank, counts = _places(text[before], kinds)
                before = before[order]
                out[heads[text[before]] + rank] = before
                heads[:] += counts

        def push_smaller(found: np.ndarray) -> None:
            before = found[found > 0] - 1
            before = before[self.smaller[before]]
            if len(before):
                order, rank, counts = _places(text[before], kinds)
                before = before[order]
                out[tails[text[before]] - 1 - rank] = before
                tails[:] -= counts

        present = np.flatnonzero(self.sizes)
        for char in present:
            done = self.starts[char]
            while done < heads[char]:
                done, since = heads[char], done
                push_larger(out[since:done].copy())
            push_larger(out[first[char]:self.ends[char]].copy())
        for char in present[::-1]:
            done = self.ends[char]
            while done > tails[char]:
                done, since = tails[char], done
                push_smaller(out[done:since][::-1].copy())
            push_smaller(out[self.starts[char]:heads[char]][::-1].copy())
        out[0] = len(text) - 1
        return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order.

    ``text`` holds integers from 0 to 65,535 and ends with its only 0.  The substrings between
    leftmost-smaller suffixes are sorted by induction and named; the order of those suffixes follows
    from their names by doubling; and it induces the order of all others.
    """
    induced = _Induced(text)
    leftmost = induced.leftmost
    if len(leftmost) > 1:
        order = induced.sort(leftmost)
        place = np.full(len(text), -1, dtype=np.int64)
        place[leftmost] = np.arange(len(leftmost))
        order = place[order]
        order = order[order >= 0]
        ends = np.append(leftmost[1:], len(text) - 1) + 1
        prints = Hashed(text.astype(np.uint64) + np.uint64(1)).between(leftmost, ends)[order]
        names = np.zeros(len(leftmost), dtype=np.int64)
        names[order] = np.cumsum(np.concatenate([[True], prints[1:] != prints[:-1]]))
        step = 1
        while names.max() < len(names):
            following = np.zeros(len(names), dtype=np.int64)
            following[:-step] = names[step:]
            order, keys = _sorted_pairs(names, following)
            names[order] = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]))
            step *= 2
        leftmost = leftmost[np.argsort(names)]
    return induced.sort(leftmost)


_GROUP = 7  # values of 9 bits in a word


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many values each suffix shares with the one before it in order, by start, and where that one starts.

    ``text`` holds integers below 512.  If the values before both suffixes are equal, the result is one less than
    that of the suffix to the left.  So only the others are compared, which takes few steps in all.
    """
    before = np.zeros(len(text), dtype=np.int64)
    before[order[1:]] = order[:-1]
    last = len(text) - 1  # the first in order has none before it
    before[last] = last
    start = np.arange(len(text))
    compared = np.flatnonzero((start == 0) | (before == 0) | (before == last) | (text[start - 1] != text[before - 1]))
    padded = np.append(text, np.zeros(_GROUP, dtype=text.dtype)).astype(np.int64)
    words = np.zeros(len(text) + 1, dtype=np.int64)
    for k in range(_GROUP):
        words[:-1] |= padded[k:k + len(text)] << 9 * k
    shared = np.zeros(len(text), dtype=np.int64)
    left = compared[compared != last]
    while len(left):
        a, b = left + shared[left], before[left] + shared[left]
        change = words[a] ^ words[b]
        equal = np.zeros(len(left), dtype=np.int64)
        for k in range(1, _GROUP + 1):
            equal += (change & (1 << 9 * k) - 1) == 0
        shared[left] += equal
        left = left[equal == _GROUP]
    since = np.zeros(len(text), dtype=np.int64)
    since[compared] = compared
    np.maximum.accumulate(since, out=since)
    return shared[since] - (start - since), before


def shared_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` values from each position of ``text`` also start elsewhere in it.

    Equal beginnings are neighbours in the suffix array, so the common prefixes with the neighbours decide.
    """
    prefixes, before = common_prefixes(text, suffix_array(text))
    common = np.flatnonzero(prefixes >= length)
    out = np.zeros(len(text), dtype=bool)
    out[common] = out[before[common]] = True
    return out
