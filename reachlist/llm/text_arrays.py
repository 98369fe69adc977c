"""Words and word windows of many texts at once, as NumPy arrays of 64-bit hashes.

A batch of texts is treated as one run of bytes.  Hashes of words and of windows come from
prefix sums of a polynomial hash, so each costs the same whatever its length.  Texts are taken
as UTF-8; a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
#: Hashes are polynomials modulo this prime.  Modulo a power of two, long patterned texts would collide.
_PRIME = (1 << 61) - 1
_BASE = 0x1E3779B97F4A7C15
_STRETCH = 1 << 15
_POWERS: dict[int, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    out = values.astype(np.uint64, copy=True)
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


def _residue(values: np.ndarray) -> np.ndarray:
    out = (values & np.uint64(_PRIME)) + (values >> np.uint64(61))
    return np.minimum(out, out - np.uint64(_PRIME))  # an unsigned difference below 0 is very large


def _times(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Products of residues, a stretch at a time, so that what lies between stays small."""
    if len(a) <= _STRETCH:
        return _product(a, b)
    out = np.empty(len(a), dtype=np.uint64)
    for start in range(0, len(a), _STRETCH):
        part = slice(start, start + _STRETCH)
        out[part] = _product(a[part], b[part] if np.ndim(b) else b)
    return out


def _product(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Products of residues, from halves of 31 bits."""
    half, mask = np.uint64(31), np.uint64((1 << 31) - 1)
    a1, a0, b1, b0 = a >> half, a & mask, b >> half, b & mask
    middle = a0 * b1 + a1 * b0
    return _residue((a1 * b1 << np.uint64(1)) + (middle >> np.uint64(30)) + ((middle & (mask >> np.uint64(1))) << half) + a0 * b0)


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base, np.ones(1, dtype=np.uint64))
    while len(known) < n:
        known = np.concatenate([known, _times(known, np.uint64(pow(base, len(known), _PRIME)))])
    _POWERS[base] = known
    return known[:n]


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` successive values."""
    n = len(values)
    if n < width:
        return values[:0]
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n - width + 1], left[width - 1:n])


class Hashed:
    """Prefix sums over a sequence of 64-bit values, giving the hash of any stretch."""

    def __init__(self, values: np.ndarray) -> None:
        terms = _times(_residue(values), _powers(_BASE, len(values)))
        high, low = np.cumsum(terms >> np.uint64(31)), np.cumsum(terms & np.uint64((1 << 31) - 1))
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        self.sums[1:] = _residue(_times(_residue(high), np.uint64(1 << 31)) + _residue(low))
        self.back = _powers(pow(_BASE, -1, _PRIME), len(values) + 1)

    def _value(self, before: np.ndarray, after: np.ndarray, back: np.ndarray) -> np.ndarray:
        return mixed(_times(_residue(after + (np.uint64(_PRIME) - before)), back))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._value(self.sums[starts], self.sums[ends], self.back[starts])

    def every(self, length: int) -> np.ndarray:
        """Hash of each stretch of ``length`` values, by start."""
        n = max(len(self.sums) - length, 0)
        return self._value(self.sums[:n], self.sums[length:], self.back[:n])


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, each followed by a line feed, and the offset of each (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    whole = pc.binary_join_element_wise(texts, pa.scalar(b"", pa.large_binary()),
                                        pa.scalar(b"\n", pa.large_binary()))
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[whole.offset:whole.offset + len(whole) + 1]
    if not len(whole):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words (runs of bytes other than ASCII white space) of a batch of texts.

    ``hashes`` has one value a word, ``starts`` and ``ends`` its place in ``data``; the words of
    text ``i`` are ``first[i]`` to ``first[i + 1]``.  ``fold`` takes A-Z as a-z.  ``between`` marks the bytes that
    part words, in place of white space; a line feed must be among them.
    """

    def __init__(self, texts: pa.Array, fold: bool = False, between: np.ndarray = SPACES) -> None:
        self.data, self.offsets = joined(texts)
        space = np.ones(len(self.data) + 1, dtype=bool)
        space[1:] = between[self.data]
        turns = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = turns[::2], turns[1::2]
        self.hashes = Hashed((_FOLDED if fold else _BYTES)[self.data]).between(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every window of ``length`` words, by first word, and whether it stays in one text."""
        every = Hashed(self.hashes).every(length)
        inside = np.ones(len(every), dtype=bool)
        for back in range(1, length):
            cut = self.first[1:-1] - back
            inside[cut[(cut >= 0) & (cut < len(inside))]] = False
        return every, inside


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES, having: str | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of text, one row at least.

    ``having`` names a column that leaves out the rows where it is null.
    """
    for batch in batches:
        if having:
            batch = batch.filter(pc.is_valid(batch.column(having)))
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < len(lengths):
            before = total[start - 1] if start else 0
            end = max(int(np.searchsorted(total, before + limit, side="right")), start + 1)
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()  # a worker runs many tasks and would keep its peak
