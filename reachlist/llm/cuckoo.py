"""A cuckoo filter over 64-bit hashes that adds, finds and deletes whole arrays at once."""

from __future__ import annotations

import numpy as np

from reachlist.llm.text_arrays import mixed

_SLOTS, _KICKS, _FULL = 4, 200, 0.8


class CuckooFilter:
    """Membership with 16-bit fingerprints: never misses what was added, rarely finds what was not.

    Each hash has two buckets of four slots.  When a table is nearly full, a larger one takes what
    follows.  Delete only what was added; a hash added twice is kept twice.
    """

    def __init__(self, tables: list[np.ndarray] | None = None) -> None:
        self.tables = tables or []

    @staticmethod
    def _other(table: np.ndarray, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(mark) & np.uint64(len(table) - 1)).astype(np.int64)

    def _buckets(self, table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        bucket = (hashes & np.uint64(len(table) - 1)).astype(np.int64)
        return mark, bucket, self._other(table, bucket, mark)

    @staticmethod
    def _place(table: np.ndarray, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """Put marks into free slots; returns those that found none."""
        order = np.argsort(bucket, kind="stable")
        starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
        free = np.argsort(table[bucket[order]] != 0, axis=1, kind="stable")
        fits = rank < (table[bucket[order]] == 0).sum(axis=1)
        table[bucket[order[fits]], free[fits, rank[fits]]] = mark[order[fits]]
        return order[~fits]

    def add(self, hashes: np.ndarray) -> None:
        table = self.tables[-1] if self.tables else self._grow(len(hashes))
        if np.count_nonzero(table) + len(hashes) > _FULL * table.size:
            table = self._grow(max(len(hashes), 2 * np.count_nonzero(table)))
        mark, bucket, other = self._buckets(table, hashes)
        rest = self._place(table, bucket, mark)
        rest = rest[self._place(table, other[rest], mark[rest])]
        mark, bucket = mark[rest], bucket[rest]
        for kick in range(_KICKS):
            if not len(mark):
                return
            # One mark a bucket takes the place of another, which moves on to its other bucket.
            _, first = np.unique(bucket, return_index=True)
            slot = kick % _SLOTS
            mark[first], table[bucket[first], slot] = table[bucket[first], slot], mark[first]
            bucket[first] = self._other(table, bucket[first], mark[first])
            rest = self._place(table, bucket, mark)
            mark, bucket = mark[rest], bucket[rest]
        homeless = np.minimum(bucket, self._other(table, bucket, mark)).astype(np.uint64) | mark.astype(np.uint64) << np.uint64(48)
        # Only a hash added more often than its buckets have slots is left; it gets buckets of its own width.
        spill = np.zeros((len(table), max(_SLOTS, int(np.bincount(homeless.view(np.int64) & (len(table) - 1)).max()))), dtype=np.uint16)
        self._place(spill, (homeless & np.uint64(len(table) - 1)).astype(np.int64), mark)
        self.tables.insert(0, spill)

    def _grow(self, n: int) -> np.ndarray:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(n, 1) / _SLOTS / _FULL))))
        self.tables.append(np.zeros((buckets, _SLOTS), dtype=np.uint16))
        return self.tables[-1]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), dtype=bool)
        for table in self.tables:
            mark, bucket, other = self._buckets(table, hashes)
            found |= (table[bucket] == mark[:, None]).any(axis=1) | (table[other] == mark[:, None]).any(axis=1)
        return found

    def delete(self, hashes: np.ndarray) -> None:
        left = np.arange(len(hashes))
        for table in self.tables:
            for which in (1, 2):
                found = self._buckets(table, hashes[left])
                mark, bucket = found[0], found[which]
                held = table[bucket] == mark[:, None]
                hit = held.any(axis=1)
                table[bucket[hit], held[hit].argmax(axis=1)] = 0
                left = left[~hit]

    def to_bytes(self) -> bytes:
        shapes = np.array([len(self.tables), *(n for t in self.tables for n in t.shape)], dtype=np.int64)
        return shapes.tobytes() + b"".join(t.tobytes() for t in self.tables)

    @classmethod
    def from_bytes(cls, data: bytes | None) -> CuckooFilter:
        if not data:
            return cls()
        count = int(np.frombuffer(data, np.int64, 1)[0])
        shapes, offset, tables = np.frombuffer(data, np.int64, 2 * count, 8).reshape(-1, 2), 8 * (1 + 2 * count), []
        for rows, slots in shapes.tolist():
            tables.append(np.frombuffer(data, np.uint16, rows * slots, offset).reshape(rows, slots).copy())
            offset += 2 * rows * slots
        return cls(tables)
