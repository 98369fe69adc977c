"""Byte strings that occur more than once in a corpus, removed by suffix arrays of bounded shards."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlist.llm.places import (
    COMMON,
    PACKED,
    RUNS,
    SHARD_PLACES,
    common_prints,
    joined_runs,
    pack,
    run_table,
    runs_of,
    shared_places,
    text_bytes,
)
from reachlist.llm.suffix_arrays import shared_starts
from reachlist.llm.text_arrays import Hashed, joined, least_of, mixed, pieces
from reachlist.session import materialize

#: Text in a shard and in a piece: the arrays over it take about a hundred times as much memory.
SHARD_BYTES = PIECE_BYTES = 1 << 20


class _Anchored:
    """Windows of ``length`` bytes of some texts, grouped by the anchor that each holds.

    A window's anchor is the part of half its length with the least hash, so equal windows have equal
    anchors wherever they are.  The windows of one anchor start at ``first`` to ``last``.
    """

    def __init__(self, rows: pa.RecordBatch, length: int) -> None:
        self.data, self.offsets = joined(rows.column("text"))
        self.bytes = Hashed(self.data.astype(np.uint64) + np.uint64(1))
        part = length // 2
        self.parts = self.bytes.every(part)
        starts = np.maximum(np.diff(self.offsets) - length, 0)  # the line feed after a text is not part of it
        self.owner = np.repeat(np.arange(len(rows)), starts)
        start = np.arange(len(self.owner)) - np.repeat(np.cumsum(starts) - starts, starts) + self.offsets[self.owner]
        if len(start):
            keys = (self.parts & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(self.parts), dtype=np.uint64)
            anchors = (least_of(keys, length - part + 1)[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            turns = np.flatnonzero(np.diff(anchors, prepend=-1))
            self.anchor, self.first, self.last = anchors[turns], start[turns], start[np.append(turns[1:], len(start)) - 1]
            self.owner = self.owner[turns]
        else:
            self.anchor = self.first = self.last = start


def _anchors(length: int, shards: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, limit=PIECE_BYTES):
            found = _Anchored(rows, length)
            # Of equal stretches in a piece only one is sent later, so only one weighs.
            weights = np.zeros(len(found.anchor), dtype=np.int64)
            weights[np.unique(found.bytes.between(found.first, found.last + length), return_index=True)[1]] = 1
            yield pack(rows.column("row").to_numpy(), found.owner, found.anchor - found.offsets[found.owner],
                       found.parts[found.anchor], shards, weights=weights)
    return find


def _shared(rows: pa.RecordBatch, length: int, common: np.ndarray, among: bool) -> tuple[_Anchored, np.ndarray]:
    """The windows of some texts, and which of their anchors are shared and ``among`` the common ones or not."""
    found = _Anchored(rows, length)
    owner, first, last = runs_of(rows)
    change = np.zeros(len(found.data) + 1, dtype=np.int64)
    np.add.at(change, first + found.offsets[owner], 1)
    np.add.at(change, last + found.offsets[owner], -1)
    shared = np.flatnonzero(np.cumsum(change)[found.anchor] > 0)
    return found, shared[np.isin(found.parts[found.anchor[shared]], common) == among]


def _stretches(length: int, shards: int, common: np.ndarray):
    """Text around every shared anchor but the ``common`` ones, with all its windows; of equal stretches in a piece only the first has it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, limit=PIECE_BYTES, having="runs"):
            found, shared = _shared(rows, length, common, among=False)
            first, last, anchor = found.first[shared], found.last[shared], found.anchor[shared]
            _, kept, which, copies = np.unique(found.bytes.between(first, last + length), return_index=True,
                                               return_inverse=True, return_counts=True)
            texts: list[bytes | None] = [None] * len(shared)
            for i in kept:
                texts[i] = found.data[first[i]:last[i] + length].tobytes()
            ids = rows.column("row").to_numpy()[found.owner[shared]]
            by = np.where(np.isin(np.arange(len(shared)), kept), found.parts[anchor], mixed(ids.view(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array((by % np.uint64(shards)).astype(np.int32)), pa.array(ids),
                 pa.array((first - found.offsets[found.owner[shared]]).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)), pa.array(copies[which] > 1), pa.array(texts, pa.binary())],
                ["shard", "row", "start", "windows", "shared", "stretch"])
    return cut


def _windows(length: int, shards: int, common: np.ndarray):
    """Every window of the ``common`` anchors, by the hash of all its bytes."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, limit=PIECE_BYTES, having="runs"):
            found, shared = _shared(rows, length, common, among=True)
            counts = found.last[shared] - found.first[shared] + 1
            start = np.arange(counts.sum()) + np.repeat(found.first[shared] - np.cumsum(counts) + counts, counts)
            owner = np.repeat(found.owner[shared], counts)
            yield pack(rows.column("row").to_numpy(), owner, start - found.offsets[owner],
                       found.bytes.between(start, start + length), shards)
    return deal


def _sort(length: int):
    def sort(rows: pa.Table) -> pa.Table:
        """Runs of shared window starts in a shard's stretches."""
        ids, start, windows, shared = (rows.column(c).to_numpy() for c in ("row", "start", "windows", "shared"))
        different: dict[bytes, list[int]] = {}
        for i, text in enumerate(rows.column("stretch").to_pylist()):
            if text is not None:
                different.setdefault(text, []).append(i)
        whole = np.frombuffer(b"".join(different), dtype=np.uint8).astype(np.int64) + 2
        ends = np.cumsum([len(text) for text in different], dtype=np.int64)
        text = np.append(np.insert(whole, ends, 1), 0)  # 1 ends a stretch, 0 the shard
        found = shared_starts(text, length) if different else np.zeros(1, dtype=bool)
        out = [np.column_stack([ids, start, start + windows])[shared]]
        offset = 0
        for text, owners in different.items():
            n = len(text) - length + 1
            if len(owners) > 1:
                runs = np.array([[0, n]])
            else:
                change = np.flatnonzero(np.diff(found[offset:offset + n], prepend=False, append=False))
                runs = change.reshape(-1, 2)
            for i in owners if len(runs) else ():
                if shared[i]:
                    continue
                out.append(np.column_stack([np.full(len(runs), ids[i]), runs + start[i]]))
            offset += len(text) + 1
        return run_table(*joined_runs(*np.concatenate(out).T.astype(np.int64)))
    return sort


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            n_bytes, n_removed, n_spans, kept = [], [], [], []
            for text, runs in zip(rows.column("text").cast(pa.binary()).to_pylist(), rows.column("runs").to_pylist(), strict=True):
                text, last, spans, parts, removed = text or b"", 0, 0, [], 0
                for run in sorted(runs or ()):
                    first, end = run >> 32, min((run & 0xFFFFFFFF) + length - 1, len(text))
                    if first > last or not spans:
                        parts.append(text[last:first])
                        spans += 1
                        last = first
                    removed += max(0, end - last)
                    last = max(last, end)
                parts.append(text[last:])
                n_bytes.append(len(text))
                n_removed.append(removed)
                n_spans.append(spans)
                kept.append(b"".join(parts))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return remove


def remove_repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """Documents (``doc_id, text``) without the bytes of strings that occur more than once.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: the text's UTF-8 bytes, those removed, the runs they
    form, and the rest as binary (a removed run may begin or end within a character).  A byte goes when a string of
    ``length`` bytes around it also starts anywhere else, in another document or the same one.  Strings never
    cross documents and are judged on the texts as they came.  A null text is empty.  Rows that repeat an id, or
    have none, are documents of their own.  Other columns are ignored.

    Every window is grouped by its anchor (see `_Anchored`).  Windows whose anchor occurs once cannot repeat.
    The text around the others is dealt out by anchor, so equal windows meet in one shard, whose suffix
    array finds them.  Equal stretches of text are sorted once.  An anchor with more text around it than a
    shard holds, as in a footer of very many documents, has its windows dealt out by their own hash instead.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")
    size = text_bytes(documents)
    shards = math.ceil(size / SHARD_BYTES) + 1
    places = int(size / (length / 16) / SHARD_PLACES) + 1
    anchored = materialize(shared_places(texts.mapInArrow(_anchors(length, places), PACKED),
                                         common=max(SHARD_BYTES / (1.5 * length), size / COMMON)))
    common = common_prints(anchored)
    # Only left joins follow: an inner one would filter the texts first and so deal them out anew.
    texts = texts.repartition("row")
    around = texts.join(anchored, "row", "left")
    found = around.mapInArrow(
        _stretches(length, shards, common), "shard int, row long, start int, windows int, shared boolean, stretch binary",
    ).groupBy("shard").applyInArrow(_sort(length), RUNS)
    if len(common):
        found = found.unionByName(shared_places(around.mapInArrow(_windows(length, shards, common), PACKED)))
    runs = found.groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    return texts.join(runs, "row", "left").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
