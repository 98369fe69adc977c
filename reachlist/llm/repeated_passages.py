"""Passages that occur more than once in a corpus, removed word by word, found from fixed blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlist.llm.places import (
    COMMON,
    PACKED,
    SHARD_PLACES,
    common_prints,
    pack,
    runs_of,
    shard_of,
    shared_places,
    text_bytes,
)
from reachlist.llm.text_arrays import Words, least_of, mixed, pieces
from reachlist.session import materialize

BYTES_A_WORD = 6


def _places(rows: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the texts, and for each word its text and its place there."""
    words = Words(rows.column("text"))
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(counts)), counts)
    return words, owner, np.arange(len(owner)) - words.first[owner]


def _probes(block: int, shards: int):
    """Every rolling window of ``block`` words; those that start at a multiple of it are the index."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            words, owner, at = _places(rows)
            windows, inside = words.windows(block)
            start = np.flatnonzero(inside)
            yield pack(rows.column("row").to_numpy(), owner[start], at[start], windows[start], shards, np.uint32,
                       asks=at[start] % block == 0)
    return probe


def _around(length: int, block: int, shards: int, probed: int, common: np.ndarray):
    """Every window of ``length`` words that holds a hit."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches, having="runs"):
            words, owner, at = _places(rows)
            windows, inside = words.windows(length)
            start = np.flatnonzero(inside & _covered(rows, words, block - length, 1)[:len(inside)])
            least = least_of(words.windows(block)[0], length - block + 1)[start]
            # Dealt by their least block, successive windows mostly go to one shard.  A very common block would
            # overfill it, so its windows are dealt by their own hash.
            known = np.isin(shard_of(least, probed).astype(np.uint64) << np.uint64(32) | least & np.uint64(0xFFFFFFFF), common)
            yield pack(rows.column("row").to_numpy(), owner[start], at[start], windows[start], shards,
                       by=mixed(np.where(known, windows[start], least)))
    return extend


def _covered(rows: pa.RecordBatch, words: Words, before: int, after: int) -> np.ndarray:
    """Words from ``before`` to ``after`` (not included) of a place in ``runs``, as a mask over all words."""
    owner, start, end = runs_of(rows)
    first, last = words.first[owner], words.first[owner + 1]
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, np.clip(start + first + before, first, last), 1)
    np.add.at(change, np.clip(end - 1 + first + after, first, last), -1)
    return np.cumsum(change)[:-1] > 0


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            words = Words(rows.column("text"))
            keep = ~_covered(rows, words, 0, length)
            counts = np.diff(words.first)
            removed = counts - np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
            kept = []
            for i, text in enumerate(rows.column("text").cast(pa.binary()).to_pylist()):
                own = (text or b"").split()
                if removed[i]:
                    own = [own[k] for k in np.flatnonzero(keep[words.first[i]:words.first[i + 1]])]
                kept.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])
    return cut


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Documents (``doc_id, text``) without the words of passages that occur more than once.

    Returns ``doc_id, n_words, n_removed, kept``: the words of the text, those removed, and the others joined
    by one space.  A word goes when a window of ``length`` words around it also starts anywhere else, in
    another document or the same one.  All windows are judged on the texts as they came.  Words are
    taken as they are, split at ASCII white space.  A null text has no words.  Rows that repeat an id, or have
    none, are documents of their own.  Other columns are ignored.

    Each text's non-overlapping blocks of half that length are the index, and every rolling window of a block's
    length probes it.  A repeated window always holds a whole block of its own text, so the blocks that another
    place has too are the hits.  Windows around hits are then confirmed in full, and neighbours among them join
    to the longest repeats.
    """
    block = (length + 1) // 2
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")
    places = text_bytes(documents) / BYTES_A_WORD
    shards = int(places / SHARD_PLACES) + 1
    hits = materialize(shared_places(texts.mapInArrow(_probes(block, shards), PACKED), np.uint32,
                                     max(SHARD_PLACES / block, places / COMMON)))
    # Only left joins follow: an inner one would filter the texts first and so deal them out anew.
    texts = texts.repartition("row")
    around = texts.join(hits, "row", "left").mapInArrow(_around(length, block, shards, shards, common_prints(hits)), PACKED)
    return texts.join(shared_places(around), "row", "left").mapInArrow(
        _cut(length), "doc_id long, n_words long, n_removed long, kept string")
