"""Places in documents that share a fingerprint with another place, found shard by shard.

A place is a document's row key and a position in it.  Fingerprints travel packed, one row for a piece of
text and a shard, and each at most once a piece.  Places that share theirs within a piece are settled on the
spot and travel apart, so a passage that very many documents share stays small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_PLACES = 2_000_000
#: Very common fingerprints that are sent to all tasks: so many at most.
COMMON = 4_000_000
PACKED = "shard int, docs binary, counts binary, low binary, high binary, ends binary, times binary, prints binary"
RUNS = "row long, runs array<long>"
_BLOB = {"docs": np.int64, "counts": np.int32, "low": np.uint16, "high": np.uint16, "ends": np.int32, "times": np.uint16}


def text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0


def shard_of(prints: np.ndarray, shards: int) -> np.ndarray:
    return ((prints >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def joined_runs(ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ``first`` to ``last`` (not included) in order, those that touch joined; the runs must not overlap."""
    order = np.lexsort((first, ids))
    ids, first, last = ids[order], first[order], last[order]
    fresh = np.ones(len(ids), dtype=bool)
    fresh[1:] = (ids[1:] != ids[:-1]) | (first[1:] != last[:-1])
    starts = np.flatnonzero(fresh)
    return ids[starts], first[starts], last[np.append(starts[1:], len(ids))[:len(starts)] - 1]


def run_table(ids: np.ndarray, first: np.ndarray, last: np.ndarray, common: np.ndarray | None = None) -> pa.Table:
    """One row for each id with its runs, each as ``first << 32 | last``; the row without an id has ``common``."""
    order = np.argsort(ids, kind="stable")
    ids, runs = ids[order], (first.astype(np.int64) << 32 | last)[order]
    turns = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])[:len(ids)])
    offsets, owners = np.append(turns, len(ids)), pa.array(ids[turns], pa.int64())
    if common is not None and len(common):
        owners = pa.concat_arrays([owners, pa.nulls(1, pa.int64())])
        offsets, runs = np.append(offsets, len(runs) + len(common)), np.concatenate([runs, common.view(np.int64)])
    return pa.table({"row": owners, "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(runs, pa.int64()))})


def runs_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, first place and last place (not included) of every run in the column ``runs``."""
    runs = rows.column("runs")
    owner = np.repeat(np.arange(len(rows)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    values = runs.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return owner, values >> 32, values & 0xFFFFFFFF


def pack(ids: np.ndarray, owner: np.ndarray, at: np.ndarray, prints: np.ndarray, shards: int, width: type = np.uint64,
         asks: np.ndarray | None = None, weights: np.ndarray | None = None, by: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows for the places ``at`` of the texts ``ids[owner]``, of which those that ``asks`` want an answer.

    ``width`` is the type that fingerprints are cut to within a shard.  ``weights`` count towards what makes a
    fingerprint common, in place of 1 a place.  ``by`` chooses the shard in place of the fingerprint; it must
    be equal where fingerprints are.
    """
    order = np.argsort(prints, kind="stable")
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = prints[order][1:] != prints[order][:-1]
    group, lead = np.cumsum(fresh) - 1, order[fresh]
    n = np.bincount(group, minlength=len(lead))
    times = n if weights is None else np.bincount(group, weights[order], len(lead))
    asks = np.ones(len(order), dtype=bool) if asks is None else asks
    columns: dict[str, list] = {name: [] for name in ("shard", *_BLOB, "prints")}

    def send(shard: int, places: np.ndarray, **blobs: np.ndarray) -> None:
        blobs.setdefault("low", at[places])
        turns = np.concatenate([[0], np.flatnonzero(np.diff(owner[places])) + 1, [len(places)]]) if len(places) else np.zeros(1, np.int64)
        blobs |= {"docs": ids[owner[places][turns[:-1]]], "counts": np.diff(turns), "high": blobs["low"] >> 16}
        columns["shard"].append(shard)
        columns["prints"].append(blobs.pop("prints", order[:0]).astype(width).tobytes())
        for name, kind in _BLOB.items():
            columns[name].append(blobs[name].astype(kind).tobytes() if name in blobs else b"")

    # In each shard, fingerprints that one asking place has come first, in the order of their places.
    other = (n > 1) | ~asks[lead]
    key = np.sort((shard_of((prints if by is None else by)[lead], shards) << 1 | other) << 32 | np.arange(len(lead)))
    found = key & 0xFFFFFFFF
    single = (key >> 32 & 1) == 0
    cuts = np.flatnonzero(np.diff(key >> 33)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(key)], strict=True) if len(key) else ():
        own = found[a:b]
        alone = int(np.count_nonzero(single[a:b]))
        own = np.concatenate([own[:alone][np.argsort(lead[own[:alone]])], own[alone:]])
        send(int(key[a] >> 33), lead[own[:alone]], prints=prints[lead[own]], times=np.minimum(times[own], 65_535))
    settled = np.sort(order[(n[group] > 1) & asks[order]])
    if len(settled):
        fresh = np.flatnonzero(np.concatenate([[True], (np.diff(owner[settled]) != 0) | (np.diff(at[settled]) != 1)]))
        last = settled[np.append(fresh[1:], len(settled)) - 1]
        send(int(ids[owner[settled[0]]] % shards), settled[fresh], ends=at[last] + 1)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns["shard"], pa.int32()), *(pa.array(columns[c], pa.binary()) for c in (*_BLOB, "prints"))],
        ["shard", *_BLOB, "prints"])


def _match(width: type, common: float):
    def match(rows: pa.Table) -> pa.Table:
        blobs = {c: rows.column(c).to_pylist() for c in (*_BLOB, "prints")}
        flat = {c: np.frombuffer(b"".join(blobs[c]), kind) for c, kind in (*_BLOB.items(), ("prints", width))}
        held = np.array([len(b) // 2 for b in blobs["low"]])
        sent = np.array([len(b) // np.dtype(width).itemsize for b in blobs["prints"]])
        order = np.argsort(flat["prints"], kind="stable")
        ordered = flat["prints"][order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
        total = np.add.reduceat(flat["times"][order], starts, dtype=np.int64) if len(starts) else starts
        often = np.zeros(len(order), dtype=np.int64)
        often[order] = np.repeat(total, np.diff(np.append(starts, len(order))))
        ids, first = np.repeat(flat["docs"], flat["counts"]), flat["low"].astype(np.int64) | flat["high"].astype(np.int64) << 16
        settled = np.repeat(sent == 0, held)
        place = np.arange(len(first)) + np.repeat(np.cumsum(sent) - sent - np.cumsum(held) + held, held)
        hit = np.flatnonzero(~settled)
        hit = hit[often[place[hit]] > 1]
        found = joined_runs(ids[hit], first[hit], first[hit] + 1)
        known = ids[settled], first[settled], flat["ends"].astype(np.int64)
        keys = ordered[starts[total > common]].astype(np.uint64)
        if width is np.uint32:
            keys |= np.uint64(rows.column("shard")[0].as_py()) << np.uint64(32)
        return run_table(*(np.concatenate(c) for c in zip(found, known, strict=True)), keys)
    return match


def shared_places(packed: DataFrame, width: type = np.uint64, common: float = math.inf) -> DataFrame:
    """``row, runs``: the asking places of each text whose fingerprint another place has too, as runs.

    The row without a key lists fingerprints that weigh more than ``common`` (of 32 bits: behind their shard).
    """
    found = packed.groupBy("shard").applyInArrow(_match(width, common), RUNS)
    return found.groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def common_prints(hits: DataFrame) -> np.ndarray:
    """The very common fingerprints that `shared_places` found, sorted."""
    row = hits.where("row is null").first()
    return np.sort(np.array(row["runs"] if row else [], dtype=np.int64).view(np.uint64))
