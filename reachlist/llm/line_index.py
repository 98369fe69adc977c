"""Repeated lines: exact reference tables behind sharded cuckoo filters, for corpora that change."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlist.llm.cuckoo import CuckooFilter
from reachlist.llm.cells import apart
from reachlist.llm.text_arrays import pieces
from reachlist.session import materialize

_BLANK = b" \t\n\v\f\r"
GROUP_KEYS = 1_000_000


def line_key(line: bytes, least: int) -> bytes | None:
    """Digest of a line without outer white space, A-Z as a-z; None if it has fewer than ``least`` characters."""
    line = line.strip(_BLANK)
    if len(line) < least or (len(line) < 4 * least and len(line.decode()) < least):
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def _references(least: int, shards: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            ids, keys = [], []
            for i, text in enumerate(rows.column("text").cast(pa.binary()).to_pylist()):
                own = {line_key(line, least) for line in (text or b"").split(b"\n")} - {None}
                keys += own
                ids += [i] * len(own)
            hashes = np.frombuffer(b"".join(keys), dtype=np.uint64)[::2]
            yield pa.RecordBatch.from_arrays(
                [pa.array((hashes % np.uint64(shards)).astype(np.int32)), pa.array(keys, pa.binary()),
                 rows.column("doc_id").take(pa.array(ids, pa.int64()))], ["shard", "key", "doc_id"])
    return read


def _hashes(rows: pa.Table) -> np.ndarray:
    """Filter hashes: the second half of each key, as the first half chose the shard."""
    return np.frombuffer(b"".join(rows.column("key").to_pylist()), dtype=np.uint64)[1::2]


def _update(filters: pa.Table, changes: pa.Table) -> pa.Table:
    shard = (filters if len(filters) else changes).column("shard")[0].as_py()
    held = CuckooFilter.from_bytes(filters.column("filter")[0].as_py() if len(filters) else None)
    added = changes.column("added").to_numpy()
    held.delete(_hashes(changes.filter(pa.array(~added))))
    held.add(_hashes(changes.filter(pa.array(added))))
    return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([held.to_bytes()], pa.binary())})


def _probe(references: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(filters) or not len(references):
        return references.select(["key", "doc_id"]).slice(0, 0)
    held = CuckooFilter.from_bytes(filters.column("filter")[0].as_py())
    return references.select(["key", "doc_id"]).filter(pa.array(held.contains(_hashes(references))))


def _cut(least: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            n_lines, n_dropped, kept = [], [], []
            for text, keys in zip(rows.column("text").cast(pa.binary()).to_pylist(), rows.column("keys").to_pylist(), strict=True):
                lines = (text or b"").split(b"\n")
                drop = set(keys or ())
                left = [line for line in lines if line_key(line, least) not in drop] if drop else lines
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(left))
                kept.append(b"\n".join(left))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept"])
    return cut


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which lines, and a filter a shard over the lines that several documents hold.

    ``references`` has one row for a line's key and a document; counting them gives exact reference counts.
    ``filters`` has the keys that two documents or more refer to.  Most lines of a document are its own, and the
    filter settles these without a look at the counts.  Adding documents puts keys into the filters when
    they get their second reference; removing documents takes them out with the last but one, so an index after a
    removal equals one that never had those documents.  Both tables can be stored and read again.
    """

    references: DataFrame
    filters: DataFrame
    shards: int
    least: int = 10

    @classmethod
    def empty(cls, spark, shards: int, least: int = 10) -> LineIndex:
        return cls(spark.createDataFrame([], "shard int, key binary, doc_id long"),
                   spark.createDataFrame([], "shard int, filter binary"), shards, least)

    def _changed(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        """The index with other references, of which only the keys ``touched`` differ."""
        keys = touched.select("shard", "key").distinct()

        def repeated(rows: DataFrame) -> DataFrame:
            # Counted first: a line of very many documents is one row when it meets the keys.
            return rows.groupBy("shard", "key").count().where("count > 1").drop("count").join(keys, ["shard", "key"], "left_semi")

        before, after = repeated(self.references), repeated(references)
        changes = after.join(before, ["shard", "key"], "left_anti").withColumn("added", F.lit(True)).union(
            before.join(after, ["shard", "key"], "left_anti").withColumn("added", F.lit(False)))
        filters = self.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_update, "shard int, filter binary")
        return LineIndex(references, materialize(filters), self.shards, self.least)

    def add(self, documents: DataFrame) -> LineIndex:
        """The index with ``documents (doc_id, text)`` as well; ids that it has already gain lines."""
        new = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _references(self.least, self.shards), "shard int, key binary, doc_id long")
        new = materialize(new.distinct())
        old = self.references.join(new, ["shard", "key", "doc_id"], "left_anti")
        return self._changed(materialize(old.unionByName(new)), new)

    def remove(self, documents: DataFrame) -> LineIndex:
        """The index without the documents in ``documents (doc_id)``."""
        gone = self.references.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        left = self.references.join(documents.select("doc_id").distinct(), "doc_id", "left_anti")
        return self._changed(materialize(left.select("shard", "key", "doc_id")), gone)

    def clean(self, documents: DataFrame) -> DataFrame:
        """Indexed documents without the lines that an indexed document of smaller id has too.

        Returns ``doc_id, n_lines, n_dropped, kept`` for every row of ``documents (doc_id, text)``.
        """
        # A line that very many documents share fills its shard; such a shard is probed in several groups.
        groups = self.references.groupBy("shard").count().select("shard", F.ceil(F.col("count") / GROUP_KEYS).cast("int").alias("groups"))
        groups = F.broadcast(groups)  # one row for 32 MB of text
        dealt = self.references.join(groups, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), "groups"))
        filters = self.filters.join(groups, "shard").withColumn("part", F.explode(F.expr("sequence(0L, groups - 1L)")))
        maybe = dealt.drop("groups").groupBy("shard", "part").cogroup(filters.drop("groups").groupBy("shard", "part")).applyInArrow(
            _probe, "key binary, doc_id long")
        maybe = materialize(maybe)
        counts = maybe.groupBy("key", apart("key")).agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
        drops = maybe.join(counts, "key").where("doc_id != first").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
        return documents.select(F.col("doc_id").cast("long"), "text").join(drops, "doc_id", "left").mapInArrow(
            _cut(self.least), "doc_id long, n_lines long, n_dropped long, kept string")


def remove_repeated_lines(documents: DataFrame, least: int = 10) -> DataFrame:
    """Documents (``doc_id, text``) without the lines that a document of smaller id has too.

    Returns ``doc_id, n_lines, n_dropped, kept``: lines of the text, those dropped, and the rest joined by line
    feeds.  Lines are compared without outer ASCII white space and with A-Z as a-z; those of
    fewer than ``least`` characters always stay.  A null or empty text is one empty line.  Rows that repeat an id are
    one document.  Other columns are ignored.
    """
    n = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    index = LineIndex.empty(documents.sparkSession, n // (32 << 20) + 1, least)
    return index.add(documents).clean(documents)
