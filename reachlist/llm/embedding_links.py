"""Near-duplicate embeddings: random-hyperplane sign hashing, exact cosines, components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlist.llm.cells import deal, runs
from reachlist.llm.components import components
from reachlist.session import materialize

CELL_VECTORS = 4_000
BUCKET_VECTORS = 64
MISSED = 1e-5


def sign_tables(vectors: int, cosine: float) -> tuple[int, int]:
    """Signs a table and tables, so that buckets stay small and a link at ``cosine`` is hardly missed."""
    signs = min(30, max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET_VECTORS + 1))))
    alike = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(MISSED) / math.log1p(-alike))


def _signs(signs: int, tables: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for rows in batches:
            vectors = rows.column("embedding")
            values, ends = vectors.flatten().to_numpy().astype(np.float64), np.cumsum(pa.compute.list_value_length(vectors))
            buckets = np.zeros((len(rows), tables), dtype=np.int32)
            lengths = np.diff(ends, prepend=0)
            for size in np.unique(lengths):
                if size not in planes:
                    planes[size] = np.random.default_rng(7).standard_normal((size, signs * tables))
                own = np.flatnonzero(lengths == size)
                block = values[(ends[own] - size)[:, None] + np.arange(size)]
                block = block / np.abs(block).max(axis=1, keepdims=True)
                up = (block @ planes[size] > 0).reshape(len(own), tables, signs)
                buckets[own] = up @ (1 << np.arange(signs))
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(rows) + 1) * tables, pa.int32()), pa.array(buckets.ravel()))],
                ["vec_id", "buckets"])
    return sign


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions over links ``a, b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cosine: float):
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, blocks, tables, copies, cells = (
            rows.column(c).to_numpy() for c in ("vec_id", "block", "table", "copies", "cell"))
        vectors, buckets = (rows.column(c).combine_chunks() for c in ("embedding", "buckets"))
        buckets = buckets.flatten().to_numpy().reshape(len(ids), -1)
        values, offsets = vectors.values.to_numpy(), vectors.offsets.to_numpy()
        found = []
        for part in runs(cells):
            x = np.stack([values[offsets[i]:offsets[i + 1]] for i in part]).astype(np.float64)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            crossing = blocks[part].min() != blocks[part].max()
            links, a, b = np.zeros(len(part), dtype=np.int64), [], []
            for start in range(0, len(part), 256):
                i, j = np.nonzero(x[start:start + 256] @ x.T >= cosine)
                i += start
                keep = i < j
                if crossing:
                    keep &= blocks[part[i]] != blocks[part[j]]
                i, j = i[keep], j[keep]
                for chunk in range(0, len(i), 100_000):  # a pair counts in the first table that it shares
                    p, q = i[chunk:chunk + 100_000], j[chunk:chunk + 100_000]
                    first = (buckets[part[p]] == buckets[part[q]]).argmax(axis=1) == tables[part[0]]
                    p, q = p[first], q[first]
                    links += np.bincount(p, copies[part[q]], len(part)).astype(np.int64)
                    links += np.bincount(q, copies[part[p]], len(part)).astype(np.int64)
                    a.append(p)
                    b.append(q)
            linked = np.flatnonzero(links)
            if len(linked):
                root = _spanning(len(part), np.concatenate(a), np.concatenate(b))
                found.append((ids[part[linked]], links[linked], ids[part[root[linked]]]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("a", "n", "b"), columns, strict=True)))
    return compare


def embedding_links(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links between vectors of equal label (``vec_id, embedding, label``) by exact cosine.

    Returns ``vec_id, n_links, component_id, kept`` for every vector: how many others have a
    cosine of at least ``cosine`` with it, the smallest ``vec_id`` reachable over links, and
    whether that is the vector itself.  Vectors that are null, empty, zero or hold a null or
    non-finite component, and rows without a label, link with nothing; nor do vectors of unequal
    length.  Other columns are ignored.

    Equal vectors form one class with a count.  Candidates share a bucket in one of several tables
    of hyperplane signs; large buckets are compared block by block.  Pairs are counted where they
    are found and never written out.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = rows.where(F.expr(
        "label is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    classes = materialize(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signs, tables = sign_tables(largest, cosine)
    signed = classes.mapInArrow(_signs(signs, tables), "vec_id long, buckets array<int>")
    vectors = materialize(classes.join(signed, "vec_id"))
    members = vectors.select("vec_id", "label", F.size("embedding").alias("length"), F.posexplode("buckets").alias("table", "bucket"))
    members = members.select("vec_id", "table", F.xxhash64("label", "length", "table", "bucket").alias("group"), F.lit(1).alias("one"))
    dealt = deal(members, "group", "vec_id", "one", CELL_VECTORS).join(vectors, "vec_id")
    found = materialize(dealt.groupBy("task").applyInArrow(_compare(cosine), "a long, n long, b long"))
    counts = found.groupBy("a").agg(F.sum("n").alias("links"))
    joined = components(found.select("a", "b"))
    classes = (
        classes.join(counts, F.col("a") == F.col("vec_id"), "left").join(joined, F.col("node") == F.col("vec_id"), "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id")))
    # Rows that no class takes have no usable vector, so each row meets one class at most, repeated ids included.
    out = rows.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))
