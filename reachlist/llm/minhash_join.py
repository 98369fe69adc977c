"""Near-duplicate documents by a Hamming join of MinHash signatures.

Each document's set of word shingles gives a signature of 32 symbols of 16 bits.  Two sets of
similarity J differ in about ``32 * (1 - J)`` symbols.  The signature is cut into 8 chunks of 4
symbols; by the pigeonhole principle, signatures that differ in at most 15 symbols have a chunk
with at most one difference.  A key for every chunk and every symbol left out of it therefore
brings all such pairs together.  At similarity 0.8 a pair is missed about once in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlist.llm.cells import apart, deal, runs
from reachlist.llm.components import components
from reachlist.llm.text_arrays import Words, mixed, pieces
from reachlist.session import materialize

CHUNKS, CHUNK = 8, 4
_FACTORS = mixed(np.arange(101, 101 + CHUNKS * CHUNK, dtype=np.uint64)) | np.uint64(1)
CELL_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, one after the other, and the offset of each text's.

    A text of fewer words than ``width`` has its whole word sequence as its one shingle.
    """
    words = Words(texts, fold=True)
    windows, _ = words.windows(width)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.zeros(len(counts), dtype=np.uint64)
    for i in short:
        run = words.hashes[words.first[i]:words.first[i + 1]]
        whole[i] = mixed(np.array([hash(tuple(run.tolist())) & (2**64 - 1)], dtype=np.uint64))[0]
    sets = [np.unique(windows[a:b - width + 1]) if b - a >= width else whole[i:i + (b > a)]
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True))]
    return (np.concatenate(sets) if sets else windows[:0],
            np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64))


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            shingles, first = shingle_sets(rows.column("text"), width)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            symbols = np.zeros((len(sizes), CHUNKS * CHUNK), dtype=np.uint16)
            prints = np.zeros(len(sizes), dtype=np.uint64)
            if len(full):
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(shingles * factor, first[full])
                    symbols[full, k] = mixed(least) >> np.uint64(48)
                prints[full] = np.add.reduceat(mixed(shingles), first[full])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints.view(np.int64)),
                 pa.array([row.tobytes() for row in symbols], pa.binary())],
                ["doc_id", "n_shingles", "fingerprint", "signature"])
    return sign


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key for each chunk and symbol left out: its number and the chunk's other symbols."""
    for rows in batches:
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), dtype=np.uint16)
        chunks = signatures.reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
        ids, keys = rows.column("doc_id"), []
        for out in range(CHUNK):
            x, y, z = (chunks[:, :, i] for i in range(CHUNK) if i != out)
            number = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(out)
            keys.append(number << np.uint64(48) | x << np.uint64(32) | y << np.uint64(16) | z)
        keys = np.concatenate(keys, axis=1)
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(np.repeat(np.arange(len(ids)), keys.shape[1]))),
             pa.array(keys.ravel().view(np.int64))], ["doc_id", "key"])


def _shingles(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in pieces(batches):
            shingles, first = shingle_sets(rows.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()),
                                                                 pa.array(shingles.view(np.int64)))],
                ["doc_id", "shingles"])
    return read


def _links_within(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray],
                  percent: int) -> Iterator[tuple[int, int]]:
    """Links that join what is similar enough; links between members already joined are left out."""
    sizes = np.array([len(s) for s in sets])
    values, terms = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    holders = owners[np.argsort(terms, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(values)))])
    first = np.concatenate([[0], np.cumsum(sizes)])
    crossing = blocks.min() != blocks.max()
    root = np.arange(len(sets))
    for i in range(len(sets)):
        own = terms[first[i]:first[i + 1]]
        shared = np.zeros(len(sets), dtype=np.int64)
        step = max(1, 1_000_000 // len(sets))
        for part in (own[k:k + step] for k in range(0, len(own), step)):
            lengths = starts[part + 1] - starts[part]
            places = np.repeat(starts[part] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            shared += np.bincount(holders[places], minlength=len(sets))
        alike = (100 * shared >= percent * (sizes[i] + sizes - shared)) & (root != root[i])
        if crossing:
            alike &= blocks != blocks[i]
        for j in np.flatnonzero(alike):
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                yield ids[i], ids[j]


def _compare(percent: int):
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, blocks = (rows.column(c).to_numpy() for c in ("doc_id", "block"))
        shingles = rows.column("shingles").combine_chunks()
        values, offsets = shingles.values.to_numpy(), shingles.offsets.to_numpy()
        links = [link for part in runs(rows.column("cell").to_numpy())
                 for link in _links_within(ids[part], blocks[part],
                                           [values[offsets[i]:offsets[i + 1]] for i in part], percent)]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return compare


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (``doc_id, text``) linked by shared word shingles.

    Returns ``doc_id, n_shingles, component_id, kept`` for every document: the size of its set of
    shingles, the smallest ``doc_id`` reachable over links, and whether that is the document
    itself.  Two documents are linked when their sets share at least ``percent`` of their union.
    A-Z count as a-z.  A null, empty or blank text has no shingles and no links.  Other columns are
    ignored.  Repeated rows of one ``doc_id`` give one row each.

    Documents with equal sets are one class, so copies are never paired.  Every class is compared
    with those that share a signature key's smallest member; this meets each candidate pair without
    listing the pairs of a key.  Full sets decide, in cells of bounded size.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signed = materialize(texts.mapInArrow(
        _signatures(shingle_words), "doc_id long, n_shingles long, fingerprint long, signature binary"))
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("n_shingles", "fingerprint", "signature").agg(F.min("doc_id").alias("doc_id"))
    keys = classes.mapInArrow(_keys, "doc_id long, key long")
    hubs = keys.groupBy("key", apart("key")).agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = materialize(keys.join(hubs, "key").select("hub", "doc_id").distinct())
    wanted = members.select("doc_id").distinct()
    sets = texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        _shingles(shingle_words), "doc_id long, shingles array<long>")
    sized = members.join(filled.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]), "doc_id")
    dealt = deal(sized, "hub", "doc_id", "n_shingles", CELL_SHINGLES)
    links = dealt.select("doc_id", "cell", "block", "task").join(sets, "doc_id").groupBy("task").applyInArrow(
        _compare(percent), "a long, b long")
    joined = components(links)
    firsts = classes.withColumnRenamed("doc_id", "node").join(joined, "node", "left").select(
        "n_shingles", "fingerprint", "signature", F.coalesce("component", "node").alias("component_id"))
    out = signed.join(firsts, ["n_shingles", "fingerprint", "signature"], "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept"))
