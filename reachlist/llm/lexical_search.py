"""The documents that match each of a set of items best, by impact vectors in buckets of like length."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlist.llm.text_arrays import Words, pieces
from reachlist.session import materialize

#: Items are searched for in one pass over the documents for each so many.
PASS_ITEMS = 8_000
#: Impacts held before they are searched, and documents in a bucket.
HELD_IMPACTS, BUCKET = 1_000_000, 512
BOUNDED_TERMS = 4
_NO_ID = np.iinfo(np.int64).max
#: Bytes that part terms: ASCII other than letters and digits.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOUND = "item int, doc_id long, score long"


def _terms(texts: pa.Array) -> Words:
    return Words(texts, fold=True, between=_BETWEEN)


class Queries:
    """The items' terms as sorted hashes, and each item's terms with their repeats."""

    def __init__(self, texts: list[str | None]) -> None:
        words = _terms(pa.array(texts, pa.string()))
        self.terms, places = np.unique(words.hashes, return_inverse=True)
        self.items = [np.unique(places[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]

    def held(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and count of every term of the items in some texts, in the order of texts."""
        if not len(self.terms):
            return (np.zeros(0, np.int64),) * 3
        place = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[place] == words.hashes)
        owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[at]
        keys, counts = np.unique(owner * len(self.terms) + place[at], return_counts=True)
        return keys // len(self.terms), keys % len(self.terms), counts


def _spread(shared):
    """Documents that hold each term; and behind them the documents with terms, and all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        total = np.zeros(len(queries.terms) + 2, dtype=np.int64)
        for rows in pieces(batches):
            words = _terms(rows.column("text"))
            total[:-2] += np.bincount(queries.held(words)[1], minlength=len(queries.terms))
            total[-2:] += np.count_nonzero(np.diff(words.first)), len(words.hashes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])
    return count


class Best:
    """The best documents found so far for every item."""

    def __init__(self, queries: Queries, most: int) -> None:
        self.queries, self.most = queries, most
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.items]

    def search(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Take in documents ``ids``, whose impacts lie in order of ``owner``.

        Documents are ordered by the length of their impact vector and cut into buckets.  An item skips all buckets
        from the first whose longest vector cannot reach its worst result.  In a bucket, the item's rarer
        terms are summed and the few most common ones bounded; documents that may still reach it are scored in full.
        """
        squares = np.bincount(owner, impact.astype(np.float64) ** 2, len(ids))
        by_length = np.argsort(-squares, kind="stable")
        by_length = by_length[squares[by_length] > 0]
        place = np.zeros(len(ids), dtype=np.int64)
        place[by_length] = np.arange(len(by_length))
        first = np.searchsorted(owner, np.arange(len(ids) + 1))
        kinds = len(self.queries.terms)
        keys = place[owner] // BUCKET * kinds + term
        lists = np.argsort(keys, kind="stable")
        listed = keys[lists]
        weight = np.zeros(kinds, dtype=np.int64)
        for item, (terms, counts) in enumerate(self.queries.items):
            length = math.sqrt(float((counts * counts).sum()))
            for bucket in range(math.ceil(len(by_length) / BUCKET)):
                own = by_length[bucket * BUCKET:(bucket + 1) * BUCKET]
                scores, _ = self.found[item]
                least = int(scores[-1]) if len(scores) == self.most else 1
                if length * math.sqrt(squares[own[0]]) * (1 + 1e-9) < least:
                    break
                starts, ends = (np.searchsorted(listed, bucket * kinds + terms, side) for side in ("left", "right"))
                sizes = ends - starts
                if not sizes.any():
                    continue
                by_size = np.argsort(sizes, kind="stable")
                by_size = by_size[sizes[by_size] > 0]
                focus, rest = by_size[:-BOUNDED_TERMS], by_size[-BOUNDED_TERMS:]
                at = lists[np.arange(sizes[focus].sum()) + np.repeat(starts[focus] - np.cumsum(sizes[focus]) + sizes[focus], sizes[focus])]
                row, value = place[owner[at]] - bucket * BUCKET, impact[at].astype(np.float64)
                summed = np.bincount(row, value * np.repeat(counts[focus], sizes[focus]), len(own))
                left = np.maximum(squares[own] - np.bincount(row, value * value, len(own)), 0)
                bound = summed + math.sqrt(float((counts[rest] ** 2).sum())) * np.sqrt(left)
                hopeful = own[bound * (1 + 1e-9) >= least]
                if len(hopeful):
                    weight[terms] = counts
                    n = first[hopeful + 1] - first[hopeful]
                    at = np.arange(n.sum()) + np.repeat(first[hopeful] - np.cumsum(n) + n, n)
                    self._keep(item, np.add.reduceat(impact[at] * weight[term[at]], np.cumsum(n) - n), ids[hopeful])
                    weight[terms] = 0

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = (np.concatenate(x) for x in zip(self.found[item], (scores[scores > 0], ids[scores > 0]), strict=True))
        order = np.lexsort((ids, -scores))[:self.most]
        self.found[item] = scores[order], ids[order]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(ids) for _, ids in self.found]
        scores, ids = (np.concatenate([f[i] for f in self.found]) if self.found else np.zeros(0, np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int32()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
            ["item", "doc_id", "score"])


def _rank(shared, most: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_documents, n_terms = shared.value
        best, held, size = Best(queries, most), [], 0

        def search() -> None:
            starts = np.cumsum([0, *(len(h[0]) for h in held)])
            ids, owner, term, impact = (np.concatenate(c) for c in zip(
                *((h[0], h[1] + start, *h[2:]) for h, start in zip(held, starts, strict=False)), strict=True))
            best.search(ids, owner, term, impact)
            held.clear()
        for rows in pieces(batches):
            words = _terms(rows.column("text"))
            owner, term, count = queries.held(words)
            scale = 25 + 75 * np.diff(words.first) * n_documents // max(n_terms, 1)
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * scale[owner]))
            held.append((pc.fill_null(rows.column("doc_id"), _NO_ID).to_numpy(), owner, term, impact))
            size += len(term)
            if size > HELD_IMPACTS:
                search()
                size = 0
        if held:
            search()
        yield best.rows()
    return rank


def best_documents(documents: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents (``doc_id, text``) that score highest for each item (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``, ranks from 1 on, equal scores by ascending id and rows without an id
    last.  Terms are runs of ASCII letters, digits and any other characters beyond ASCII, with A-Z as a-z.  A score
    is the sum over the item's terms, repeats included, of a term's rarity times its saturated share of the
    document, in whole numbers.  Documents that score 0, among them null and empty texts, are no results; an item
    without terms has none.  Repeated document rows are results of their own; of items with one id the
    longest text counts.  Other columns are ignored.

    Each task keeps its best documents for every item, and those few rows meet at the end.  A bounded number of
    items is sent to the tasks at once; more items take more passes, each with one reading for the terms' spread
    and one for the scores.
    """
    spark = documents.sparkSession
    items = materialize(items.groupBy("item_id").agg(F.max_by("text", F.struct(F.length("text"), "text")).alias("text")))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    passes, found = math.ceil(items.count() / PASS_ITEMS), []
    for turn in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).orderBy("item_id").collect()
        queries = Queries([r["text"] for r in own])
        spread = texts.mapInArrow(_spread(spark.sparkContext.broadcast(queries)), "term long, n long")
        counts = {r["term"]: r["n"] for r in spread.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        n_documents, n_terms = (counts.get(len(queries.terms) + i, 0) for i in (0, 1))
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * counts.get(i, 0) + 1)))
                            for i in range(len(queries.terms))], dtype=np.int64)
        ranked = texts.mapInArrow(_rank(spark.sparkContext.broadcast((queries, weights, n_documents, n_terms)), most), _FOUND)
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(own)], "item int, item_id long")
        found.append(ranked.join(F.broadcast(ids), "item").drop("item"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "item_id", "rank", "doc_id", "score")
