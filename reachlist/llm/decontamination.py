"""Benchmark items leaked into documents: BM25 index of the items, block-max WAND, exact overlap."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlist.llm.text_arrays import Hashed, Words, pieces
from reachlist.session import materialize

#: Items are searched for in indexes of so many, and in one pass over the documents for each so many.
INDEX_ITEMS, PASS_ITEMS = 1_000, 8_000
BLOCK_ITEMS = 8
K1, B = 1.2, 0.75
_LAST_SENTENCE = re.compile(r"(?s)^(.*[.?!:])\s+(\S.*)$")


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in pieces(batches):
        words = Words(rows.column("text"), fold=True)
        counts = np.diff(words.first)
        owners = np.repeat(np.arange(len(rows)), counts)
        yield pa.RecordBatch.from_arrays(
            [rows.column("item_id").take(pa.array(owners)), pa.array(words.hashes.view(np.int64)), pa.array(counts[owners])],
            ["item_id", "term", "length"])


def item_postings(items: DataFrame) -> DataFrame:
    """``item_id, term, weight, length``: BM25 weights as shares of what the item scores on itself."""
    terms = items.mapInArrow(_item_terms, "item_id long, term long, length long")
    terms = materialize(terms.groupBy("item_id", "term").agg(F.count("*").alias("tf"), F.first("length").alias("length")))
    lengths = terms.groupBy("item_id").agg(F.first("length").alias("length"))
    n, mean = lengths.agg(F.count("*"), F.avg("length")).first()
    spread = terms.groupBy("term").agg(F.log1p((n - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias("idf"))
    weight = F.col("idf") * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("length") / F.lit(mean or 1.0)))
    weighted = terms.join(spread, "term").withColumn("weight", weight)
    own = weighted.groupBy("item_id").agg(F.sum("weight").alias("own"))
    return weighted.join(own, "item_id").select("item_id", "term", F.expr("weight / own").alias("weight"), "length")


class Index:
    """Postings of some items by term, with the largest weight in each block of items.

    ``missing`` has, for each item, how many of its words a text may lack.  Without that many of its heaviest
    terms an item still scores ``least``, so no text that holds enough of it scores lower.
    """

    def __init__(self, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, longest: int, missing: dict[int, int]) -> None:
        self.stride = longest
        self.ids, items = np.unique(ids, return_inverse=True)
        self.terms, places = np.unique(terms.view(np.uint64), return_inverse=True)
        self.tops = np.zeros((len(self.terms), math.ceil(len(self.ids) / BLOCK_ITEMS)), dtype=np.float32)
        np.maximum.at(self.tops, (places, items // BLOCK_ITEMS), weights.astype(np.float32))
        self.top = self.tops.max(axis=1)
        order = np.argsort(items, kind="stable")
        cuts = np.cumsum(np.bincount(items))[:-1]
        self.items = list(zip(np.split(places[order], cuts), np.split(weights[order], cuts), strict=True))
        self.least = np.array([own.sum() - np.sort(own)[::-1][:missing[int(i)]].sum() for i, (_, own) in zip(self.ids, self.items, strict=True)])
        self.least -= 1e-5  # for rounding
        self.block_least = np.minimum.reduceat(self.least, np.arange(0, len(self.ids), BLOCK_ITEMS))

    def search(self, words: Words) -> dict[tuple[int, int], float]:
        """Best score of every item in every text where a passage scores its ``least`` or more.

        Passages are two strides long and start at every stride, so each item fits in one whole.
        """
        place = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[place] == words.hashes)
        counts = np.diff(words.first)
        strides = -(-counts // self.stride)
        owner = np.repeat(np.arange(len(counts)), counts)[at]
        stride = (at - words.first[owner]) // self.stride
        passage = np.cumsum(strides)[owner] - strides[owner] + stride
        again = stride > 0
        keys = np.unique(np.concatenate([passage, passage[again] - 1]) * len(self.terms)
                         + np.concatenate([place[at], place[at[again]]]))
        passage, term = keys // len(self.terms), keys % len(self.terms)
        found: dict[tuple[int, int], float] = {}
        if not len(keys):
            return found
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        sizes = np.diff(np.append(starts, len(term)))
        # A passage, then a block of items, is left out once its largest weights cannot reach the score.
        hopeful = np.add.reduceat(self.top[term], starts) >= self.least.min()
        term, passage = term[np.repeat(hopeful, sizes)], passage[starts[hopeful]]
        ends = np.cumsum(sizes[hopeful])
        starts = ends - sizes[hopeful]
        texts = np.repeat(np.arange(len(counts)), strides)
        for chunk in range(0, len(starts), 1_000):
            first, last = starts[chunk], ends[min(chunk + 1_000, len(ends)) - 1]
            bounds = np.add.reduceat(self.tops[term[first:last]], starts[chunk:chunk + 1_000] - first, axis=0)
            present = np.zeros(len(self.terms), dtype=bool)
            for row, block in zip(*np.nonzero(bounds >= self.block_least), strict=True):
                own = term[starts[chunk + row]:ends[chunk + row]]
                present[own] = True
                for i in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.items))):
                    score = self.items[i][1][present[self.items[i][0]]].sum()
                    key = int(texts[passage[chunk + row]]), i
                    if score >= self.least[i] and score > found.get(key, 0):
                        found[key] = float(score)
                present[own] = False
        return found


def _parts(text: str, width: int) -> tuple[int, np.ndarray, int]:
    """Width of the shingles compared, the item's shingles, and how many of them start in the question."""
    words = Words(pa.array([text]), fold=True).hashes
    width = min(width, len(words))
    split = _LAST_SENTENCE.match(text)
    question = len(Words(pa.array([split[1]])).hashes) if split else len(words)
    shingles = Hashed(words).every(width)
    return width, shingles, min(max(question - width + 1, 1), len(shingles))


def _search(shared, overlap: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes, parts = shared.value
        for rows in pieces(batches):
            words = Words(rows.column("text"), fold=True)
            windows: dict[tuple[int, int], np.ndarray] = {}
            out = defaultdict(list)
            for index in indexes:
                for (text, item), score in index.search(words).items():
                    width, shingles, question = parts[int(index.ids[item])]
                    if (text, width) not in windows:
                        own = words.hashes[words.first[text]:words.first[text + 1]]
                        windows[text, width] = Hashed(own).every(width)
                    held = np.isin(shingles, windows[text, width])
                    if held.mean() >= overlap:
                        answer = held[question:]
                        for name, value in (("doc", text), ("item_id", int(index.ids[item])), ("score", score),
                                            ("question_overlap", held[:question].mean()),
                                            ("answer_overlap", answer.mean() if len(answer) else held.mean())):
                            out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(out["doc"], pa.int64())), pa.array(out["item_id"], pa.int64()),
                 *(pa.array(out[c], pa.float64()) for c in ("score", "question_overlap", "answer_overlap"))],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return search


def leaked_items(documents: DataFrame, items: DataFrame, overlap: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Benchmark items (``item_id, text``) that documents (``doc_id, text``) contain.

    Returns ``doc_id, item_id, score, question_overlap, answer_overlap``, one row a document and item, for items of
    which the document holds at least ``overlap`` of the word shingles, question and answer taken
    together; an item's last sentence counts as its answer.  An item shorter than a shingle must
    occur whole.  ``score`` is the best BM25 score of a passage, as a share of what the item scores on itself.
    Passages are as long as two of the longest items; only those whose score shows that they lack too many words
    of an item are not compared with it.  A-Z count as a-z.  Null and blank texts, of documents
    or items, match nothing.  Repeated document rows give repeated results; of items with one id the
    longest text counts.  Other columns are ignored.

    Every passage of every document is searched for; it is a passage's own largest possible score that skips
    it.  Only a bounded number of items is sent to the tasks at once; more items take more passes.
    """
    spark = documents.sparkSession
    items = materialize(items.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).groupBy(F.col("item_id").cast("long").alias("item_id"))
                        .agg(F.max_by("text", F.struct(F.length("text"), "text")).alias("text")))
    postings = materialize(item_postings(items))
    passes = math.ceil(items.count() / PASS_ITEMS)
    found = []
    for turn in range(passes):
        own = F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn
        rows = postings.where(own).toPandas().sort_values(["item_id", "term"])
        parts = {r["item_id"]: _parts(r["text"], shingle_words) for r in items.where(own).toLocalIterator()}
        missing = {i: int((1 - overlap) * len(shingles) + 1e-9) for i, (_, shingles, _) in parts.items()}
        group = rows["item_id"].rank(method="dense").astype(int) // INDEX_ITEMS
        indexes = [Index(part["item_id"].to_numpy(), part["term"].to_numpy(), part["weight"].to_numpy(), int(part["length"].max()), missing)
                   for _, part in rows.groupby(group)]
        found.append(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _search(spark.sparkContext.broadcast((indexes, parts)), overlap),
            "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"))
    empty = spark.createDataFrame([], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    return reduce(DataFrame.unionByName, found) if found else empty
