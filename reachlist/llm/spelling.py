"""Spelling variants: words one edit apart, found by scanning sorted words with shared rows of the edit matrix."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlist.session import materialize

#: Words sorted in one task, and words looked up at once.
TASK_WORDS, WORDS_AT_ONCE = 200_000, 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = r"[a-zÀ-ÿ]+"
_OVER = 2  # stands for any distance above one edit


class SortedWords:
    """Words in order, with what neighbours share, as the nodes of their prefixes level by level."""

    def __init__(self, words: list[bytes]) -> None:
        self.sizes = np.array([len(w) for w in words])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = np.frombuffer(b"".join(words) + b"\0", dtype=np.uint8)

    def char(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Code point ``at`` a place of each word; 0 outside."""
        inside = (at >= 0) & (at < self.sizes[word])
        return np.where(inside, self.codes[np.where(inside, self.starts[word] + at, 0)], 0)

    def near(self, depth: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of different words one edit apart that share their first ``depth`` characters, in both orders.

        No word is longer than ``most``.  For each word, the scan keeps three values of a row of the edit matrix for a
        prefix that a range of words shares, so these words reuse it.  A range is left once its row exceeds one edit.
        """
        words = np.arange(len(self.sizes))
        fresh = np.ones(len(words), dtype=bool)
        fresh[1:] = False
        for k in range(depth):
            own = self.char(words, np.full(len(words), k))
            fresh[1:] |= own[1:] != own[:-1]
        node = np.cumsum(fresh) - 1  # of each word at this depth
        query, at = words, node
        row = np.tile(np.array([1, 0, 1], dtype=np.int8), (len(words), 1))
        found = []
        for length in range(depth, most + 1):
            # The first word of a range may end here: equal words do not occur twice.
            heads = np.flatnonzero(np.diff(node, prepend=-1))
            ends = self.sizes[heads[at]] == length
            band = self.sizes[query] - length
            hit = ends & (np.abs(band) <= 1)
            hit[hit] = row[hit, band[hit] + 1] == 1
            found.append((query[hit], heads[at[hit]]))
            if length == most or not len(query):
                break
            # Words that go on form the ranges of the next level.
            chars = self.char(words, np.full(len(words), length))
            fresh = np.ones(len(words), dtype=bool)
            fresh[1:] = (node[1:] != node[:-1]) | (chars[1:] != chars[:-1])
            heads = np.flatnonzero(fresh)
            going = chars[heads] > 0
            parent = node[heads]
            first = np.searchsorted(parent, np.arange(node[-1] + 2))
            n = first[at + 1] - first[at]
            child = np.arange(n.sum()) + np.repeat(first[at] - np.cumsum(n) + n, n)
            query, row = np.repeat(query, n), np.repeat(row, n, axis=0)
            new = np.full_like(row, _OVER)
            for band in range(3):
                i = length + band  # characters of the word that this value covers
                value = row[:, band] + (self.char(query, np.full(len(query), i - 1)) != chars[heads[child]])
                if band < 2:
                    value = np.minimum(value, row[:, band + 1] + 1)
                if band:
                    value = np.minimum(value, new[:, band - 1] + 1)
                new[:, band] = np.where(i <= self.sizes[query], np.minimum(value, _OVER), _OVER)
            keep = (new.min(axis=1) < _OVER) & going[child]
            query, at, row = query[keep], child[keep], new[keep]
            node = np.cumsum(fresh) - 1
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _compare(rows: pa.Table) -> pa.Table:
    """Number of near words and the best of them, for each word of some groups."""
    words = np.array([w.encode("latin-1") for w in rows.column("word").to_pylist()], dtype=object)
    counts, sides, shortest = (rows.column(c).to_numpy() for c in ("n", "side", "shortest"))
    out: list[tuple] = []
    for side, size in sorted(set(zip(sides.tolist(), shortest.tolist(), strict=True))):
        own = np.flatnonzero((sides == side) & (shortest == size))
        own = own[np.argsort(words[own], kind="stable")]
        spelt = words[own]
        rank = np.arange(len(own))
        if side:
            turned = np.array([w[::-1] for w in spelt], dtype=object)
            rank = np.argsort(turned, kind="stable")
        listed = SortedWords([turned[i] for i in rank] if side else spelt.tolist())
        a, b = (rank[x] for x in listed.near(size // 2, size + 1))
        lengths = np.array([len(w) for w in spelt])
        keep = np.minimum(lengths[a], lengths[b]) == size
        if side:  # words that share their beginning as well were compared by it
            heads = np.unique(np.array([w[:size // 2] for w in spelt], dtype="S"), return_inverse=True)[1]
            keep &= heads[a] != heads[b]
        a, b = a[keep], b[keep]
        n = counts[own]
        order = np.lexsort((b, -n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        out += zip(own[a[first]], np.diff(np.append(first, len(a))), own[b[first]], strict=True)
    word, near, form = (np.array(c, dtype=np.int64) for c in (zip(*out, strict=True) if out else ((), (), ())))
    column = rows.column("word")
    return pa.table({"word": column.take(pa.array(word)), "n_near": near, "form": column.take(pa.array(form)), "form_n": counts[form]})


def spelling_variants(counted: DataFrame) -> DataFrame:
    """The usual spelling of each word in ``counted (word, n)``, a table of different words with their occurrences.

    Returns ``word, form, root, n, n_near, form_n``.  Near words differ by exactly one inserted, deleted or replaced
    character.  ``form`` is the near word with most occurrences, of equals the first in code-point order, if it
    has at least twice as many as the word; ``root`` is where following forms ends, the word itself without a form.
    Words have at least two characters, all within Latin-1.  Null words and counts are left out.

    Words one edit apart share their first half or their last.  So each word goes to the groups of both, of which
    tasks of bounded size scan many; pairs are counted where they are found and never written out.
    """
    counted = materialize(counted.where("word is not null and n is not null").select("word", F.col("n").cast("long")))
    size = F.length("word")
    groups = F.array(*[F.struct(F.lit(side).alias("side"), (size - less).alias("shortest")) for side in (0, 1) for less in (0, 1)])
    half = F.expr("cast(floor(shortest / 2) as int)")
    keyed = counted.withColumn("group", F.explode(groups)).select("word", "n", "group.*").withColumn(
        "key", F.when(F.col("side") == 0, F.expr("left(word, cast(floor(shortest / 2) as int))")).otherwise(F.right("word", half)))
    tasks = math.ceil(4 * counted.count() / TASK_WORDS) or 1
    dealt = keyed.withColumn("task", F.pmod(F.xxhash64("side", "shortest", "key"), F.lit(tasks)))
    near = dealt.drop("key").groupBy("task").applyInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    forms = materialize(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    # Every form has twice the occurrences, so chains are short, and each round halves what is left of them.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(roots.join(further, "root", "left"))
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def damaged(run: Column, doc_id: Column, every: int = 97) -> Column:
    """``run`` without one character where a checksum of it and its document's id is a multiple of ``every``."""
    mark = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = F.pmod(mark, F.length(run)).cast("int")
    return F.when(mark % every == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def count_words(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n``: runs of Latin letters in ``documents (doc_id, text)``, some with a slip made on purpose.

    The slips (see `damaged`) are misspellings made up to measure how well variants are found.  A-Z count as a-z.
    Words below ``shortest`` characters or ``least`` occurrences are left out.  Null texts have no words.
    """
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), F.lit(0))).alias("run"))
    words = runs.select(damaged(F.col("run"), F.col("doc_id")).alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
