"""Token counts of whole texts under a byte-level BPE vocabulary, merged for many words at a time."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlist.llm.text_arrays import pieces

#: How byte-level vocabularies cut a text into words before any merge.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_LOOSE, _FIRM = re.compile(r"\s "), re.compile(r"(?<=\S)(?= )")
CACHED_PARTS, PARTS_AT_ONCE = 500_000, 100_000
_NEVER = np.iinfo(np.int64).max


class Merges:
    """Merge rules of a vocabulary: sorted pairs of symbols, each with its rank and the symbol it makes."""

    def __init__(self, pairs: list[tuple[int, int]], made: list[int], of_byte: list[int], special: list[str]) -> None:
        keys = np.array([a << 32 | b for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order
        self.made, self.of_byte = np.array(made, dtype=np.int64), np.array(of_byte, dtype=np.int64)
        self.special = special
        both = np.arange(1 << 16)
        self.of_bytes = self._ranks(self.of_byte[both >> 8], self.of_byte[both & 255])

    @classmethod
    def from_file(cls, path: str) -> Merges:
        """Read a ``tokenizers`` JSON file of a byte-level BPE without a normalizer."""
        with open(path, encoding="utf-8") as file:
            known = json.load(file)
        model, before = known["model"], known["pre_tokenizer"]
        plain = not any(t[flag] for t in known["added_tokens"] for flag in ("single_word", "lstrip", "rstrip"))
        if (model["type"], before["type"], before.get("add_prefix_space"), known["normalizer"], plain) != ("BPE", "ByteLevel", False, None, True):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        # Printable bytes stand for themselves in the file; the others are numbered from 256, in order.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        ids = model["vocab"]
        rules = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls([(ids[a], ids[b]) for a, b in rules], [ids[a + b] for a, b in rules],
                   [ids[chr(b if b in shown else next(others))] for b in range(256)], [t["content"] for t in known["added_tokens"]])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[place] == keys, self.ranks[place], _NEVER)

    def counts(self, words: list[str]) -> np.ndarray:
        """Symbols left of each word once no rule applies.

        The words lie in one array.  Every round applies each word's rule of lowest rank wherever it fits in
        the word, all words at once; words without a rule are done.
        """
        coded = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.array([len(w) for w in coded], dtype=np.int64)
        out = sizes.copy()
        data = np.frombuffer(b"".join(coded), dtype=np.uint8)
        symbols, owner = self.of_byte[data], np.repeat(np.arange(len(words)), sizes)
        # The rank of the rule for each symbol and the next one; a word's last symbol has none.
        ranks = np.full(len(symbols), _NEVER)
        ranks[:-1] = self.of_bytes[data[:-1].astype(np.int64) << 8 | data[1:]]
        ranks[np.cumsum(sizes[sizes > 0]) - 1] = _NEVER
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(starts, len(owner)))
            least = np.minimum.reduceat(ranks, starts)
            out[owner[starts]] = sizes
            least = np.repeat(least, sizes)
            keep = least != _NEVER
            # Of a run of equal symbols, every second pair merges, from the left.
            at = np.flatnonzero((ranks == least) & keep)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            ranks[at] = ranks[at + 1]
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            # Only the pairs on either side of a new symbol change.
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[near < len(symbols) - 1]
            near = near[owner[near] == owner[near + 1]]
            ranks[near] = self._ranks(symbols[near], symbols[near + 1])
        return out


def _parts(text: str) -> tuple[list[str], list[str]]:
    """Parts of a text that are cut into words each by itself: whole ones, and ones that follow a space.

    No word goes on across a space that follows something other than white space.
    """
    if _LOOSE.search(text):
        return _FIRM.split(text), []
    head, *rest = text.split(" ")
    return [head], rest


def _counter(merges: Merges):
    """Tokens of texts: each different part is cut and merged once and then looked up."""
    words = regex.compile(WORDS)
    special = regex.compile("|".join(map(regex.escape, sorted(merges.special, key=len, reverse=True))) or r"(?!)")
    known: tuple[dict[str, int], dict[str, int]] = {}, {}

    def learn(parts: list[list[str]], before: str, known: dict[str, int]) -> None:
        new = list(set().union(*parts) - known.keys())
        for start in range(0, len(new), PARTS_AT_ONCE):
            some = new[start:start + PARTS_AT_ONCE]
            cut = [words.findall(before + part) for part in some]
            owner = np.repeat(np.arange(len(some)), [len(c) for c in cut])
            left = merges.counts([word for c in cut for word in c])
            known.update(zip(some, np.bincount(owner, left, len(some)).astype(np.int64).tolist(), strict=True))

    def count(texts: list[str]) -> list[int]:
        if sum(map(len, known)) > CACHED_PARTS:  # bounds the memory; counts stay the same
            for part in known:
                part.clear()
        out, own, cut = [len(special.findall(text)) for text in texts], [], []
        for i, text in enumerate(texts):
            for piece in special.split(text) if out[i] else (text,):
                own.append(i)
                cut.append(_parts(piece))
        for kind, before in enumerate(("", " ")):
            learn([parts[kind] for parts in cut], before, known[kind])
            for i, parts in zip(own, cut, strict=True):
                out[i] += sum(map(known[kind].__getitem__, parts[kind]))
        return out
    return count


def _count(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _counter(shared.value)
        for rows in pieces(batches):
            texts = rows.column("text").cast(pa.binary())
            found = tokens([(t or b"").decode("utf-8", "replace") for t in texts.to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), pa.array(found, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])
    return count


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Tokens of every document (``doc_id, text``) under the byte-level BPE in the file ``vocabulary``.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``: the text's UTF-8 bytes, its tokens without any added at the
    start or end, and whether they exceed ``limit``.  Special strings in a text count as their token.  Null and
    empty texts have no tokens.  Repeated rows, and rows without an id, give one row each; other columns are ignored.

    Texts are neither cut nor shuffled.  All tasks share the merge rules, whose size the vocabulary bounds.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Merges.from_file(vocabulary))
    counted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count(shared), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
