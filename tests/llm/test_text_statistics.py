"""Token counts, ranked search and spelling variants against plain counterparts, over rows made up for these tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reachlist.llm import lexical_search, spelling
from reachlist.llm.lexical_search import best_documents
from reachlist.llm.spelling import count_words, spelling_variants
from reachlist.llm.token_counts import Merges, count_tokens

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Extra columns have names that the operators use inside.
SCHEMA = "doc_id long, text string, word string, term long, n int, rank string"


def _frame(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(*row, "w", 1, 2, "r") for row in texts], SCHEMA)


def test_tokens_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    dice = random.Random(1)
    parts = ["a", "Over", "aa", " ", "  ", "\n", "\r\n", "<|endoftext|>", "<|end", "'s", "'S", "12", "é", "é", "🎈", " ", " ", "\x1c", "\0", "!?", "語"]
    texts = ["".join(dice.choices(parts, k=dice.randint(0, 30))) for _ in range(3000)]
    texts += ["", None, "A" * 100_000, "ab " * 40_000, " " * 5000]
    texts += [f"a{chr(c)} {chr(c) * 2}1{chr(c)}\n" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    want = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    rows = {r.doc_id: r for r in count_tokens(_frame(spark, list(enumerate(texts))), path).collect()}
    assert {i: r.n_tokens for i, r in rows.items()} == {i: len(w.ids) for i, w in enumerate(want)}
    assert all(r.n_bytes == len((texts[i] or "").encode()) and r.over_limit == (r.n_tokens > 512) for i, r in rows.items())
    twice = _frame(spark, [(None, "a b"), (None, "a b")])
    assert [r.n_tokens for r in count_tokens(twice, path).collect()] == [2, 2] and count_tokens(twice.limit(0), path).count() == 0


def test_vocabularies_of_another_kind_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        Merges.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _ranking(texts, items, most: int):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    counts = [Counter(terms(t)) for _, t in texts]
    n_docs, n_terms = sum(map(bool, counts)), sum(c.total() for c in counts)
    spread = Counter(t for c in counts for t in c)
    want = []
    for item, text in items:
        found = []
        for (doc, _), tf in zip(texts, counts, strict=True):
            m = 25 + 75 * tf.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in terms(text) if tf[t])
            found.append((-score, doc is None, doc))
        want += [(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:most]) if score]
    return sorted(want, key=str)


@pytest.mark.parametrize("bucket", [3, 512])
def test_ranking_equals_scoring_everything(spark, monkeypatch, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "PASS_ITEMS", 12)
    dice = random.Random(2)
    words = ["".join(dice.choices("abcé1", k=dice.randint(1, 3))) for _ in range(150)]
    texts = [(i, " ".join(dice.choices(words, weights=range(1, 151), k=dice.randint(1, 80))).replace("a", dice.choice("aA"))) for i in range(400)]
    texts += [(500, None), (501, ""), (502, " -- "), (None, texts[3][1]), (3, texts[3][1]), (503, "a-b_c " * 5000)]
    items = [(i, ", ".join(dice.choices(words, k=dice.randint(1, 25)))) for i in range(30)] + [(90, None), (91, "?"), (92, "zzzz")]
    rows = best_documents(_frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, rows), key=str) == _ranking(texts, items, 10)


def test_ranking_of_empty_tables_is_empty(spark):
    documents, items = _frame(spark, [(1, "a")]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(documents.limit(0), items).count() == 0 and best_documents(documents, items.limit(0)).count() == 0


def _one_edit(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + c + b for a, b in cuts for c in ["", *letters]} | {a + c + b[1:] for a, b in cuts if b for c in ["", *letters]} - {word}


@pytest.mark.parametrize("task_words", [50, 200_000])
def test_variants_equal_trying_every_edit(spark, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    dice = random.Random(3)
    counts = {"".join(dice.choices("abÿ", k=dice.randint(5, 9))): dice.choice([3, 4, 6, 12, 30, 100]) for _ in range(900)}
    counts |= {"a" * 2000: 5, "a" * 2001: 10, "b" + "a" * 1999: 50}
    near = {w: sorted((_one_edit(w, "abÿ") - {w}) & counts.keys(), key=lambda v: (-counts[v], v)) if len(w) < 20 else
            {"a" * 2000: ["b" + "a" * 1999, "a" * 2001], "a" * 2001: ["a" * 2000], "b" + "a" * 1999: ["a" * 2000]}[w] for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in counts}

    def root(word):
        return root(form[word]) if form[word] else word
    frame = spark.createDataFrame([*((w, n, 1) for w, n in counts.items()), (None, 3, 1)], "word string, n long, key int")
    rows = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(frame).collect()}
    assert rows == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert spelling_variants(frame.limit(0)).count() == 0


def test_words_are_counted_with_their_slips(spark):
    dice = random.Random(4)
    texts = [(i, " ".join(dice.choices(["Straße", "WORDS,words", "École", "abc", "x×yz÷w", "letters1letters"], k=40))) for i in range(300)] + [(None, "Words"), (5, None)]
    want = Counter()
    for doc, text in texts:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(FOLD)
            mark = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            want[run if mark % 97 else run[:mark % len(run)] + run[mark % len(run) + 1:]] += 1
    rows = count_words(_frame(spark, texts)).where(F.col("word").isNotNull()).collect()
    assert {r.word: r.n for r in rows} == {w: n for w, n in want.items() if n >= 3 and len(w) >= 5}
    assert len(rows) > 6
