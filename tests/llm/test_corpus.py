"""Corpus operators against plain recounts over small rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reachlist.llm import places, repeated_passages, repeated_strings
from reachlist.llm.cells import deal
from reachlist.llm.components import components
from reachlist.llm.cuckoo import CuckooFilter
from reachlist.llm.decontamination import leaked_items
from reachlist.llm.embedding_links import embedding_links
from reachlist.llm.jobs import held_out
from reachlist.llm.language_id import fit_languages, identify_languages
from reachlist.llm.line_index import LineIndex, remove_repeated_lines
from reachlist.llm.minhash_join import near_duplicates
from reachlist.llm.mixing import mix_sources
from reachlist.llm.revisits import canonical_url, resolve_revisits
from reachlist.llm.sharding import shard_documents
from reachlist.llm.suffix_arrays import common_prefixes, suffix_array

#: Extra columns have names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, key string, shard string, at int, n int"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared passages and lines, and odd texts."""
    dice = random.Random(3)
    words = ["".join(dice.choices("abcdeé", k=dice.randint(1, 6))) for _ in range(400)]
    plain = [" ".join(dice.choices(words, k=dice.randint(1, 150))) for _ in range(60)]
    passage = " ".join(dice.choices(words, k=60))
    near = [re.sub(r"\S+$", "end", plain[i]) for i in range(20)]
    shared = [f"{p}\n{passage}\n{p[:40]}" for p in plain[20:30]]
    odd = [None, "", " \t\n", "\n\n", "One", "one", "a " * 500, " x", "A" * 3000, "a b c d", "A B C D", "퟿🎈 " * 90, "x\r\nLONG LINE here \r\nx"]
    return dict(enumerate(plain + plain[:5] + near + shared + odd))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return _texts()


def _frame(spark, texts: dict[int, str | None]):
    sources = ["b", None, "a", "Z", "é"]
    return spark.createDataFrame(
        [(i, t, "xx" if i % 2 else None, sources[i % 5], "k", "s", i, 1) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, texts):
    return _frame(spark, texts)


def _groups(ids, linked) -> dict[int, int]:
    root = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {i: new if r == old else r for i, r in root.items()}
    return root


def test_near_duplicates_equal_all_pairs(documents, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        return {tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())
    sets = {i: shingles(t) for i, t in texts.items()}
    want = _groups(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    rows = near_duplicates(documents, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()}


def test_components_join_whole_chains(spark):
    long = list(range(1, 301))
    random.Random(4).shuffle(long)
    for chain in ([1, 4, 3, 5, 2], [7, 1, 4, 3, 5, 2, 6], long):
        links = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), "a long, b long")
        assert sorted(map(tuple, components(links).collect())) == [(i, 1) for i in sorted(chain)]


def test_embedding_links_equal_all_pairs(spark):
    dice = np.random.default_rng(5)
    base = dice.standard_normal((30, 12))
    vectors = [*base, *base[:8], *(base[:15] + 0.05 * dice.standard_normal((15, 12))), *(3 * base[:4])]
    rows = [(i, [float(np.float32(x)) for x in v], i % 3 % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] * 12, [None] * 12, [1.0]]
    rows += [(100 + i, v, 1) for i, v in enumerate(odd)] + [(200, rows[0][1], None)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, bucket string, n int")
    valid = {i: (np.array(v), label) for i, v, label in rows if i < 100 or i == 106}

    def linked(a, b):
        if a not in valid or b not in valid:
            return False
        (x, p), (y, q) = valid[a], valid[b]
        return p == q and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98
    ids = [r[0] for r in rows]
    twice = embedding_links(frame.unionByName(frame)).collect()
    assert sorted(r.vec_id for r in twice) == sorted(2 * ids) and all(r.n_links for r in twice if r.vec_id in valid)
    want = _groups(ids, linked)
    links = {a: sum(a != b and linked(a, b) for b in ids) for a in ids}
    assert {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(frame).collect()} == {i: (links[i], want[i]) for i in ids}


def test_repeated_lines_equal_a_recount_and_removal_undoes_adding(spark, documents, texts):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(FOLD)
    owners = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            owners[key(line)].add(i)

    def kept(i):
        return "\n".join(line for line in (texts[i] or "").split("\n") if len(key(line)) < 10 or min(owners[key(line)]) == i)
    rows = remove_repeated_lines(documents).collect()
    assert {r.doc_id: r.kept for r in rows} == {i: kept(i) for i in texts}
    assert sum(r.n_dropped for r in rows) > 5
    first, second = documents.where("doc_id % 3 != 0"), documents.where("doc_id % 3 = 0")
    index = LineIndex.empty(spark, 3).add(first)
    before = {tuple(r) for r in index.clean(first).collect()}
    assert {tuple(r) for r in index.add(second).remove(second).clean(first).collect()} == before
    assert {r.doc_id: r.kept for r in index.add(second).clean(documents).collect()} == {i: kept(i) for i in texts}


def test_cuckoo_filter_keeps_what_is_left_after_deletions():
    hashes = np.random.default_rng(1).integers(0, 2**64, 40_000, dtype=np.uint64)
    held = CuckooFilter()
    for part in np.split(hashes, 4):
        held.add(part)
    held.delete(hashes[:20_000])
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert held.contains(hashes[20_000:]).all()
    assert held.contains(hashes[:20_000]).mean() < 0.01


def _cut(tokens, length):
    """Tokens outside all windows that occur twice, by plain counting over all texts."""
    seen = Counter(tuple(t[i:i + length]) for t in tokens.values() for i in range(len(t) - length + 1))
    out = {}
    for i, own in tokens.items():
        gone = {k for p in range(len(own) - length + 1) if seen[tuple(own[p:p + length])] > 1 for k in range(p, p + length)}
        out[i] = [t for k, t in enumerate(own) if k not in gone]
    return out


@pytest.mark.parametrize("length", [7, 50])
def test_repeated_passages_equal_a_recount(documents, texts, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    want = _cut(words, length)
    rows = repeated_passages.remove_repeated_passages(documents, length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == {
        i: (len(words[i]), len(words[i]) - len(w), " ".join(w)) for i, w in want.items()}


def test_repeated_strings_equal_a_recount(documents, texts):
    want = _cut({i: list((t or "").encode()) for i, t in texts.items()}, 60)
    rows = repeated_strings.remove_repeated_strings(documents, 60).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == {i: bytes(b) for i, b in want.items()}
    assert {r.doc_id for r in rows if r.n_spans} == {i for i, b in want.items() if len(b) < len((texts[i] or "").encode())}


def test_patterned_words_and_passages_are_told_apart(spark):
    """A word and its complement, for which hashes modulo a power of two collide."""
    one = "a"
    for _ in range(12):
        one += one.translate(str.maketrans("ab", "ba"))
    other = one.translate(str.maketrans("ab", "ba"))
    frame = _frame(spark, {1: one, 2: other, 3: " ".join([one] + list("cdefg")), 4: " ".join([other] + list("cdefg"))})
    assert all(r.kept for r in near_duplicates(frame, shingle_words=4).collect())
    assert [r.n_removed for r in repeated_passages.remove_repeated_passages(frame, 6).collect()] == [0] * 4


def _with_footer(length: int) -> dict[int, str]:
    """Made-up documents that share a footer in different surroundings, and some a longer end."""
    dice = random.Random(6)
    words = ["".join(dice.choices("abcdefgh", k=5)) for _ in range(3000)]
    footer, end = (" ".join(dice.choices(words, k=k)) for k in (length, 2 * length))
    return {i: " ".join([*dice.choices(words, k=40), footer, end if i % 50 == 0 else " ".join(dice.choices(words, k=40))]) for i in range(300)}


def test_a_common_footer_does_not_fill_one_shard_of_strings(spark, monkeypatch):
    texts, limit, plain = _with_footer(8), 8000, repeated_strings._sort

    def bounded(length):
        inner = plain(length)

        def sort(rows):
            size = sum(len(t) for t in rows.column("stretch").to_pylist() if t)
            if size > 3 * limit:
                raise ValueError(f"{size} bytes in a shard")
            return inner(rows)
        return sort
    monkeypatch.setattr(repeated_strings, "_sort", bounded)
    monkeypatch.setattr(repeated_strings, "SHARD_BYTES", limit)
    rows = repeated_strings.remove_repeated_strings(_frame(spark, texts), 60).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == {i: bytes(b) for i, b in _cut({i: list(t.encode()) for i, t in texts.items()}, 60).items()}


def test_a_common_footer_does_not_fill_one_shard_of_passages(spark, monkeypatch):
    texts, limit, plain, largest = _with_footer(18), 300, places.shared_places, []

    def watched(packed, *how):
        if not how:
            largest.append(packed.groupBy("shard").agg(F.sum(F.octet_length("prints") / 8).alias("n")).agg(F.max("n")).first()[0])
        return plain(packed, *how)
    monkeypatch.setattr(repeated_passages, "shared_places", watched)
    monkeypatch.setattr(repeated_passages, "SHARD_PLACES", limit)
    rows = repeated_passages.remove_repeated_passages(_frame(spark, texts), 20).collect()
    assert {r.doc_id: r.kept for r in rows} == {i: " ".join(w) for i, w in _cut({i: t.split() for i, t in texts.items()}, 20).items()}
    assert largest[0] <= 3 * limit


def test_suffix_array_equals_sorted_suffixes():
    dice = np.random.default_rng(2)
    for _ in range(100):
        text = np.append(dice.integers(1, dice.integers(2, 6), dice.integers(0, 50)), 0)
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_common_prefixes_equal_plain_comparison():
    dice = np.random.default_rng(3)
    for _ in range(100):
        text = np.append(np.tile(dice.integers(1, 4, dice.integers(1, 30)), 3), 0)
        order = suffix_array(text)
        prefixes, before = common_prefixes(text, order)
        for a, b in zip(order, order[1:], strict=False):
            same = np.flatnonzero(text[a:] != text[b:][:len(text) - a]) if a > b else np.flatnonzero(text[b:] != text[a:][:len(text) - b])
            assert before[b] == a and prefixes[b] == same[0]


def test_mix_meets_the_targets_of_every_source(documents, texts):
    rows = mix_sources(documents).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(documents).collect()), key=str)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == size
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(size.values()))
    # In code-point order: Z, a, b, é and null weigh 1, 2, 3, 1 and 2.
    assert targets["a"] == pytest.approx(2 * targets["Z"]) and targets[None] == pytest.approx(targets["a"])
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - target) < 20
        assert all(r.taken <= 3 * r["size"] for r in own)


def test_a_mix_next_to_whole_copies_keeps_every_source(spark):
    texts = {i: "one two three" for i in range(40)}
    for close in (1e-10, -1e-10):
        rows = mix_sources(spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in texts.items()], "doc_id long, text string, source string"),
                           weights=(1.0, 1.0 + close)).collect()
        assert sorted(r.doc_id for r in rows) == list(texts) and {r.taken for r in rows} == {3}


def test_shards_are_even_and_hold_copies_together(documents, texts):
    rows = shard_documents(documents, shards=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} <= {len(texts) // 4, len(texts) // 4 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = {r.doc_id: r.shard for r in rows}
    assert all(shard[i] == shard[60 + i] for i in range(5))


def test_shards_keep_pairs_whole_beside_a_group_larger_than_a_shard(spark):
    texts = dict(enumerate(["copy"] * 400 + [f"pair {i // 2}" for i in range(400)] + [f"alone {i}" for i in range(400)]))
    shards = defaultdict(set)
    rows = shard_documents(_frame(spark, texts)).collect()
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
    assert sorted(r.doc_id for r in rows) == list(texts) and set(Counter(r.shard for r in rows).values()) == {75}
    assert len(shards.pop("copy")) == 6 and all(len(s) == 1 for s in shards.values())


def test_leaked_items_are_found_in_long_documents(spark, documents, texts):
    item, half = texts[31] + ". An answer of seven words ends it.", texts[32]
    items = spark.createDataFrame([(1, item, "x"), (2, half, "x"), (3, None, "x"), (4, " ", "x"), (5, "Only three words", "x")],
                                  "item_id long, text string, doc_id string")
    leaks = {500: f"{texts[40]} {item.replace("a", "A")} {texts[41]}", 501: " ".join(half.split()[: len(half.split()) // 2]), 502: "so only THREE words", 503: "three words only"}

    def shingles(text, width):
        words = text.translate(FOLD).split()
        return [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
    want = set()
    for number, text in ((1, item), (2, half), (5, "Only three words")):
        own = shingles(text, min(5, len(text.split())))
        want |= {(i, number) for i, t in (texts | leaks).items()
                 if sum(s in set(shingles(t or "", len(own[0]))) for s in own) >= 0.8 * len(own)}
    assert {(500, 1), (502, 5), (32, 2)} <= want
    found = leaked_items(_frame(spark, texts | leaks), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want


def test_leaks_without_their_rarest_word_are_found(spark):
    """Made-up items of common words with one rare word each, at the start, which the leaked copies lack."""
    dice = random.Random(7)
    words = ["".join(dice.choices("abcde", k=4)) for _ in range(40)]
    items = [(i, " ".join([f"rare{i}", *dice.choices(words, k=30)])) for i in range(50)]
    leaks = {i: f"{' '.join(dice.choices(words, k=60))} {text.split(' ', 1)[1]} {' '.join(dice.choices(words, k=60))}" for i, text in items}
    found = leaked_items(_frame(spark, leaks), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in leaks}


def test_languages_are_told_apart_on_held_out_texts(spark):
    dice = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["sch", "ung", "ver", "ß"], "cc": ["ção", "que", "lh", "os"]}
    rows = [(i, " ".join("".join(dice.choices(parts[lang], k=3)) for _ in range(30)), lang, None, "", "", 0, 0)
            for i, lang in enumerate(dice.choices(list(parts), k=150))]
    odd = [(900, None), (901, ""), (902, "12 34 ½ ² \u0301 !?"), (903, "жжж щщщ ъъъ ыыы эээ")]
    frame = spark.createDataFrame(rows + [(i, t, None, None, "", "", 0, 0) for i, t in odd], SCHEMA)
    found = {r.doc_id: r for r in identify_languages(frame, ~held_out()).collect()}
    assert all(found[r[0]].lang_pred == r[2] and not found[r[0]].rejected and 0 <= found[r[0]].score <= 1 for r in rows)
    assert [found[i].lang_pred for i, _ in odd[:3]] == ["und"] * 3
    assert all(found[i].rejected for i, _ in odd)


def test_language_model_keeps_every_gram(spark):
    dice = random.Random(8)
    words = {lang: ["".join(dice.choices(letters, k=dice.randint(1, 9))) for _ in range(5000)]
             for lang, letters in (("one", "abcdefghijklmnopqrst"), ("two", "klmnopqrstuvwxyzéж"))}
    model = fit_languages(spark.createDataFrame([(" ".join(w), lang) for lang, w in words.items()], "text string, lang string"))
    for lang, own in words.items():
        tables = [Counter() for _ in range(6)]
        for word in own:
            marked = f"^{word}$"
            for end in range(2, len(marked) + 1):
                gram = marked[max(0, end - 5):end]
                tables[len(gram)][gram] += 1
        for order in range(4, 0, -1):
            tables[order].update(gram[1:] for gram in tables[order + 1])
        chance = {"": 1 / (len(tables[1]) + 1)}
        for table in tables[1:]:
            total, kinds, sizes = Counter(), Counter(gram[:-1] for gram in table), Counter(table.values())
            for gram, n in table.items():
                total[gram[:-1]] += n
            discount = sizes[1] / (sizes[1] + 2 * sizes[2]) if sizes[1] and sizes[2] else 0.5
            chance |= {gram: (n - discount + discount * kinds[gram[:-1]] * chance[gram[1:]]) / total[gram[:-1]] for gram, n in table.items()}
        want = [sum(np.log(chance[f"^{w}$"[max(0, end - 5):end]]) for end in range(2, len(w) + 3)) for w in own]
        assert model.scores(own)[:, model.langs.index(lang)] == pytest.approx(want)


def test_pipeline_keeps_clean_rows_and_takes_every_source_to_its_target(spark, tmp_path):
    """Made-up rows with missing and repeated ids, copies and a leaked item."""
    dice = random.Random(9)
    words = {lang: ["".join(dice.choices(parts, k=3)) for _ in range(300)]
             for lang, parts in (("aa", ["ka", "lo", "mi", "ne"]), ("bb", ["sch", "ung", "ver", "tz"]))}
    plain = [(None if i % 10 == 0 else i // 2, " ".join(dice.choices(words["ab"[i % 2] * 2], k=40)), "ab"[i % 2] * 2) for i in range(200)]
    item = " ".join(dice.choices(words["aa"], k=30))
    extra = [*plain[:20], (900, f"{plain[0][1]} {item}", "aa"), (901, None, "aa"), (902, "12 ?", "bb")]
    docs = spark.createDataFrame([(*r, "s" if i % 3 else None) for i, r in enumerate(plain + extra)],
                                 "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    seen = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        seen.append(Counter(r.text if "text" in docs.columns else "" for r in docs.collect()))
    texts = [t for _, t, _ in plain]
    assert seen[0] == Counter(texts + [t for _, t, _ in extra[:21]])
    assert seen[1] == Counter([*texts, extra[20][1]]) and seen[2] == Counter(texts)
    # Sources weigh 1 and 2, so one gives half of its words on average and the other more than all.
    assert abs(seen[3].total() - 200) <= 2 and seen[4].total() == seen[3].total()
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day):
        return f"2024-01-{day:02d} 00:00:00"
    rows = [
        (1, "http://A.example:80/x#top", at(1), 200, {"ETag": '"1"', "Content-Length": "3", "Server": "old"}, "one"),
        (2, "http://a.example/x", at(3), 200, {"ETag": '"2"'}, "two"),
        (3, "http://a.example/x", at(2), 304, {"etag": 'W/"1"', "Content-Length": "0", "SERVER": "new"}, None),
        (4, "http://a.example/x", at(3), 304, {"ETag": '"2"'}, None),
        (5, "http://a.example/x", at(4), 304, None, None),
        (6, "http://b.example", at(4), 304, {}, None),
        (7, None, at(4), 304, {}, None), (8, "http://a.example/x", None, 304, {}, None), (9, "http://a.example/x", at(3), 500, {}, "no"),
    ]
    frame = spark.createDataFrame(rows, "record_id long, url string, fetched_at string, status int, headers map<string,string>, payload string")
    found = {r.record_id: r for r in resolve_revisits(frame).collect()}
    assert {i: (r.outcome, r.response_id, r.payload) for i, r in found.items()} == {
        3: ("resolved", 1, "one"), 4: ("changed", None, None), 5: ("resolved", 2, "two"),
        6: ("missing", None, None), 7: ("missing", None, None), 8: ("missing", None, None)}
    assert found[3].headers == {"etag": 'W/"1"', "content-length": "3", "server": "new"}
    urls = spark.createDataFrame([("HTTPS://B.Example:443",), ("b/c",)], "url string").select(canonical_url(F.col("url")))
    assert [r[0] for r in urls.collect()] == ["https://b.example/", "b/c"]


def test_a_hot_group_is_split_where_its_size_is_joined_back(spark):
    members = spark.range(60_000).selectExpr("if(id % 10 < 8, 7, id) as hub", "id as doc_id", "1 as one").repartition(16)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        dealt = deal(members, "hub", "doc_id", "one", 100_000)
        assert len(dealt.collect()) == 48_000
        assert "skew=true" in dealt._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    records = spark.createDataFrame([], "record_id long, url string, fetched_at string, status int, headers map<string,string>, payload string")
    for result in (near_duplicates(empty), remove_repeated_lines(empty), mix_sources(empty), shard_documents(empty),
                   repeated_passages.remove_repeated_passages(empty), repeated_strings.remove_repeated_strings(empty),
                   leaked_items(empty, items), identify_languages(empty, held_out()), embedding_links(vectors), resolve_revisits(records)):
        assert result.count() == 0


def test_repeated_rows_stay(spark, documents, texts):
    twice = documents.unionByName(documents)
    for result in (near_duplicates(twice), remove_repeated_lines(twice), mix_sources(twice), shard_documents(twice),
                   repeated_passages.remove_repeated_passages(twice), repeated_strings.remove_repeated_strings(twice),
                   identify_languages(twice, ~held_out())):
        assert result.count() == 2 * len(texts)
