"""Language identification by interpolated Kneser-Ney character models, one per language."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlist.llm.text_arrays import Hashed, mixed, pieces
from reachlist.session import materialize

ORDER = 5
#: A text is rejected when each of its characters is less likely on average than the language's own
#: by so many standard deviations of a single character.
REJECT_DEVIATIONS = 1.5
CACHED_WORDS = 200_000
#: Labelled text that a model learns from, in bytes a language.
SAMPLE_BYTES = 4 << 20
_NOT_LETTERS, _LETTER = regex.compile(r"[^\p{L}\p{M}]+"), regex.compile(r"\p{L}")
_START, _END = "^", "$"


def _letters(word: str) -> str:
    """The letters of a word with their marks; none if it has marks alone."""
    if word.isalpha():
        return word
    return _NOT_LETTERS.sub("", word) if _LETTER.search(word) else ""


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words between their marks, and each one's place in its word."""
    codes = np.frombuffer("".join(f"{_START}{w}{_END}" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(w) + 2 for w in words])
    return codes, np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _slots(codes: np.ndarray, order: int) -> np.ndarray:
    """Slot of the gram of ``order`` that ends at each code point (meaningless before a full gram).

    A slot is the gram's whole 64-bit hash, so grams keep apart however many there are.
    """
    every = Hashed(mixed(codes.astype(np.uint64))).every(order)
    return np.concatenate([np.zeros(len(codes) - len(every), np.int64), every.view(np.int64)])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Longest gram at every character of labelled texts, with counts, summed over about a million words."""
    words: dict[str, Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, known in words.items():
            grams: Counter = Counter()
            for word, n in known.items():
                marked = f"{_START}{word}{_END}"
                for end in range(2, len(marked) + 1):
                    grams[marked[max(0, end - ORDER):end]] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.keys(), pa.string()), pa.array(grams.values(), pa.int64())],
                ["lang", "gram", "n"])
        words.clear()

    for rows in pieces(batches):
        for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist(), strict=True):
            known = words.setdefault(lang, Counter())
            for word, n in Counter((text or "").lower().split()).items():
                if letters := _letters(word):
                    known[letters] += n
        if sum(map(len, words.values())) > CACHED_WORDS:
            yield from counted()
    yield from counted()


def kneser_ney(grams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log probability of every gram's last character, and log back-off weight of every context.

    ``grams (lang, gram, n)`` has the longest gram at each character with its count.  Shorter grams
    count the different characters before them; those at a word's start have nothing before them and
    keep their plain count.  Returns ``lang, gram, n, log`` and ``lang, gram, log``.
    """
    size, shorter = F.length("gram"), F.expr("substring(gram, 2)")
    tables = {ORDER: grams.where(size == ORDER)}
    for order in range(ORDER - 1, 0, -1):
        before = tables[order + 1].select("lang", shorter.alias("gram")).groupBy("lang", "gram").agg(F.count("*").alias("n"))
        tables[order] = materialize(before.unionByName(grams.where(size == order)))
    counts = tables[1]
    for order in range(2, ORDER + 1):
        counts = counts.unionByName(tables[order])
    ones, twos = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discounts = counts.groupBy("lang", size.alias("size")).agg(
        F.when((ones > 0) & (twos > 0), ones / (ones + 2 * twos)).otherwise(0.5).alias("discount"), F.count("*").alias("kinds"))
    contexts = counts.groupBy("lang", F.expr("left(gram, length(gram) - 1)").alias("context")).agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds"))
    contexts = materialize(contexts.withColumn("size", F.length("context") + 1).join(
        F.broadcast(discounts.drop("kinds")), ["lang", "size"]).withColumn("back", F.col("discount") * F.col("kinds") / F.col("total")))
    lower = discounts.where("size = 1").select("lang", F.lit("").alias("shorter"), (1 / (F.col("kinds") + 1)).alias("lower"))
    chances = []
    for order in range(1, ORDER + 1):
        own = contexts.where(F.col("size") == order).select("lang", "context", "total", "discount", "back")
        chance = (F.col("n") - F.col("discount")) / F.col("total") + F.col("back") * F.col("lower")
        chances.append(materialize(
            tables[order].withColumn("context", F.expr("left(gram, length(gram) - 1)")).withColumn("shorter", shorter)
            .join(own, ["lang", "context"]).join(lower, ["lang", "shorter"]).select("lang", "gram", "n", chance.alias("chance"))))
        lower = chances[-1].select("lang", F.col("gram").alias("shorter"), F.col("chance").alias("lower"))
    every = chances[0]
    for chance in chances[1:]:
        every = every.unionByName(chance)
    return (every.select("lang", "gram", "n", F.log("chance").alias("log")),
            contexts.select("lang", F.col("context").alias("gram"), F.log("back").alias("log")))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams with their values as arrays of slots, one row for a language, kind and order in a batch."""
    for rows in batches:
        for (lang, kind, order), own in rows.to_pandas().groupby(["lang", "kind", "gram_order"]):
            codes = np.frombuffer("".join(own["gram"]).encode("utf-32-le"), np.uint32)
            last = np.arange(len(own)) * order + order - 1
            slots = _slots(codes, order)[last] if order else last * 0
            context, shorter = (_slots(codes, order - 1)[last - back] if order > 1 else slots * 0 for back in (1, 0))
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang], pa.string()), "kind": pa.array([kind], pa.string()), "gram_order": pa.array([order], pa.int32()),
                "slots": pa.array([slots], pa.list_(pa.int64())), "values": pa.array([own["log"].to_numpy()], pa.list_(pa.float64())),
                "contexts": pa.array([context], pa.list_(pa.int64())), "shorter": pa.array([shorter], pa.list_(pa.int64()))})


class Model:
    """The languages' tables side by side: per order, sorted slots and a column of values a language."""

    def __init__(self, rows: pa.Table, limits: dict[str, float]) -> None:
        self.langs = sorted(limits)
        self.limits = np.array([limits[lang] for lang in self.langs])
        self.tables: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}
        parts = rows.combine_chunks().to_batches()
        packed = {c: [a.values.to_numpy() for part in parts for a in part.column(c)] for c in ("slots", "values", "contexts", "shorter")}
        keys = list(zip(*(rows.column(c).to_pylist() for c in ("kind", "gram_order", "lang")), strict=True))
        for kind, order in sorted({key[:2] for key in keys}):
            own = [i for i, key in enumerate(keys) if key[:2] == (kind, order)]
            slots, first = np.unique(np.concatenate([packed["slots"][i] for i in own]), return_index=True)
            values = np.full((len(slots), len(self.langs)), np.nan if kind == "log" else 0.0)
            for i in own:
                values[np.searchsorted(slots, packed["slots"][i]), self.langs.index(keys[i][2])] = packed["values"][i]
            if kind == "log":
                # A gram that only some languages know gets its backed-off value in the others.
                contexts, shorter = (np.concatenate([packed[c][i] for i in own])[first] for c in ("contexts", "shorter"))
                backed = self._look_up("back", order - 1, contexts)[0]
                backed += self._look_up("log", order - 1, shorter)[0] if order > 1 else -np.log(len(slots) + 1)
                values = np.where(np.isnan(values), backed, values)
            self.tables[kind, order] = (slots, values)

    def _look_up(self, kind: str, order: int, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values at ``slots``, 0 where there is none, and whether there is one."""
        known, values = self.tables.get((kind, order), (np.zeros(1, np.int64) - 1, np.zeros((1, len(self.langs)))))
        place = np.minimum(np.searchsorted(known, slots), len(known) - 1)
        found = known[place] == slots
        return values[place] * found[:, None], found

    def scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, by row."""
        codes, place = _code_points(words)
        slots = {order: _slots(codes, order) for order in range(1, ORDER + 1)}
        slots[0] = slots[1] * 0
        total = np.zeros((len(codes), len(self.langs)))
        longest = np.minimum(place + 1, ORDER)
        left = np.flatnonzero(place > 0)
        for order in range(ORDER, 0, -1):
            due = longest[left] >= order
            at, left = left[due], left[~due]
            values, found = self._look_up("log", order, slots[order][at])
            total[at] += values
            at = at[~found]
            total[at] += self._look_up("back", order - 1, slots[order - 1][at - 1])[0]
            left = np.concatenate([left, at])
        total[left] -= np.log(len(self.tables["log", 1][0]) + 1)
        return np.add.reduceat(total, np.flatnonzero(place == 0), axis=0)


def _predict(shared):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        known: dict[str, int] = {}
        rows_of = np.zeros((0, len(model.langs) + 1))
        for rows in pieces(batches):
            texts = [(t or "").lower().split() for t in rows.column("text").to_pylist()]
            if len(known) > CACHED_WORDS:  # bounds the memory; scores stay the same
                known, rows_of = {}, rows_of[:0]
            new = list({w for words in texts for w in words if w not in known})
            letters = [_letters(w) for w in new]
            lengths = np.array([len(w) + 1 if w else 0 for w in letters], dtype=np.float64)
            scored = model.scores(letters) * (lengths > 0)[:, None] if new else rows_of[:0, 1:]
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            rows_of = np.concatenate([rows_of, np.column_stack([lengths, scored])])
            sums = np.array([rows_of[[known[w] for w in words]].sum(axis=0) if words else np.zeros(rows_of.shape[1]) for words in texts])
            size = sums[:, 0]
            entropy = -sums[:, 1:] / np.maximum(size, 1)[:, None]
            best = entropy.argmin(axis=1)
            least = entropy[np.arange(len(best)), best]
            chance = 1 / np.exp((least[:, None] - entropy) * np.minimum(size, 40)[:, None]).sum(axis=1)
            empty = size == 0
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(["und" if e else model.langs[b] for b, e in zip(best, empty, strict=True)], pa.string()),
                 pa.array(np.where(empty, 0.0, chance)), pa.array(np.where(empty, np.nan, least), from_pandas=True),
                 pa.array(empty | (least > model.limits[best]))],
                ["doc_id", "lang_pred", "score", "entropy", "rejected"])
    return predict


def fit_languages(labelled: DataFrame) -> Model | None:
    """A model of every language in ``labelled (text, lang)``; None if no text has a letter.

    Counts cover every row.  Rows without a language are ignored.
    """
    counted = labelled.where("lang is not null").select("lang", "text").mapInArrow(_count_grams, "lang string, gram string, n long")
    grams = materialize(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    if grams.isEmpty():
        return None
    logs, backs = kneser_ney(grams)
    # A character's surprise is that of its longest gram: a full one, or one from the word's start.
    surprise = logs.where((F.length("gram") == ORDER) | F.col("gram").startswith(_START))
    mean = F.sum(-F.col("n") * F.col("log")) / F.sum("n")
    square = F.sum(F.col("n") * F.col("log") * F.col("log")) / F.sum("n")
    limits = surprise.groupBy("lang").agg(mean.alias("mean"), F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))).alias("deviation"))
    values = logs.select("lang", F.lit("log").alias("kind"), F.length("gram").alias("gram_order"), "gram", "log").unionByName(
        backs.select("lang", F.lit("back").alias("kind"), F.length("gram").alias("gram_order"), "gram", "log"))
    rows = values.mapInArrow(_packed, "lang string, kind string, gram_order int, slots array<long>, values array<double>, "
                             "contexts array<long>, shorter array<long>")
    return Model(rows.toArrow(), {r["lang"]: r["mean"] + REJECT_DEVIATIONS * r["deviation"] for r in limits.collect()})


def _sample(labelled: DataFrame, most: int) -> DataFrame:
    """Rows of about ``most`` bytes of text a language, chosen by a hash of their id."""
    sizes = labelled.where("lang is not null").groupBy("lang").agg(F.sum(F.octet_length("text").cast("long")).alias("size")).collect()
    shares = [F.lit(x) for r in sizes for x in (r["lang"], min(1.0, most / (r["size"] or 1)))]
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(draw < F.element_at(F.create_map(*shares), F.col("lang"))) if sizes else labelled.limit(0)


def identify_languages(documents: DataFrame, learn: Column, sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Language of every document (``doc_id, text``), learnt from the rows of ``documents`` where ``learn``.

    Returns ``doc_id, lang_pred, score, entropy, rejected``: the language with the lowest cross-entropy per
    character, the certainty of that choice from 0 to 1, that cross-entropy in nats, and whether the
    text is unlike any of the languages.  A text that is null or has no letters is ``und``, score 0,
    and rejected; so is every text when nothing could be learnt.  ``lang`` is read only to learn.
    Repeated rows give one row each; other columns are ignored.

    Models learn from about ``sample_bytes`` of text a language, so their size is bounded; they are fitted on
    fewer texts where there are fewer.  Every document is identified from its whole text.  Case, digits and punctuation are ignored, and a word's characters are predicted within the word, so
    each distinct word is scored once.
    """
    model = fit_languages(_sample(documents.where(learn), sample_bytes))
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    if model is None:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("entropy"), F.lit(True).alias("rejected"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double, entropy double, rejected boolean")
