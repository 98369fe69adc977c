"""Criteria of add-on requests: drug terms, occupations and specialties.

Requests arrive as text typed by an analyst.  These operators split them into rows, check
drug terms against the vocabulary and suggest corrections for misspellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlist.functions.terms import LIST_SEPARATOR, closeness, is_blank, split_occupations, split_terms
from reachlist.operators.joins import broadcast_if_small

DEFAULT_PERIOD_DAYS = 31


def request_terms(requests: DataFrame) -> DataFrame:
    """``addon_id, position, term``: each request's drug terms in typed order from 0."""
    return (requests.where(F.col("drugs").isNotNull())
            .select("addon_id", F.posexplode(split_terms("drugs")).alias("position", "term"))
            .select("addon_id", F.col("position").cast("int"), "term"))


def vocabulary(drug_vocab: DataFrame) -> DataFrame:
    """Distinct trimmed drug names; case is kept, NULL and empty are left out."""
    return (drug_vocab.select(F.trim("drug").alias("drug"))
            .where(F.col("drug").isNotNull() & (F.col("drug") != "")).distinct())


def specialty_lists(requests: DataFrame, specialty_vocab: DataFrame) -> DataFrame:
    """``specialties, specialty_list``: the names in every different non-blank specialty text.

    A text is split at ``", "``, but known names that hold one stay whole: ``Oncology, Surgery, General`` gives
    ``Oncology`` and ``Surgery, General`` when the latter is known.  From left to right, the longest known name
    that starts at an item is taken.  Runs of items meet the vocabulary in a join, whatever its size.
    """
    names = specialty_vocab.where(F.contains("specialty", F.lit(LIST_SEPARATOR))).select(F.col("specialty").alias("name")).distinct()
    longest = names.agg(F.max(F.size(F.split("name", LIST_SEPARATOR)))).first()[0] or 2
    texts = requests.where(~is_blank("specialties")).select("specialties").distinct().withColumn(
        "items", F.split("specialties", LIST_SEPARATOR))
    runs = texts.select("specialties", "items", F.explode(F.expr("sequence(0, size(items) - 1)")).alias("at")).select(
        "specialties", "items", "at", F.explode(F.expr(f"sequence(2, {longest})")).alias("n")).where("at + n <= size(items)")
    known = (runs.select("specialties", "at", "n", F.expr("array_join(slice(items, at + 1, n), ', ')").alias("name"))
             .join(names, "name", "left_semi").groupBy("specialties", "at").agg(F.max("n").alias("n"))
             .groupBy("specialties").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("known")))
    taken = F.expr("""aggregate(sequence(0, size(items) - 1), struct(0 as next, cast(array() as array<string>) as names),
        (done, at) -> if(at < done.next, done, struct(
            at + coalesce(try_element_at(known, at), 1) as next,
            concat(done.names, array(array_join(slice(items, at + 1, coalesce(try_element_at(known, at), 1)), ', '))) as names)),
        done -> done.names)""")
    return texts.join(known, "specialties", "left").select("specialties", taken.alias("specialty_list"))


def request_specialties(requests: DataFrame, specialty_vocab: DataFrame) -> DataFrame:
    """``addon_id, position, specialty`` for every request with non-blank specialties."""
    return (requests.join(specialty_lists(requests, specialty_vocab), "specialties")
            .select("addon_id", F.posexplode("specialty_list").alias("position", "specialty"))
            .select("addon_id", F.col("position").cast("int"), "specialty"))


def request_criteria(requests: DataFrame, specialty_vocab: DataFrame) -> DataFrame:
    """Per request: occupation and specialty arrays, whether any specialty qualifies, and the ``product`` if it has one."""
    product = F.col("product") if "product" in requests.columns else F.lit(None).cast("string").alias("product")
    return requests.join(specialty_lists(requests, specialty_vocab), "specialties", "left").select(
        "addon_id", "campaign_id", "kind", product,
        split_occupations("occupations").alias("occupation_list"),
        is_blank("specialties").alias("any_specialty"),
        "specialty_list",
        F.coalesce("min_lookups", F.lit(1)).alias("min_lookups"),
        F.coalesce("dedupe", F.lit(False)).alias("dedupe"),
    )


def unknown_terms(requests: DataFrame, drug_vocab: DataFrame) -> DataFrame:
    """Drug terms of behavioural requests that no vocabulary drug equals exactly (case matters)."""
    terms = request_terms(requests.where(F.col("kind") == "BDA"))
    vocab = broadcast_if_small(vocabulary(drug_vocab).withColumnRenamed("drug", "term"))
    return terms.join(vocab, "term", "left_anti").select("addon_id", "position", "term")


def duplicate_terms(requests: DataFrame) -> DataFrame:
    """Terms listed at least twice within one behavioural request, with their count."""
    terms = request_terms(requests.where(F.col("kind") == "BDA"))
    return (terms.groupBy("addon_id", "term").agg(F.count("*").alias("n"))
            .where(F.col("n") >= 2))


VOCABULARY_BLOCK = 1000


def suggest_terms(unknown: DataFrame, drug_vocab: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` vocabulary drugs closest to each unknown term, with scores.

    Both sides are compared lower-cased.  ``score = floor(100 * (L - e) / L)`` with ``L`` the
    longer length and ``e`` the edit distance; rank by score descending, then suggestion.
    Each distinct term meets the vocabulary in blocks of about 1,000 names, and only a block's
    ``k`` best leave it, so a vocabulary of any size will do.
    """
    drugs = vocabulary(drug_vocab)
    blocks = drugs.count() // VOCABULARY_BLOCK + 1
    vocab = (drugs.groupBy(F.pmod(F.xxhash64("drug"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list("drug").alias("drugs")))
    wanted = unknown.select("term").distinct().withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    term = F.lower("term")

    def scored(v):
        score = closeness(term, F.lower(v))
        return F.struct((-score).alias("neg"), v.alias("suggestion"), score.alias("score"))

    def best(scores):
        return F.slice(F.array_sort(scores), 1, k)

    found = (wanted.join(vocab, "block").select("term", best(F.transform("drugs", scored)).alias("s"))
             .groupBy("term").agg(best(F.flatten(F.collect_list("s"))).alias("s")))
    return (unknown.join(found, "term").select("addon_id", "position", F.posexplode("s").alias("i", "s"))
            .select("addon_id", "position", (F.col("i") + 1).cast("int").alias("rank"),
                    "s.suggestion", "s.score"))


def describe_criteria(requests: DataFrame) -> DataFrame:
    """Report labels of behavioural requests: occupations, drugs (no apostrophes), period less one."""
    bda = requests.where(F.col("kind") == "BDA")
    terms = F.coalesce(split_terms("drugs"), F.array().cast("array<string>"))
    return bda.select(
        "addon_id",
        F.array_join(split_occupations("occupations"), ", ").alias("occupations_label"),
        F.replace(F.array_join(terms, ", "), F.lit("'"), F.lit("")).alias("drugs_label"),
        (F.coalesce("period_days", F.lit(DEFAULT_PERIOD_DAYS)) - 1).cast("int").alias("period_label"),
    )
