"""A corpus made ready for training: five stages over the documents table.

Run it with ``run(spark, data_dir)``.  Each stage takes ``(spark, docs, data_dir)``; its result is written
and read again as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlist.llm.decontamination import leaked_items
from reachlist.llm.jobs import held_out
from reachlist.llm.language_id import identify_languages
from reachlist.llm.minhash_join import near_duplicates
from reachlist.llm.mixing import mix_sources
from reachlist.llm.sharding import shard_documents
from reachlist.session import work_dir


def _keyed(docs: DataFrame, name: str = "doc_id") -> DataFrame:
    """Rows with a key of their own as ``name``, the same in every reading: ids may be missing or repeated."""
    return docs.withColumn(name, F.monotonically_increasing_id())


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    gone = rows.select(F.col("doc_id").alias("_row"))
    return _keyed(docs, "_row").join(gone, "_row", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages.

    Texts that are null or have no letter, or are unlike all languages, go; so does every text when none is labelled.
    """
    return _without(docs, identify_languages(_keyed(docs), ~held_out()).where("rejected"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, repeated rows included; null and blank texts stay."""
    return _without(docs, near_duplicates(_keyed(docs)).where("not kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and blank texts hold none."""
    return _without(docs, leaked_items(_keyed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: a document taken twice is there twice.

    Rows without a source form a source of their own.
    """
    copies = mix_sources(_keyed(docs)).where("copies > 0").select(F.col("doc_id").alias("_row"), "copies")
    repeated = _keyed(docs, "_row").join(copies, "_row").withColumn("_copy", F.explode(F.expr("sequence(1, copies)")))
    return repeated.select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document of the mix with its shard and its place there, null texts included."""
    return shard_documents(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written under the session's checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
