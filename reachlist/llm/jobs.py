"""Corpus jobs over whole tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlist.llm import embedding_links as embeddings
from reachlist.llm import (
    decontamination,
    language_id,
    lexical_search,
    line_index,
    minhash_join,
    mixing,
    repeated_passages,
    repeated_strings,
    sharding,
    spelling,
    token_counts,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights 1, 2, 3 takes of every document."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts, copies together."""
    return sharding.shard_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings of equal label at a cosine of 0.98."""
    return embeddings.embedding_links(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by four-word shingles at a similarity of 0.8."""
    return minhash_join.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def held_out() -> Column:
    """A third of all documents, told by a checksum of their id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines of ten characters or more that an earlier document has."""
    return _digest(line_index.remove_repeated_lines(_table(spark, data_dir, "documents")))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from those that are not held out."""
    documents = _table(spark, data_dir, "documents")
    found = language_id.identify_languages(documents, ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 35 words that occur anywhere else."""
    return _digest(repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"), length=35))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without strings of 400 bytes that occur anywhere else."""
    return _digest(repeated_strings.remove_repeated_strings(_table(spark, data_dir, "documents"), length=400))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents grouped with the usual spelling one edit away."""
    return spelling.spelling_variants(spelling.count_words(_table(spark, data_dir, "documents")))


def _digest(cleaned: DataFrame) -> DataFrame:
    """The kept text as its SHA-256."""
    return cleaned.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")
