"""Incremental ingest of landed text list lines with Structured Streaming.

Raw lines ``(file_id, line_no, line)`` arrive as Parquet files in a landing folder, possibly a file's
lines spread over several arrivals.  A file's delimiter is the more frequent of pipe and tab over all of its
lines, so it is known for certain only at the end.  Three tables grow by one folder a micro-batch:

* ``lines``: the new lines; the stream keeps the keys of those it has seen as state, so copies are dropped,
* ``counters``: the pipes and tabs that the batch adds to each file, which add up to the file's,
* ``parsed``: the new lines cut into fields by the delimiter so far.

Only if new lines turn the balance of a file are its earlier lines cut again.  Readers take the rows cut by each
file's current delimiter and compare them with its header then.  A replayed micro-batch starts from the
state before it and rewrites its own folders, so a stop and restart neither loses nor repeats cells.  Once every
line has arrived the cells equal a batch parse of the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from reachlist.sources.text_lists import (
    PIPE,
    TAB,
    TextListParse,
    by_header,
    clear_delimiter,
    count_char,
    is_text_file,
    split_fields,
)

LINE_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])


def _table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.option("basePath", f"{out_dir}/{name}").parquet(f"{out_dir}/{name}")


def _delimiters(counters: DataFrame) -> DataFrame:
    """``file_id, delimiter`` from the sum of all counters."""
    total = counters.groupBy("file_id").agg(F.sum("pipes").alias("pipes"), F.sum("tabs").alias("tabs"))
    return total.select("file_id", clear_delimiter("pipes", "tabs").alias("delimiter"))


def process_lines(spark: SparkSession, batch: DataFrame, list_files: DataFrame, out_dir: str, batch_id: int) -> None:
    """Store one batch of new lines with their counters, and cut what needs cutting (see module docstring)."""
    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
        return spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}/batch={batch_id}")
    texts = list_files.where((F.col("kind") == "list") & is_text_file(F.col("file_name"))).select("file_id")
    lines = store(batch.select("file_id", "line_no", "line").join(texts, "file_id", "left_semi"), "lines")
    added = store(lines.groupBy("file_id").agg(F.sum(count_char(F.col("line"), PIPE)).cast("bigint").alias("pipes"),
                                               F.sum(count_char(F.col("line"), TAB)).cast("bigint").alias("tabs")), "counters")
    earlier = (_table(spark, out_dir, "counters").where(F.col("batch") < batch_id)
               .join(added.select("file_id"), "file_id", "left_semi").drop("batch"))
    now = _delimiters(earlier.unionByName(added))
    turned = _delimiters(earlier).withColumnRenamed("delimiter", "before").join(now, "file_id").where("before != delimiter")
    if not turned.isEmpty():
        old = _table(spark, out_dir, "lines").where(F.col("batch") < batch_id).drop("batch")
        lines = lines.unionByName(old.join(turned.select("file_id"), "file_id", "left_semi"))
    store(lines.join(now, "file_id").withColumn("fields", split_fields(F.col("line"), F.col("delimiter"))), "parsed")


def start_list_ingest(spark: SparkSession, landing_dir: str, list_files: DataFrame, out_dir: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over ``landing_dir``; results go under ``out_dir``."""
    fresh = spark.readStream.schema(LINE_SCHEMA).parquet(landing_dir).dropDuplicates(["file_id", "line_no"])
    writer = (fresh.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_lines(spark, df, list_files, out_dir, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_lists(spark: SparkSession, out_dir: str) -> TextListParse:
    """Everything ingested so far, as :func:`reachlist.sources.text_lists.parse_text_lines` gives it."""
    counters = _table(spark, out_dir, "counters")
    current = _delimiters(counters)
    # A file whose balance turned twice has rows of the same delimiter from two batches.
    parsed = (_table(spark, out_dir, "parsed").join(current, ["file_id", "delimiter"], "left_semi")
              .dropDuplicates(["file_id", "line_no"]))
    sums = counters.groupBy("file_id").agg(F.sum("pipes").alias("pipes"), F.sum("tabs").alias("tabs"))
    unclear = sums.withColumn("delimiter", clear_delimiter("pipes", "tabs")).where("delimiter = 'unknown'")
    return by_header(parsed.where("delimiter != 'unknown'").select("file_id", "line_no", "line", "fields"), unclear)


def ingested_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """``file_id, line_no, position, header, value`` of every parsed cell so far."""
    return ingested_lists(spark, out_dir).cells
