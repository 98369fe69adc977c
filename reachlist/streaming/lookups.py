"""Per-member lookup counts of behavioural add-on requests, kept up to date by a stream.

Lookup events arrive as Parquet files in a landing folder, in arrival (``received_at``) order, late rows and
redeliveries included.  The stream keeps the ids of the lookups that it has counted as keyed state, so a
redelivery is dropped on arrival and no micro-batch reads what earlier ones stored.  A lookup counts in the
window of its own ``looked_up_at``, so a row that arrives months late still counts where it belongs; no
watermark drops it.

Each micro-batch writes the daily totals per member and drug that it adds under ``totals/batch=<id>``.  A
replayed one starts from the state before it and rewrites its own folder with the same rows, so a stop and restart
neither loses nor repeats a lookup.  Requests meet the sum over all batches when the counts are read: a lookup
counts for very many requests, and so stored counts would outgrow the log.

The state has one small row per lookup of a wanted drug.  For a long log, let it lie on the executors' disks:
sessions of `reachlist.session.build_session` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachlist.operators.addons import (
    LookupWindows,
    count_lookups,
    counting_tasks,
    daily_totals,
    lookup_criteria,
    lookup_windows,
    wanted_lookups,
)


def store_counts(batch: DataFrame, windows: LookupWindows, state_dir: str, batch_id: int) -> None:
    """Store what one micro-batch of new lookups adds to the counts, and the criteria that it was read for."""
    windows.criteria.write.mode("overwrite").parquet(f"{state_dir}/criteria/batch={batch_id}")
    daily_totals(batch).write.mode("overwrite").parquet(f"{state_dir}/totals/batch={batch_id}")


def start_lookup_stream(spark: SparkSession, landing_dir: str, schema, requests: DataFrame,
                        campaigns: DataFrame, drug_vocab: DataFrame, state_dir: str,
                        checkpoint: str, available_now: bool = True,
                        files_a_batch: int | None = None) -> StreamingQuery:
    """Start counting qualifying lookups arriving in ``landing_dir``.

    A micro-batch takes every file that has arrived, or ``files_a_batch`` of them.  The requests are those of
    the start; new ones need a stream with a state and a checkpoint of its own.
    """
    windows = lookup_windows(lookup_criteria(requests, campaigns, drug_vocab))
    stream = spark.readStream.schema(schema)
    if files_a_batch:
        stream = stream.option("maxFilesPerTrigger", files_a_batch)
    fresh = wanted_lookups(stream.parquet(landing_dir), windows).dropDuplicates(["lookup_id"])
    writer = (fresh.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: store_counts(batch, windows, state_dir, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``addon_id, userid, n_lookups`` over every lookup counted so far."""
    criteria, stored = (spark.read.option("basePath", f"{state_dir}/{name}").parquet(f"{state_dir}/{name}").drop("batch")
                        for name in ("criteria", "totals"))
    windows = lookup_windows(criteria.distinct())
    dealt = stored.repartition(counting_tasks(stored, windows), "userid")
    return count_lookups(dealt.groupBy("userid", "drug_key", "at").agg(F.sum("n").alias("n")), windows)
