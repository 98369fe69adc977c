"""The clean lookup table: redelivered lookup events merged by ``lookup_id``.

The table is a Parquet dataset with one sub-folder per merged batch (``batch=<id>``).  An
upsert appends only the lookup ids the table does not hold yet, found with an anti-join on
``lookup_id``.  Redeliveries are identical, so

* replaying a batch (same id) rewrites the same folder with the same rows,
* a batch whose ids are all known appends nothing, and
* batches merged in any order leave the same rows,

which makes the merge idempotent.  Nothing already written is overwritten except the folder
of the batch being replayed, so a failed merge is repaired by running it again.  Upserts of
one table run one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlist.operators.addons import merge_lookups

BATCH_COLUMN = "batch"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_lookup_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the lookup table (one per ``lookup_id``)."""
    return spark.read.option("basePath", table).parquet(table).drop(BATCH_COLUMN)


def upsert_lookups(spark: SparkSession, batch: DataFrame, table: str, batch_id: str) -> None:
    """Merge a batch of raw lookup events into the table at ``table``."""
    if "=" in batch_id or "/" in batch_id:
        raise ValueError("batch_id must not contain '=' or '/'")
    target = f"{table}/{BATCH_COLUMN}={batch_id}"
    merged = merge_lookups(batch)
    if _exists(spark, table):
        known = (spark.read.option("basePath", table).parquet(table)
                 .where(F.col(BATCH_COLUMN).cast("string") != batch_id).select("lookup_id"))
        merged = merged.join(known, "lookup_id", "left_anti")
    merged.write.mode("overwrite").parquet(target)
