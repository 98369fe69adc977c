"""Spark session helpers: a tuned builder and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "reachlist", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    AQE coalesces small shuffle partitions, splits skewed join partitions and turns
    shuffle joins into broadcast joins once a side is measured small at run time.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    A session whose executors run in the driver's own process may leave it unset; a fresh
    private folder is then made.  On a cluster such a folder would lie on one machine, so a
    missing setting is an error there.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="reachlist-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for a job's durable intermediate state."""
    return os.path.join(checkpoint_dir(spark), name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return a frame reading it back.

    Used where one intermediate result feeds several branches of a plan (a capped audience is
    counted, joined back and ranked): the branches then read the stored rows instead of each
    recomputing the whole matching lineage.  The checkpoint is reliable, so it survives the
    loss of the executors that wrote it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
