"""Access to the input tables of a data folder.

Each table is one Parquet dataset named after it.  Reads are lazy, so Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "members", "drug_lookups", "drug_vocab", "specialty_vocab", "eligibility",
    "campaigns", "addon_requests", "list_files", "list_headers", "list_rows",
    "list_lines", "suppression_rows", "saved_matches", "layout_clients", "list_cells",
    "csv_files",
)


class Tables:
    """Lazy handles on the Parquet tables of one folder, each read once a job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
