"""Export jobs: the files the matching step and the client receive.

Each writes one distributed dataset, partitioned per campaign (or per file) so every campaign's
file is a folder of its own, with a header row and NULL written as an empty field.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reachlist.plans import lists, targeting
from reachlist.sources import sinks


def export_list_keys(spark: SparkSession, data_dir: str, out: str) -> None:
    """Tab-separated key extract of every campaign's list rows, one folder per campaign."""
    sinks.write_extract(lists.prepare_list_keys(spark, data_dir), out, partition_by=("campaign_id",))


def export_suppression(spark: SparkSession, data_dir: str, out: str) -> None:
    """Tab-separated suppression extract, one folder per campaign."""
    extract = lists.suppression_extract(spark, data_dir).drop("has_names")
    sinks.write_extract(extract, out, partition_by=("campaign_id",))


def export_feed_suppression(spark: SparkSession, data_dir: str, out: str) -> None:
    """The flagged feed records as one pipe-delimited file set with a header."""
    sinks.write_delimited(lists.feed_suppression(spark, data_dir), out, sep="|")


def export_agency_files(spark: SparkSession, data_dir: str, out: str) -> None:
    """Tab-separated agency data-sharing file, one folder per campaign; absent fields empty."""
    sinks.write_extract(targeting.layout_agency(spark, data_dir), out, partition_by=("campaign_id",))
