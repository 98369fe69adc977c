"""Intake of landed client lists: read, stage under a name of their own, quarantine, report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlist.operators import audit as au
from reachlist.operators import edit as ed
from reachlist.operators import layouts as ly
from reachlist.operators import terms as tm
from reachlist.session import materialize, work_dir
from reachlist.sources import sinks
from reachlist.sources.csv_lists import delivered_headers, parse_csv_lists
from reachlist.sources.text_lists import is_text_file, parse_text_lines
from reachlist.tables import Tables, load_tables


def read_text_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every landed text list file, named by the cleaned header.

    Lines of the wrong width go to ``quarantine/`` and files without a clear delimiter to
    ``unclear/``, both in a fresh folder under the session's checkpoint folder.
    """
    t = load_tables(spark, data_dir)
    parse = parse_text_lines(t.list_files, t.list_lines)
    out = work_dir(spark, f"text-lists-{uuid.uuid4().hex}")
    parse.quarantine.write.parquet(f"{out}/quarantine")
    parse.unclear.write.parquet(f"{out}/unclear")
    return parse.cells


def read_csv_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every comma-separated list file; records of the wrong width are written to quarantine."""
    parse = parse_csv_lists(load_tables(spark, data_dir).csv_files)
    parse.quarantine.write.parquet(work_dir(spark, f"csv-lists-{uuid.uuid4().hex}/quarantine"))
    return parse.cells


def read_list_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names of every delivered text and comma-separated file, read from the files themselves."""
    t = load_tables(spark, data_dir)
    return delivered_headers(t.list_files, t.list_lines, t.csv_files)


def _landed_records(t: Tables, files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Records of the list files, those of the wrong width, and the ids of the readable files."""
    text = parse_text_lines(files, t.list_lines)
    headed = t.list_lines.where("line_no = 0").select("file_id").distinct()
    clear = (files.where(is_text_file(F.col("file_name"))).join(headed, "file_id", "left_semi")
             .join(text.unclear, "file_id", "left_anti").select("file_id"))
    csv_ids = files.where(F.lower("file_name").endswith(".csv")).select("file_id")
    csv = parse_csv_lists(t.csv_files.join(csv_ids, "file_id", "left_semi"))
    books = files.where(F.lower("file_name").endswith(".xlsx")).select("file_id")
    columns = [c for c in t.list_rows.columns if c not in ("row_id", "file_id", "line_no")]
    sheets = t.list_rows.join(books, "file_id", "left_semi").select(
        "file_id", F.col("line_no").cast("bigint").alias("record_no"),
        F.array(*[F.lit(c) for c in columns]).alias("header"), F.array(*columns).alias("fields"))
    text_records = text.records.select("file_id", F.col("line_no").cast("bigint").alias("record_no"), "header", "fields")
    broken = text.quarantine.select("file_id", F.col("line_no").cast("bigint").alias("record_no"),
                                    F.col("line").alias("record"), "n_fields", "n_expected")
    return (text_records.unionByName(csv.records).unionByName(sheets), broken.unionByName(csv.quarantine),
            clear.unionByName(csv.headers.select("file_id")).unionByName(books))


def stage_lists(t: Tables, base: str) -> DataFrame:
    """Stage the landed client lists under ``base`` and report ``file_id, campaign_id, table_name, status,
    staged_rows, quarantined_rows``.

    Every file gets a table of its own within its campaign.  ``status`` is ``unsupported`` for an unknown
    file type, ``unreadable`` for a file without header row or clear delimiter, ``name taken`` when a
    readable file that landed earlier (or then the one of lower id) has the name, else ``staged``.  Records
    of the wrong width are in ``quarantine/``, the others in ``tables/``.
    """
    files = t.list_files.where("kind = 'list'")
    records, broken, readable = _landed_records(t, files)
    ending = F.lower(F.regexp_extract("file_name", r"(\.[^.]*)$", 1))
    known = (files.select("file_id", "landed_at", ending.isin(*au.SUPPORTED_EXTENSIONS).alias("supported"))
             .join(ed.staging_names(t.list_files).drop("clash"), "file_id")
             .join(readable.withColumn("readable", F.lit(True)), "file_id", "left"))
    owner = (known.where("readable").groupBy("campaign_id", "table_name")
             .agg(F.min(F.struct("landed_at", "file_id")).alias("first")))
    status = materialize(known.join(owner, ["campaign_id", "table_name"], "left").select(
        "file_id", "campaign_id", "table_name",
        F.when(~F.col("supported"), "unsupported").when(F.col("readable").isNull(), "unreadable")
        .when(F.col("first.file_id") != F.col("file_id"), "name taken").otherwise("staged").alias("status")))
    staged = status.where("status = 'staged'").select("file_id", "campaign_id", "table_name")
    sinks.stage_tables(records.join(staged, "file_id"), f"{base}/tables")
    broken.join(staged, "file_id").write.parquet(f"{base}/quarantine")
    spark = t.spark
    for name, folder in (("staged_rows", "tables"), ("quarantined_rows", "quarantine")):
        written = spark.read.schema("file_id bigint").parquet(f"{base}/{folder}")
        counts = written.groupBy("file_id").agg(F.count("*").alias(name))
        status = status.join(counts, "file_id", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("bigint")))
    return status


def stage_landed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every landed client list into a fresh folder and report what became of each file."""
    return stage_lists(load_tables(spark, data_dir), work_dir(spark, f"staged-{uuid.uuid4().hex}"))


def job_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings about every campaign's lists and requests, and whether they block its job.

    Staging names that clash and, for campaigns with the agency layout, columns that mention a segment
    without being one of its three segment columns block a job.  Missing match keys, doubtful header rows,
    and unknown or repeated drug terms only warn.
    """
    t = load_tables(spark, data_dir)
    files = t.list_files.where("kind = 'list'").select("file_id", "campaign_id")
    requests = t.addon_requests.select("addon_id", "campaign_id")
    headers = t.list_headers.join(files, "file_id", "left_semi")
    name = F.lower(F.regexp_replace("header", r"^\s+|\s+$", ""))
    agency = ly.route_layouts(t.campaigns).where("layout = 'agency'")
    findings = {
        "missing_keys": au.missing_keys(headers).join(files, "file_id"),
        "bad_headers": au.audit_header_health(t.list_files, t.list_headers)
        .where("few_columns OR blank_name OR unsupported").join(files, "file_id"),
        "unknown_terms": tm.unknown_terms(t.addon_requests, t.drug_vocab).join(requests, "addon_id"),
        "repeated_terms": tm.duplicate_terms(t.addon_requests).join(requests, "addon_id"),
        "name_clashes": ed.staging_names(t.list_files).where("clash").join(files.select("file_id"), "file_id"),
        "open_segments": headers.where(name.contains("segment") & ~name.isin(*au.SEGMENT_FIELDS))
        .join(files, "file_id").join(agency, "campaign_id"),
    }
    rows = None
    for finding, found in findings.items():
        tagged = found.select("campaign_id", F.lit(finding).alias("finding"))
        rows = tagged if rows is None else rows.unionByName(tagged)
    counts = rows.groupBy("campaign_id").agg(*[F.count_if(F.col("finding") == f).alias(f) for f in findings])
    return (t.campaigns.select("campaign_id").join(counts, "campaign_id", "left").fillna(0, list(findings))
            .withColumn("blocked", (F.col("name_clashes") > 0) | (F.col("open_segments") > 0)))
