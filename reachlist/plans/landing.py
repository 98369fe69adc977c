"""Table-level jobs over the landing area: header audits, raw text lines and file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachlist.operators import audit as au
from reachlist.operators import headers as hd
from reachlist.operators import report as rp
from reachlist.sources import text_lists as tl
from reachlist.tables import load_tables

# Sanitized header names: each of space and -/%$#@<>+*?&)( becomes "_".
SANITIZE_HEADERS_SQL = r"""
SELECT file_id, position,
       regexp_replace(header, '[ \-/%$#@<>+*?&)(]', '_', 'g') AS name
FROM list_headers
"""

AUDIT_HEADER_HEALTH_SQL = """
WITH s AS (SELECT file_id, count(*) AS n, bool_or(trim(header) = '') AS blank
           FROM list_headers GROUP BY file_id)
SELECT f.file_id, coalesce(s.n, 0) AS n_columns, coalesce(s.n, 0) < 4 AS few_columns,
       coalesce(s.blank, false) AS blank_name,
       NOT (lower(f.file_name) LIKE '%.csv' OR lower(f.file_name) LIKE '%.txt'
            OR lower(f.file_name) LIKE '%.xlsx') AS unsupported
FROM list_files f LEFT JOIN s ON s.file_id = f.file_id
WHERE f.kind IN ('list', 'suppression')
"""

SNIFF_DELIMITER_SQL = """
SELECT l.file_id,
       sum(length(l.line) - length(replace(l.line, '|', '')))::BIGINT AS pipes,
       sum(length(l.line) - length(replace(l.line, chr(9), '')))::BIGINT AS tabs,
       CASE WHEN sum(length(l.line) - length(replace(l.line, '|', '')))
                 > sum(length(l.line) - length(replace(l.line, chr(9), ''))) THEN '|'
            WHEN sum(length(l.line) - length(replace(l.line, '|', '')))
                 < sum(length(l.line) - length(replace(l.line, chr(9), ''))) THEN 'tab'
            ELSE 'unknown' END AS delimiter
FROM list_lines l JOIN list_files f ON f.file_id = l.file_id
WHERE lower(f.file_name) LIKE '%.txt'
GROUP BY l.file_id
"""

COUNT_ROWS_SQL = """
SELECT f.file_id,
       (CASE WHEN f.kind = 'list' THEN (SELECT count(*) FROM list_rows r WHERE r.file_id = f.file_id)
             WHEN f.kind = 'suppression'
             THEN (SELECT count(*) FROM suppression_rows s WHERE s.file_id = f.file_id)
             ELSE 0 END
        + (SELECT count(*) FROM list_lines l WHERE l.file_id = f.file_id
           AND (f.kind = 'feed' OR l.line_no <> 0)))::BIGINT AS n_rows
FROM list_files f
"""


def sanitize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw header names made safe column names."""
    return hd.sanitize_headers(load_tables(spark, data_dir).list_headers)


def dedupe_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitized header names numbered so each is unique within its file."""
    return hd.dedupe_headers(load_tables(spark, data_dir).list_headers)


def canonical_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of every landed file recognised and renamed."""
    return hd.canonical_headers(load_tables(spark, data_dir).list_headers)


def agency_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and agency-layout columns of every landed file recognised and renamed."""
    return hd.agency_headers(load_tables(spark, data_dir).list_headers)


def suppression_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns recognised with the suppression-list rule set, for suppression files."""
    from pyspark.sql import functions as F
    t = load_tables(spark, data_dir)
    supp = t.list_files.where(F.col("kind") == "suppression").select("file_id")
    return hd.suppression_headers(t.list_headers.join(supp, "file_id", "left_semi"))


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys each landed file lacks after header recognition."""
    return au.missing_keys(load_tables(spark, data_dir).list_headers)


def detect_match_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match type each landed file supports."""
    return au.detect_match_type(load_tables(spark, data_dir).list_headers)


def audit_header_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for list and suppression files whose header row looks wrong."""
    t = load_tables(spark, data_dir)
    return au.audit_header_health(t.list_files, t.list_headers)


def ensure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which key and layout columns each file has; absent ones are padded as NULL text."""
    return au.ensure_columns_report(load_tables(spark, data_dir).list_headers)


def audit_agency_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency-layout fields found, possibly present or missing per landed list file."""
    t = load_tables(spark, data_dir)
    return au.audit_agency_layout(t.list_headers, t.list_files, t.campaigns)


def sniff_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipe or tab delimiter of every landed text file, decided over the whole file."""
    t = load_tables(spark, data_dir)
    return tl.sniff_delimiter(t.list_files, t.list_lines)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every landed list, suppression and feed file."""
    t = load_tables(spark, data_dir)
    return rp.count_rows(t.list_files, t.list_rows, t.suppression_rows, t.list_lines)
