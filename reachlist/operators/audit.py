"""Audits of landed files' header rows, over whole landing areas at once.

Each audit aggregates the header table per file (one row per column of a file), so it is one
shuffle of a small table however many files have landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlist.operators.headers import agency_headers, canonical_headers

MATCH_KEYS = ("npi", "me", "fname", "lname", "zip")
# Columns every padded list extract holds: the match keys and the agency layout's inputs.
PADDED_COLUMNS = ("npi", "me", "fname", "lname", "zip", "address1", "city", "state_code",
                  "clientid", "segment1")
# Fields of the 17-column agency data-sharing layout, by their recognised input names.
AGENCY_FIELDS = ("npi", "address1", "campaign_type", "city", "fname", "lname", "me", "zip",
                 "clientid", "compasid", "middle_name", "segment1", "specialty", "state_code",
                 "tier", "segment2", "segment3")
SEGMENT_FIELDS = ("segment1", "segment2", "segment3")
SUPPORTED_EXTENSIONS = (".csv", ".txt", ".xlsx")


def _lit_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def names_per_file(named: DataFrame) -> DataFrame:
    """``file_id, names``: the set of recognised column names of each file."""
    return named.groupBy("file_id").agg(F.collect_set(F.lower("name")).alias("names"))


def missing_keys(headers: DataFrame) -> DataFrame:
    """One row per file and match key that none of its recognised columns is named."""
    per_file = names_per_file(canonical_headers(headers))
    missing = F.array_except(_lit_array(MATCH_KEYS), F.col("names"))
    return per_file.select("file_id", F.explode(missing).alias("key_name"))


def match_type_label(has_npi: Column, has_me: Column, has_3pt: Column) -> Column:
    """The match type a list supports from the keys it has."""
    return (F.when(has_npi & has_me, F.when(has_3pt, "NPI + ME + 3PT Match").otherwise("NPI + ME Exact Match"))
            .when(has_npi, F.when(has_3pt, "NPI + 3PT Match").otherwise("NPI Exact Match"))
            .when(has_me, F.when(has_3pt, "ME + 3PT Match").otherwise("ME Exact Match"))
            .when(has_3pt, "3PT Fuzzy Match"))


def detect_match_type(headers: DataFrame) -> DataFrame:
    """``file_id, match_type`` for every file with a header row; NULL when no type fits."""
    per_file = names_per_file(canonical_headers(headers))
    has = {k: F.array_contains("names", k) for k in MATCH_KEYS}
    three = has["fname"] & has["lname"] & has["zip"]
    return per_file.select("file_id", match_type_label(has["npi"], has["me"], three).alias("match_type"))


def audit_header_health(list_files: DataFrame, headers: DataFrame) -> DataFrame:
    """Flags for list and suppression files: few columns, a blank name, an unsupported type."""
    stats = headers.groupBy("file_id").agg(
        F.count("*").alias("n_columns"),
        F.bool_or(F.trim("header") == "").alias("blank_name"))
    files = list_files.where(F.col("kind").isin("list", "suppression")).select("file_id", "file_name")
    lower = F.lower("file_name")
    supported = F.lit(False)
    for ext in SUPPORTED_EXTENSIONS:
        supported = supported | lower.endswith(ext)
    n = F.coalesce("n_columns", F.lit(0)).cast("bigint")
    return (files.join(stats, "file_id", "left")
            .select("file_id", n.alias("n_columns"), (n < 4).alias("few_columns"),
                    F.coalesce("blank_name", F.lit(False)).alias("blank_name"),
                    (~supported).alias("unsupported")))


def ensure_columns_report(headers: DataFrame, names: Sequence[str] = PADDED_COLUMNS) -> DataFrame:
    """One row per file and required column: whether the file's recognised headers have it."""
    per_file = names_per_file(agency_headers(headers))
    pairs = F.transform(_lit_array(names), lambda n: F.struct(
        n.alias("name"), F.array_contains(F.col("names"), n).alias("present")))
    return per_file.select("file_id", F.inline(pairs))


def ensure_columns(df: DataFrame, names: Sequence[str] = PADDED_COLUMNS) -> DataFrame:
    """Add each absent column as NULL text so every extract has the full set."""
    have = set(df.columns)
    return df.withColumns({n: F.lit(None).cast("string") for n in names if n not in have})


def audit_agency_layout(headers: DataFrame, list_files: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Status of every agency-layout field in every landed list file, whatever the case of its headers.

    A file without a header row has every field missing.

    ``found`` when the recognised headers name the field; ``possible`` for a missing segment
    field while some other column mentions "segment" (it may hold that segment); otherwise
    ``missing``.  ``blocks_job`` marks files of campaigns routed to the agency layout with any
    possible field: such a job must not run until the column is resolved.
    """
    from reachlist.operators.layouts import route_layouts
    named = agency_headers(headers)
    per_file = named.groupBy("file_id").agg(
        F.collect_set(F.lower("name")).alias("names"),
        F.bool_or(F.lower("name").contains("segment")
                  & ~F.lower("name").isin(list(SEGMENT_FIELDS))).alias("loose_segment"))
    files = list_files.where(F.col("kind") == "list").select("file_id", "campaign_id")
    routes = route_layouts(campaigns)
    status = F.transform(_lit_array(AGENCY_FIELDS), lambda f: F.struct(
        f.alias("field"),
        F.when(F.array_contains(F.col("names"), f), "found")
         .when(f.isin(list(SEGMENT_FIELDS)) & F.col("loose_segment"), "possible")
         .otherwise("missing").alias("status")))
    audited = files.join(per_file, "file_id", "left").withColumns({
        "names": F.coalesce("names", F.array().cast("array<string>")),
        "loose_segment": F.coalesce("loose_segment", F.lit(False))})
    rows = (audited.join(routes, "campaign_id", "left")
            .select("file_id", "campaign_id", "layout", F.inline(status)))
    blocked = (rows.groupBy("file_id")
               .agg(F.bool_or((F.col("status") == "possible") & (F.col("layout") == "agency"))
                    .alias("blocks_job")))
    return rows.join(blocked, "file_id").select("file_id", "campaign_id", "field", "status", "blocks_job")
