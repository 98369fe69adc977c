"""Table-level jobs on list contents: key extracts, edits, per-file statistics and feeds."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlist.operators import edit as ed
from reachlist.operators import layouts as ly
from reachlist.operators import report as rp
from reachlist.session import work_dir
from reachlist.sources import sinks
from reachlist.sources.workbooks import header_row
from reachlist.tables import Tables, load_tables

PREPARE_LIST_KEYS_SQL = r"""
SELECT r.row_id, f.campaign_id,
  CASE WHEN k.match_mode IN ('Standard', 'Standard_Seg', 'Exact', 'Exact_Seg')
       THEN regexp_replace(r.npi, '\.0$', '') END AS npi,
  CASE WHEN k.match_mode IN ('Standard', 'Standard_Seg', 'Exact', 'Exact_Seg')
       THEN regexp_replace(r.me, '\.0$', '') END AS me,
  CASE WHEN k.match_mode IN ('Standard', 'Standard_Seg') AND r.full_name IS NOT NULL
       THEN string_split(r.full_name, ' ')[1]
       WHEN k.match_mode IN ('Standard', 'Standard_Seg', 'Fuzzy') THEN r.first_name END AS fname,
  CASE WHEN k.match_mode IN ('Standard', 'Standard_Seg') AND r.full_name IS NOT NULL
       THEN string_split(r.full_name, ' ')[-1]
       WHEN k.match_mode IN ('Standard', 'Standard_Seg', 'Fuzzy') THEN r.last_name END AS lname,
  CASE WHEN k.match_mode IN ('Standard', 'Standard_Seg', 'Fuzzy')
       THEN regexp_replace(r.zip, '\.0$', '') END AS zip
FROM list_rows r JOIN list_files f ON f.file_id = r.file_id AND f.kind = 'list'
JOIN campaigns k ON k.campaign_id = f.campaign_id
WHERE k.match_mode <> 'None'
"""

SUPPRESSION_EXTRACT_SQL = r"""
SELECT s.row_id, s.file_id, f.campaign_id,
  regexp_replace(s.npi, '\.0$', '') AS npi, regexp_replace(s.me, '\.0$', '') AS me,
  s.first_name AS fname, s.last_name AS lname, regexp_replace(s.zip, '\.0$', '') AS zip,
  coalesce(trim(s.first_name) <> '' AND trim(s.last_name) <> '' AND trim(s.zip) <> '', false)
    AS has_names
FROM suppression_rows s LEFT JOIN list_files f ON f.file_id = s.file_id
"""

SPLIT_NAME_POSITIONAL_SQL = """
SELECT row_id, string_split(full_name, ' ')[1] AS fname,
  CASE WHEN length(string_split(full_name, ' ')[2]) > 2 THEN string_split(full_name, ' ')[2]
       WHEN length(string_split(full_name, ' ')[3]) > 2 THEN string_split(full_name, ' ')[3]
  END AS lname
FROM list_rows WHERE full_name IS NOT NULL
"""

CONCAT_COLUMNS_SQL = """
SELECT row_id, coalesce(tier, '') || '_' || coalesce(grp, '') AS tier_grp FROM list_rows
"""

FILTER_VALUES_SQL = """
SELECT row_id, file_id, coalesce(tier, '') AS value FROM list_rows
WHERE coalesce(tier, '') IN ('A', 'B', '')
"""

DISTINCT_VALUES_SQL = """
SELECT file_id, value, (row_number() OVER (PARTITION BY file_id ORDER BY value) - 1)::INTEGER AS rank
FROM (SELECT DISTINCT file_id, coalesce(tier, '') AS value FROM list_rows)
"""

COUNT_VALUES_SQL = """
SELECT file_id, sum((npi = 'A')::INT + (me = 'A')::INT + (first_name = 'A')::INT
  + (last_name = 'A')::INT + (full_name = 'A')::INT + (zip = 'A')::INT + (tier = 'A')::INT
  + (grp = 'A')::INT + (specialty = 'A')::INT + (address1 = 'A')::INT + (city = 'A')::INT
  + (state_code = 'A')::INT + (client_id = 'A')::INT + (segment1 = 'A')::INT
  + (notes = 'A')::INT)::BIGINT AS n_cells
FROM (SELECT file_id, coalesce(npi, '') AS npi, coalesce(me, '') AS me,
             coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
             coalesce(full_name, '') AS full_name, coalesce(zip, '') AS zip,
             coalesce(tier, '') AS tier, coalesce(grp, '') AS grp,
             coalesce(specialty, '') AS specialty, coalesce(address1, '') AS address1,
             coalesce(city, '') AS city, coalesce(state_code, '') AS state_code,
             coalesce(client_id, '') AS client_id, coalesce(segment1, '') AS segment1,
             coalesce(notes, '') AS notes FROM list_rows)
GROUP BY file_id
"""

FEED_SUPPRESSION_SQL = r"""
SELECT l.file_id, l.line_no,
  nullif(string_split(l.line, '|')[2], '') AS npi, nullif(string_split(l.line, '|')[3], '') AS me,
  nullif(string_split(l.line, '|')[4], '') AS fname, nullif(string_split(l.line, '|')[5], '') AS lname,
  nullif(string_split(l.line, '|')[6], '') AS zip
FROM list_lines l JOIN list_files f ON f.file_id = l.file_id AND f.kind = 'feed'
WHERE string_split(l.line, '|')[11] = 'Y'
"""

LATEST_LIST_SQL = """
SELECT campaign_id, arg_max(file_id, (landed_at, file_name, file_id)) AS file_id,
       arg_max(file_name, (landed_at, file_name, file_id)) AS file_name
FROM list_files WHERE kind = 'list' GROUP BY campaign_id
"""

STAGE_LIST_NAMES_SQL = r"""
WITH n AS (
  SELECT file_id, campaign_id,
    regexp_replace(lower(regexp_replace(file_name, '\.[^.]*$', '')), '[^a-z0-9_]+', '_', 'g')
      || CASE WHEN kind = 'suppression' THEN '_supp' ELSE '' END AS table_name
  FROM list_files)
SELECT file_id, campaign_id, table_name,
       count(*) OVER (PARTITION BY campaign_id, table_name) > 1 AS clash
FROM n
"""


def prepare_list_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's list rows projected to the keys its match mode exports."""
    return ed.prepare_list_keys(_job_rows(load_tables(spark, data_dir)))


def _job_rows(t: Tables) -> DataFrame:
    """List rows of every campaign that matches its list, with the match mode."""
    files = t.list_files.where(F.col("kind") == "list").select("file_id", "campaign_id")
    camps = t.campaigns.where(F.col("match_mode") != "None").select("campaign_id", "match_mode")
    return t.list_rows.join(files, "file_id").join(camps, "campaign_id")


def suppression_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every suppression row as the key extract the suppression step reads."""
    t = load_tables(spark, data_dir)
    return ed.suppression_extract(t.suppression_rows, t.list_files)


def split_name_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last names of full-name rows by word position."""
    return ed.split_names_positional(load_tables(spark, data_dir).list_rows)


def concat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined segment tier_grp of every list row."""
    rows = load_tables(spark, data_dir).list_rows
    return ed.concat_columns(rows.select("row_id", "tier", "grp")).select("row_id", "tier_grp")


def replace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list row with empty cells replaced by UNKNOWN in all text columns."""
    return ed.replace_values(load_tables(spark, data_dir).list_rows)


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows whose tier is A, B or blank."""
    rows = load_tables(spark, data_dir).list_rows
    return ed.filter_values(rows).select("row_id", "file_id", F.coalesce("tier", F.lit("")).alias("value"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tier values per file in byte order, for choosing segments."""
    return rp.distinct_values(load_tables(spark, data_dir).list_rows)


def count_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells equal to A across the text columns of each list file."""
    return rp.count_values(load_tables(spark, data_dir).list_rows)


def feed_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of headerless feeds flagged exactly Y, as a suppression list."""
    t = load_tables(spark, data_dir)
    feeds = t.list_files.where(F.col("kind") == "feed").select("file_id")
    return ed.feed_suppression(t.list_lines.join(feeds, "file_id", "left_semi"))


def read_with_header_file(spark: SparkSession, data_dir: str, header_workbook: str) -> DataFrame:
    """Flagged records of the headerless feeds, every field named from a header workbook's first row.

    The same records are also written, below the full header row, as pipe-delimited files in a fresh
    folder under the session's checkpoint folder.
    """
    t = load_tables(spark, data_dir)
    names = [*header_row(spark, header_workbook), *ed.FEED_LAST_FIELDS]
    feeds = t.list_files.where(F.col("kind") == "feed").select("file_id")
    kept = ed.flagged_feed_lines(t.list_lines.join(feeds, "file_id", "left_semi"))
    sinks.write_lines(kept, "line", "|".join(names), work_dir(spark, f"feeds-{uuid.uuid4().hex}"))
    return ed.named_feed_fields(kept, names)


AGENCY_EXTRAS = {
    "address1": "address1", "campaign_type": None, "city": "city", "cl_fname": "fname", "cl_lname": "lname",
    "cl_me": "me", "cl_zip": "zip", "clientid": "client_id", "compasid": None, "middle_name": None,
    "segment1": "segment1", "specialty": "specialty", "state_code": "state_code", "tier": "tier",
    "segment2": None, "segment3": None,
}


def _named(columns: dict[str, str | None]) -> Column:
    return F.array(*[F.struct(F.lit(name).alias("name"), (F.col(c) if c else F.lit(None)).cast("string").alias("value"))
                     for name, c in columns.items()]).cast("array<struct<name:string,value:string>>")


def target_extract(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("tier", "grp")) -> DataFrame:
    """Every job's list rows with their match keys and, as ``extras``, the columns the job carries along.

    List matches carry the chosen ``columns`` in their segment modes.  Targeting jobs carry the agency
    layout's columns when they go to an agency and match by Standard, else the chosen ones; and always
    the column they split by.  Each campaign's rows are also written as a tab-separated extract, in a
    fresh folder under the session's checkpoint folder: one folder for each set of extra columns, and
    in it one for each campaign.
    """
    t = load_tables(spark, data_dir)
    keys = ("row_id", "campaign_id", "npi", "me", "fname", "lname", "zip")
    data = [c for c in t.list_rows.columns if c not in ("row_id", "file_id", "line_no")]
    targeting = F.col("case_type") == "Targeting"
    kind = (F.when(targeting & (F.col("layout") == "agency") & F.col("match_mode").startswith("Standard"), "agency")
            .when(targeting | F.col("match_mode").endswith("_Seg"), "chosen").otherwise("none"))
    listed = {"agency": AGENCY_EXTRAS, "chosen": {c: c for c in columns}, "none": {}}
    new = F.lit(False)
    for name, has in listed.items():
        new = new | ((F.col("carried") == name) & F.col("seg_variable").isin([c for c in data if c not in has]))
    jobs = (t.campaigns.join(ly.route_layouts(t.campaigns), "campaign_id").withColumn("carried", kind)
            .select("campaign_id", "carried", F.when(targeting & new, F.col("seg_variable")).alias("split_by")))
    rows = ed.prepare_list_keys(_job_rows(t).withColumn("raw", F.struct(*data)).join(jobs, "campaign_id"),
                                carry=("raw", "carried", "split_by"))

    def of_row(has: dict[str, str | None]) -> dict[str, str | None]:
        return {n: c if c is None or n.startswith("cl_") else f"raw.{c}" for n, c in has.items()}

    split_value = F.coalesce(*[F.when(F.col("split_by") == c, F.col(f"raw.{c}")) for c in data])
    extras = F.concat(
        F.when(F.col("carried") == "agency", _named(of_row(AGENCY_EXTRAS)))
        .when(F.col("carried") == "chosen", _named(of_row(listed["chosen"]))).otherwise(_named({})),
        F.when(F.col("split_by").isNotNull(), F.array(F.struct(F.col("split_by").alias("name"), split_value.alias("value"))))
        .otherwise(_named({})))
    out = rows.select(*keys, extras.alias("extras"), "carried", "split_by")
    folder = work_dir(spark, f"extracts-{uuid.uuid4().hex}")
    # As many sets as there are kinds of job and columns to split by, however many campaigns run.
    for carried, split_by in sorted(jobs.select("carried", F.coalesce("split_by", F.lit(""))).distinct().collect()):
        names = [*listed[carried], *([split_by] if split_by else [])]
        part = out.where((F.col("carried") == carried) & (F.coalesce("split_by", F.lit("")) == split_by))
        sinks.write_extract(
            part.select(*keys, *[F.col("extras")[i]["value"].alias(ed.segment_name(n)) for i, n in enumerate(names)]),
            f"{folder}/{carried}-{split_by}", partition_by=("campaign_id",))
    return out.drop("carried", "split_by")


def latest_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently landed list file of each campaign."""
    return ed.latest_files(load_tables(spark, data_dir).list_files)


def stage_list_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's staging table name and whether it clashes within its campaign."""
    return ed.staging_names(load_tables(spark, data_dir).list_files)
