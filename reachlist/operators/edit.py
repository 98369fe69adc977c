"""List edits an analyst makes before a job, as column expressions over the whole list.

Each edit is one projection or filter, so a chain of edits stays a single stage with no
shuffle, however many rows the list has.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlist.functions.keys import blank_to_null, split_full_name, split_name_positional, strip_float_suffix
from reachlist.operators.report import string_columns


def add_column(df: DataFrame, name: str) -> DataFrame:
    """Append a column of empty text."""
    return df.withColumn(name, F.lit(""))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename by exact, case-sensitive name."""
    if old not in df.columns:
        raise ValueError(f"no column named {old!r}")
    return df.toDF(*[new if c == old else c for c in df.columns])


def concat_expr(a: str, b: str):
    """``a + '_' + b`` with NULL read as empty text, so the underscore is never lost."""
    return F.concat(F.coalesce(F.col(a), F.lit("")), F.lit("_"), F.coalesce(F.col(b), F.lit("")))


def concat_columns(df: DataFrame, a: str = "tier", b: str = "grp") -> DataFrame:
    """Append the combined segment ``a_b``."""
    return df.withColumn(f"{a}_{b}", concat_expr(a, b))


def preview_concat(df: DataFrame, a: str, b: str) -> DataFrame:
    """The combined value alone, one row per list row, repeats kept."""
    return df.select(concat_expr(a, b).alias(f"{a}_{b}"))


def replace_values(df: DataFrame, values: Iterable[str] = ("",), new: str = "UNKNOWN",
                   cols: Sequence[str] | None = None) -> DataFrame:
    """Replace whole cells equal to one of ``values`` by ``new`` in every text column (or ``cols``).

    Partial matches are kept: replacing ``1`` by ``X`` turns ``1, 1, 11`` into ``X, X, 11``.
    NULL stays NULL.
    """
    vals = list(values)
    targets = set(cols) if cols is not None else set(string_columns(df))
    return df.select(*[
        (F.when(F.col(c).isin(vals), F.lit(new)).otherwise(F.col(c)).alias(c) if c in targets and vals
         else F.col(c))
        for c in df.columns
    ])


def filter_values(df: DataFrame, col: str = "tier", values: Iterable[str] = ("A", "B", "")) -> DataFrame:
    """Rows whose cell equals one of ``values`` exactly; ``''`` in the set also keeps NULL cells.
    An empty set keeps nothing."""
    vals = list(values)
    if not vals:
        return df.where(F.lit(False))
    return df.where(F.coalesce(F.col(col), F.lit("")).isin(vals))


def filter_flagged(df: DataFrame, position: int = 10, flag: str = "Y") -> DataFrame:
    """Rows whose field at ``position`` (0-based) is exactly ``flag``."""
    return df.where(F.col(df.columns[position]) == flag)


def prepare_list_keys(rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Export keys of list rows by their campaign's match mode (column ``match_mode``), then columns ``carry``.

    NPI, ME and ZIP lose a final ``.0``.  Standard modes keep all five keys and take first and
    last name from a non-NULL full name; Exact keeps NPI and ME; Fuzzy keeps names and ZIP.
    """
    mode = F.col("match_mode")
    standard = mode.isin("Standard", "Standard_Seg")
    exact = mode.isin("Exact", "Exact_Seg")
    fuzzy = mode == "Fuzzy"
    full_first, full_last = split_full_name("full_name")
    from_full = standard & F.col("full_name").isNotNull()
    fname = F.when(from_full, full_first).otherwise(F.col("first_name"))
    lname = F.when(from_full, full_last).otherwise(F.col("last_name"))
    ident = standard | exact
    names = standard | fuzzy
    return rows.select(
        "row_id", "campaign_id",
        F.when(ident, strip_float_suffix("npi")).alias("npi"),
        F.when(ident, strip_float_suffix("me")).alias("me"),
        F.when(names, fname).alias("fname"),
        F.when(names, lname).alias("lname"),
        F.when(names, strip_float_suffix("zip")).alias("zip"),
        *carry,
    )


def suppression_extract(rows: DataFrame, list_files: DataFrame) -> DataFrame:
    """Key extract of every suppression row with its campaign, as the suppression step reads it."""
    files = list_files.select("file_id", "campaign_id")

    def blank(c: str):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    return (rows.join(files, "file_id", "left").select(
        "row_id", "file_id", "campaign_id",
        strip_float_suffix("npi").alias("npi"), strip_float_suffix("me").alias("me"),
        F.col("first_name").alias("fname"), F.col("last_name").alias("lname"),
        strip_float_suffix("zip").alias("zip"))
        .withColumn("has_names", ~(blank("fname") | blank("lname") | blank("zip"))))


def split_names_positional(rows: DataFrame) -> DataFrame:
    """``row_id, fname, lname`` of rows with a full name, by the word-position rule."""
    first, last = split_name_positional("full_name")
    return rows.where(F.col("full_name").isNotNull()).select("row_id", first.alias("fname"), last.alias("lname"))


# Fields of the headerless feed: 1-based positions of the keys and of the flag.
FEED_KEY_FIELDS = {"npi": 2, "me": 3, "fname": 4, "lname": 5, "zip": 6}
FEED_FLAG_FIELD = 11


def feed_suppression(feed_lines: DataFrame, flag: str = "Y") -> DataFrame:
    """Records of headerless pipe feeds flagged exactly ``flag``, as suppression keys.

    Lines split at every ``|`` (feeds carry no quoting); empty fields become NULL.
    """
    fields = F.split(F.col("line"), r"\|", -1)
    kept = feed_lines.where(F.try_element_at(fields, F.lit(FEED_FLAG_FIELD)) == flag)
    return kept.select("file_id", "line_no", *[
        blank_to_null(F.try_element_at(fields, F.lit(i))).alias(name)
        for name, i in FEED_KEY_FIELDS.items()])


# Names of the five fields that a feed carries after those its header workbook names.
FEED_LAST_FIELDS = ("de1", "del2", "del3", "del4", "del5")


def flagged_feed_lines(feed_lines: DataFrame, flag: str = "Y") -> DataFrame:
    """Lines of headerless pipe feeds whose flag field is exactly ``flag``."""
    return feed_lines.where(F.split_part("line", F.lit("|"), F.lit(FEED_FLAG_FIELD)) == flag)


def named_feed_fields(feed_lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """``file_id, line_no, position, name, value`` of every field of pipe feed lines, unchanged.

    ``names`` are the fields' names from position 0 on; the fields after them have a null name.
    """
    fields = feed_lines.select("file_id", "line_no", F.posexplode(F.split("line", r"\|", -1)).alias("position", "value"))
    name = F.get(F.array(*[F.lit(n) for n in names]), F.col("position"))
    return fields.select("file_id", "line_no", "position", name.alias("name"), "value")


def latest_files(list_files: DataFrame, kind: str = "list") -> DataFrame:
    """Per campaign, the file of ``kind`` landed last (ties: greatest name, then greatest id)."""
    latest = F.max(F.struct("landed_at", "file_name", "file_id")).alias("f")
    return (list_files.where(F.col("kind") == kind).groupBy("campaign_id").agg(latest)
            .select("campaign_id", "f.file_id", "f.file_name"))


def staging_names(list_files: DataFrame) -> DataFrame:
    """``file_id, campaign_id, table_name, clash`` for every landed file.

    The name is the file name without its last extension, lower-cased, with every run of other
    characters than ``a-z0-9_`` turned into one ``_``, plus ``_supp`` for suppression files.
    ``clash`` marks names another file of the same campaign also gets.
    """
    stem = F.regexp_replace(F.col("file_name"), r"\.[^.]*$", "")
    base = F.regexp_replace(F.lower(stem), "[^a-z0-9_]+", "_")
    name = F.when(F.col("kind") == "suppression", F.concat(base, F.lit("_supp"))).otherwise(base)
    named = list_files.select("file_id", "campaign_id", name.alias("table_name"))
    counts = named.groupBy("campaign_id", "table_name").agg(F.count("*").alias("n"))
    return named.join(counts, ["campaign_id", "table_name"]).select(
        "file_id", "campaign_id", "table_name", (F.col("n") > 1).alias("clash"))


def segment_name(name: str) -> str:
    """The extract name of a carried segment: lower case; ``group`` and a leading digit get ``_``."""
    low = name.lower()
    return f"_{low}" if low == "group" or low[:1].isdigit() else low


def carry_segments(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                   seg_var: str | None = None) -> DataFrame:
    """Key columns, then the chosen segment columns, then the split column if it is not among them.

    Carried columns get their extract names (:func:`segment_name`).
    """
    carried = list(cols) + ([seg_var] if seg_var and seg_var not in cols else [])
    return df.select(*keys, *[F.col(c).alias(segment_name(c)) for c in carried])


SUPPRESSION_KEYS_EXACT = ("me", "npi")
SUPPRESSION_KEYS_STANDARD = ("me", "npi", "fname", "lname", "zip")


def prepare_suppression(df: DataFrame, mode: str = "Standard") -> DataFrame:
    """Keys of a suppression list whose columns carry recognised names.

    Absent keys are added as NULL text, NPI, ME and ZIP lose a final ``.0``, and the result holds
    ``me, npi`` (Exact) or also ``fname, lname, zip`` (Standard).  A full-name column fills
    missing first and last names.
    """
    keys = SUPPRESSION_KEYS_EXACT if mode.startswith("Exact") else SUPPRESSION_KEYS_STANDARD
    have = set(df.columns)
    padded = df.withColumns({k: F.lit(None).cast("string") for k in SUPPRESSION_KEYS_STANDARD if k not in have})
    if "full_name" in have:
        first, last = split_full_name("full_name")
        padded = padded.withColumns({"fname": F.coalesce("fname", first), "lname": F.coalesce("lname", last)})
    cleaned = padded.withColumns({k: strip_float_suffix(k) for k in ("npi", "me", "zip")})
    return cleaned.select(*keys)
