"""Client lists delivered as comma-separated files, held as whole texts ``(file_id, content)``.

A field that starts with ``"`` runs to its closing quote, or to the end of the text, and may hold
commas and line breaks; ``""`` in it is one quote, and text after the closing quote belongs to the
field.  Quotes elsewhere are text.  Outside quotes LF or CRLF ends a record, and empty lines are no
records.  The first record is the header.  A record with another field count than the header's goes
to quarantine, so none is cut or lost.

A text is cut into records and each record into fields by one pass of a pattern without
backtracking, so files stay in the JVM and a long quoted field costs no more than a short one.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlist.operators.headers import dedupe_headers
from reachlist.sources.text_lists import PIPE, TAB, count_char, is_text_file

_QUOTED = r'"((?:[^"]++|"")*+)"?+'


def _field(sep: str) -> str:
    return rf'(?:"(?:[^"]++|"")*+"?+)?+(?:[^{re.escape(sep)}\r\n]++|\r(?!\n))*+'


def _record(sep: str) -> str:
    return rf"(?!\r?\n|\z){_field(sep)}(?:{re.escape(sep)}{_field(sep)})*+"


def split_text(text: Column, sep: str = ",") -> Column:
    """The records of a whole text, as they are."""
    return F.regexp_extract_all(text, F.lit(_record(sep)), F.lit(0))


def header_fields(text: Column, sep: str = ",") -> Column:
    """The fields of a text's first record, read no further; NULL when it has no record."""
    record = F.regexp_extract(F.regexp_replace(text, "\\A\ufeff", ""), _record(sep), 0)
    return F.when(record != "", split_record(record, sep))


def split_record(record: Column, sep: str = ",") -> Column:
    """The fields of one record, enclosing quotes removed."""
    fields = F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(f"{re.escape(sep)}({_field(sep)})"), F.lit(1))
    whole = rf"(?s)\A{_QUOTED}(.*)\z"
    return F.transform(fields, lambda f: F.when(f.startswith('"'), F.concat(
        F.replace(F.regexp_extract(f, whole, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(f, whole, 2))).otherwise(f))


class CsvListParse(NamedTuple):
    """Records that fit their file's header (also as single cells), quarantined ones, and the headers."""
    records: DataFrame
    cells: DataFrame
    quarantine: DataFrame
    headers: DataFrame


def parse_csv_lists(csv_files: DataFrame) -> CsvListParse:
    """Parse whole files (see the module docstring).

    ``records`` has ``file_id, record_no, header, fields``, ``cells`` one row per field, ``quarantine``
    ``file_id, record_no, record, n_fields, n_expected`` and ``headers`` ``file_id, header``.  Header
    names are made safe and unique within their file.  A null or empty text gives no rows.
    """
    texts = csv_files.select("file_id", F.regexp_replace("content", "\\A\ufeff", "").alias("text"))
    first = texts.select("file_id", F.get(split_text(F.col("text")), F.lit(0)).alias("record")).where("record <> ''")
    named = dedupe_headers(first.select(
        "file_id", F.posexplode(split_record(F.col("record"))).alias("position", "header")))
    headers = (named.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("position", "name"))).alias("h"))
               .select("file_id", F.col("h.name").alias("header")))
    split = texts.select("file_id", F.posexplode(split_text(F.col("text")))
                         .alias("record_no", "record")).where("record_no > 0")
    data = split.select("file_id", F.col("record_no").cast("bigint"), "record",
                        split_record(F.col("record")).alias("fields")).join(headers, "file_id")
    fits = F.size("fields") == F.size("header")
    records = data.where(fits).select("file_id", "record_no", "header", "fields")
    cells = (records.select("file_id", "record_no", "header", F.posexplode("fields").alias("position", "value"))
             .select("file_id", "record_no", "position",
                     F.element_at("header", F.col("position") + 1).alias("header"), "value"))
    quarantine = data.where(~fits).select("file_id", "record_no", "record", F.size("fields").alias("n_fields"),
                                          F.size("header").alias("n_expected"))
    return CsvListParse(records, cells, quarantine, headers)


def delivered_headers(list_files: DataFrame, list_lines: DataFrame, csv_files: DataFrame) -> DataFrame:
    """``file_id, position, header``: the header row of every list and suppression file, names as delivered.

    ``.txt`` files are read from their raw lines: line 0 is the header, split at the more frequent of pipe
    and tab over the whole file, or at commas when neither leads.  ``.csv`` files are read from their whole
    text.  Other files, and those without a header, give no rows.
    """
    files = list_files.where(F.col("kind").isin("list", "suppression")).select("file_id", "file_name")
    text = (list_lines.join(files.where(is_text_file(F.col("file_name"))), "file_id", "left_semi")
            .groupBy("file_id").agg(
                F.sum(count_char(F.col("line"), PIPE)).alias("pipes"), F.sum(count_char(F.col("line"), TAB)).alias("tabs"),
                F.min(F.when(F.col("line_no") == 0, F.col("line"))).alias("line")))
    line = F.col("line")
    from_text = text.select("file_id", F.when(F.col("pipes") > F.col("tabs"), header_fields(line, PIPE))
                            .when(F.col("tabs") > F.col("pipes"), header_fields(line, TAB))
                            .otherwise(header_fields(line)).alias("fields"))
    from_csv = (csv_files.join(files.where(F.lower("file_name").endswith(".csv")), "file_id", "left_semi")
                .select("file_id", header_fields(F.col("content")).alias("fields")))
    return from_text.unionByName(from_csv).select("file_id", F.posexplode("fields").alias("position", "header"))
