"""Delimited text lists landed as raw lines ``(file_id, line_no, line)``.

The delimiter of a ``.txt`` file is decided over the whole file: the more frequent of pipe and
tab wins, and a tie leaves the file unreadable (it is reported, not guessed).  Fields follow
CSV quoting with ``"``: a delimiter inside quotes does not split and ``""`` is a literal quote.
Line 0 holds the header; a data line with another field count than the header goes to
quarantine instead of yielding cells.

Parsing is a chain of built-in expressions (a quote-aware regex split), so lines never leave
the JVM; the per-file tables (delimiter, header) have one row per file and are joined back.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlist.operators.headers import sanitize

PIPE, TAB = "|", "\t"
TEXT_EXTENSION = ".txt"


def is_text_file(name: Column) -> Column:
    return F.lower(name).endswith(TEXT_EXTENSION)


def count_char(line: Column, ch: str) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(ch), F.lit("")))


def clear_delimiter(pipes: str, tabs: str) -> Column:
    """The more frequent delimiter, ``|`` or ``tab``; ``unknown`` when both are as frequent."""
    return (F.when(F.col(pipes) > F.col(tabs), "|").when(F.col(tabs) > F.col(pipes), "tab").otherwise("unknown"))


def sniff_delimiter(list_files: DataFrame, list_lines: DataFrame) -> DataFrame:
    """``file_id, pipes, tabs, delimiter`` (``|``, ``tab`` or ``unknown``) per text file with lines."""
    txt = list_files.where(is_text_file(F.col("file_name"))).select("file_id")
    counts = (list_lines.join(txt, "file_id", "left_semi")
              .groupBy("file_id")
              .agg(F.sum(count_char(F.col("line"), PIPE)).cast("bigint").alias("pipes"),
                   F.sum(count_char(F.col("line"), TAB)).cast("bigint").alias("tabs")))
    return counts.select("file_id", "pipes", "tabs", clear_delimiter("pipes", "tabs").alias("delimiter"))


# A field in quotes, where two quotes stand for one, with whatever follows it up to the delimiter.
_QUOTED = r'"((?:[^"]++|"")*+)"'


def _split_outside_quotes(line: Column, delimiter: str) -> Column:
    # One pass over the line: each match is a delimiter and the field after it.  Only a quote at
    # the start of a field opens a quoted one; quotes elsewhere are text.
    field = rf'{re.escape(delimiter)}({_QUOTED}[^{delimiter}]*+|[^{delimiter}]*+)'
    return F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(field), F.lit(1))


def _unquote(field: Column) -> Column:
    whole = rf'(?s)^{_QUOTED}(.*)$'
    inner = F.replace(F.regexp_extract(field, whole, 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(whole), F.concat(inner, F.regexp_extract(field, whole, 2))).otherwise(field)


def split_fields(line: Column, delimiter: Column) -> Column:
    """The fields of a delimited line, quotes removed; ``delimiter`` is ``|`` or ``tab``."""
    parts = (F.when(delimiter == "|", _split_outside_quotes(line, PIPE))
             .when(delimiter == "tab", _split_outside_quotes(line, TAB)))
    return F.transform(parts, _unquote)


class TextListParse(NamedTuple):
    """Parsed lines (also as single cells), quarantined lines and the files without a clear delimiter."""
    records: DataFrame
    cells: DataFrame
    quarantine: DataFrame
    unclear: DataFrame


def parse_text_lines(list_files: DataFrame, list_lines: DataFrame, kinds=("list",)) -> TextListParse:
    """Parse the text files of the given kinds (see the module docstring)."""
    files = list_files.where(F.col("kind").isin(list(kinds)) & is_text_file(F.col("file_name")))
    lines = list_lines.join(files.select("file_id"), "file_id", "left_semi")
    sniffed = sniff_delimiter(files, lines)
    # One row per file: adaptive execution broadcasts these per-file tables once it has
    # measured them, without a second pass over the lines to size them first.
    clear = sniffed.where(F.col("delimiter") != "unknown").select("file_id", "delimiter")
    unclear = sniffed.where(F.col("delimiter") == "unknown")
    parsed = lines.join(clear, "file_id").select(
        "file_id", "line_no", "line", split_fields(F.col("line"), F.col("delimiter")).alias("fields"))
    return by_header(parsed, unclear)


def by_header(parsed: DataFrame, unclear: DataFrame) -> TextListParse:
    """Sort lines ``(file_id, line_no, line, fields)`` by whether they fit their file's header, its line 0."""
    headers = (parsed.where(F.col("line_no") == 0)
               .select("file_id", F.transform("fields", lambda h: sanitize(h)).alias("header")))
    data = parsed.where(F.col("line_no") != 0).join(headers, "file_id")
    fits = F.size("fields") == F.size("header")
    records = data.where(fits).select("file_id", "line_no", "header", "fields")
    cells = (records.select("file_id", "line_no", "header",
                            F.posexplode("fields").alias("position", "value"))
             .select("file_id", "line_no", F.col("position").cast("int"),
                     F.element_at("header", F.col("position") + 1).alias("header"), "value"))
    quarantine = data.where(~fits).select(
        "file_id", "line_no", "line", F.size("fields").alias("n_fields"),
        F.size("header").alias("n_expected"))
    return TextListParse(records, cells, quarantine, unclear)


def read_text_lists(list_files: DataFrame, list_lines: DataFrame) -> DataFrame:
    """``file_id, line_no, position, header, value`` of every parsed cell of text list files."""
    return parse_text_lines(list_files, list_lines).cells
