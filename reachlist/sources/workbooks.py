"""Client lists delivered as Excel workbooks (``.xlsx``).

Workbooks are read with Spark's ``binaryFile`` source and decoded on the executors, one
workbook per record, by a ``mapInPandas`` helper that unpacks the Office Open XML package with
the standard library (``zipfile`` and ``xml.etree``) a row at a time: shared and inline strings, numbers and
booleans as text, skipped cells left out.  Every sheet's cells come out as rows
``path, sheet, sheet_name, row, col, value``; the list is the first sheet, and a workbook whose
sheet count is not one is flagged rather than guessed at.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlist.operators.headers import sanitize

CELL_SCHEMA = "path string, sheet int, sheet_name string, row int, col int, value string"
#: Cells handed to Spark at once.
BATCH_CELLS = 50_000
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _each(part: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """The ``tag`` elements of an XML part in order, each let go before the next one is read."""
    opened = []
    for event, node in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            opened.append(node)
            continue
        opened.pop()
        if node.tag == tag:
            yield node
            opened[-1].remove(node)


def _cell_value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    """A cell as text; None if it holds nothing."""
    kind, v = cell.get("t"), cell.find(f"{_MAIN}v")
    if kind == "inlineStr":
        return _text(cell)
    if v is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text or ""


def decode_workbook(content: bytes) -> Iterator[tuple[int, str, int, int, str | None]]:
    """Cells of every sheet of one workbook: (sheet, sheet name, row, col, value), 0-based.

    A blank sheet gives one entry at row and column -1, so that it counts as a sheet.  Sheets are
    unpacked and parsed a row at a time; only the packed workbook and its shared strings stay in memory.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _each(part, f"{_MAIN}si")]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship"):
                rels[rel.get("Id")] = rel.get("Target").lstrip("/")
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for s_idx, sheet in enumerate(book.iter(f"{_MAIN}sheet")):
            target = rels.get(sheet.get(f"{_REL}id"), f"worksheets/sheet{s_idx + 1}.xml")
            path = target if target.startswith("xl/") else f"xl/{target}"
            blank = True
            if path in names:
                with z.open(path) as part:
                    for r_idx, row in enumerate(_each(part, f"{_MAIN}row")):
                        row_no = int(row.get("r")) - 1 if row.get("r") else r_idx
                        for c_idx, cell in enumerate(row.iter(f"{_MAIN}c")):
                            ref = _CELL_REF.match(cell.get("r") or "")
                            value = _cell_value(cell, shared)
                            if value is not None:
                                blank = False
                                yield s_idx, sheet.get("name"), row_no, _column_index(ref.group(1)) if ref else c_idx, value
            if blank:
                yield s_idx, sheet.get("name"), -1, -1, None


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            cells = decode_workbook(bytes(content))
            while part := list(islice(cells, BATCH_CELLS)):
                found = pd.DataFrame(part, columns=["sheet", "sheet_name", "row", "col", "value"])
                found.insert(0, "path", path)
                yield found


def workbook_cells(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Cells of every sheet of the workbooks at ``paths`` (files, folders or globs)."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(paths)
    return raw.select("path", "content").mapInPandas(_decode_batches, CELL_SCHEMA)


def count_sheets(cells: DataFrame, raw_paths: DataFrame) -> DataFrame:
    """``path, n_sheets, flagged`` per workbook; any count but one is flagged."""
    per = cells.groupBy("path").agg(F.countDistinct("sheet").alias("n_sheets"))
    return (raw_paths.select("path").join(per, "path", "left")
            .select("path", F.coalesce("n_sheets", F.lit(0)).cast("bigint").alias("n_sheets"))
            .withColumn("flagged", F.col("n_sheets") != 1))


def first_sheet_cells(cells: DataFrame) -> DataFrame:
    """List cells of each workbook's first sheet, named by its sanitized header row.

    ``path, line_no, position, header, value``: ``line_no`` counts data rows from 1 below the
    header row.
    """
    first = cells.where(F.col("sheet") == 0)
    header = first.where(F.col("row") == 0).select("path", F.col("col").alias("position"),
                                                 sanitize(F.col("value")).alias("header"))
    data = first.where(F.col("row") > 0).select("path", F.col("row").alias("line_no"),
                                               F.col("col").alias("position"), "value")
    return data.join(header, ["path", "position"], "left").select(
        "path", "line_no", "position", "header", "value")


def binary_paths(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Paths of the workbooks found at ``paths`` (content is not read)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]")
            .load(paths).select("path"))


def header_row(spark: SparkSession, path: str) -> list[str]:
    """The names in the first row of a workbook's first sheet, empty text where a cell is blank."""
    cells = workbook_cells(spark, path).where("sheet = 0 AND row = 0").select("col", "value").collect()
    names = {c["col"]: c["value"] for c in cells}
    return [names.get(i) or "" for i in range(max(names, default=-1) + 1)]
