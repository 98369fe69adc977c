"""Raw text lists parsed by Spark equal a plain-Python parse with the csv module."""

from __future__ import annotations

import csv

import duckdb
import pytest
from pyspark.sql import functions as F

from reachlist.operators.headers import LIST_HEADER_CHARS
from reachlist.plans import intake
from reachlist.sources.text_lists import parse_text_lines, split_fields
from tests.conftest import sf_dir


def _python_parse(folder):
    con = duckdb.connect()
    files = con.execute(f"SELECT file_id FROM '{folder}/list_files.parquet' "
                        "WHERE kind = 'list' AND lower(file_name) LIKE '%.txt'").fetchall()
    cells, quarantine, unclear = set(), set(), set()
    for (fid,) in files:
        lines = dict(con.execute(f"SELECT line_no, line FROM '{folder}/list_lines.parquet' "
                                 f"WHERE file_id = {fid}").fetchall())
        if not lines:
            continue
        text = "".join(lines.values())
        pipes, tabs = text.count("|"), text.count("\t")
        if pipes == tabs:
            unclear.add(fid)
            continue
        sep = "|" if pipes > tabs else "\t"

        def parse(s, sep=sep):
            return next(csv.reader([s], delimiter=sep, quotechar='"'))

        header = ["".join("_" if c in LIST_HEADER_CHARS else c for c in h) for h in parse(lines[0])]
        for no, line in lines.items():
            if no == 0:
                continue
            fields = parse(line)
            if len(fields) != len(header):
                quarantine.add((fid, no))
                continue
            cells |= {(fid, no, i, header[i], v) for i, v in enumerate(fields)}
    return cells, quarantine, unclear


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_text_lists_equal_python_csv(spark, folder):
    d = sf_dir(folder)
    cells, quarantine, unclear = _python_parse(d)
    assert {tuple(r) for r in intake.read_text_lists(spark, d).collect()} == cells
    parse = parse_text_lines(spark.read.parquet(f"{d}/list_files.parquet"),
                             spark.read.parquet(f"{d}/list_lines.parquet"))
    assert {(r.file_id, r.line_no) for r in parse.quarantine.collect()} == quarantine
    assert {r.file_id for r in parse.unclear.collect()} == unclear


def test_quotes_within_fields_and_long_quoted_lines_equal_python_csv(spark):
    # Made-up lines: stray quotes, quoted delimiters, doubled quotes, empty fields, many quoted fields.
    lines = ['x|5" pipe|z', '"a|b"|c|', '"say ""hi"""||"d"e', "", "|".join(['"q|r"'] * 6000), 'a"b"c|"|"|""']
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string")
    got = {r.n: r.f for r in frame.select("n", split_fields(F.col("line"), F.lit("|")).alias("f")).collect()}
    assert got == {i: next(csv.reader([line], delimiter="|"), [""]) or [""] for i, line in enumerate(lines)}
