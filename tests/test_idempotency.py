"""Replays leave results unchanged: lookup-table upserts and streaming micro-batches."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from reachlist.plans import intake
from reachlist.sources.text_lists import parse_text_lines
from reachlist.streaming import ingest
from tests.conftest import sf_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_micro_batch_replay(spark, tmp_path):
    d = sf_dir("sf0.01")
    files = spark.read.parquet(f"{d}/list_files.parquet")
    lines = spark.read.parquet(f"{d}/list_lines.parquet")
    first, rest = lines.where(F.col("line_no") < 50), lines.where(F.col("line_no") >= 50)
    ingest.process_lines(spark, first, files, str(tmp_path), 0)
    ingest.process_lines(spark, first, files, str(tmp_path), 0)          # the same batch replayed after a stop
    ingest.process_lines(spark, rest, files, str(tmp_path), 1)
    assert _rows(ingest.ingested_cells(spark, str(tmp_path))) == _rows(intake.read_text_lists(spark, d))


def test_ingest_cuts_earlier_lines_again_only_when_the_delimiter_turns(spark, tmp_path):
    # Made-up files: the first one's tabs outnumber its pipes from the second arrival on, until the last.
    files = spark.createDataFrame([(1, "a.txt", "list"), (2, "b.TXT", "list"), (3, "c.csv", "list")], "file_id long, file_name string, kind string")
    arrivals = [[(1, 0, "a|b\tc"), (1, 1, "1|2"), (2, 0, "x|y"), (3, 0, "p|q")], [(1, 2, "3\t4\t\t"), (2, 1, "5|6"), (1, 1, "1|2")],
                [(1, 3, "7||||8"), (2, 2, "9")]]
    seen, cut = [], []
    for rows in arrivals:
        seen += rows
        spark.createDataFrame(rows, ingest.LINE_SCHEMA).write.mode("append").parquet(str(tmp_path / "landing"))
        ingest.start_list_ingest(spark, str(tmp_path / "landing"), files, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        got, want = ingest.ingested_lists(spark, str(tmp_path / "out")), parse_text_lines(files, spark.createDataFrame(sorted(set(seen)), ingest.LINE_SCHEMA))
        assert [_rows(x) for x in got] == [_rows(x) for x in want]
        cut.append(spark.read.parquet(str(tmp_path / "out" / "parsed")).count())
    assert cut == [3, 3 + 2 + 2, 7 + 2 + 3]
