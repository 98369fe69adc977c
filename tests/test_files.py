"""File readers: raw headers, quoting, delimiter sniffing, extension dispatch, latest file."""

from __future__ import annotations

import csv
import os
import tempfile
import time
import tracemalloc
import zipfile

import pytest

from reachlist.sources import files, workbooks


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_read_lists_by_extension(spark):
    d = tempfile.mkdtemp(prefix="reachlist-files-")
    # Made-up client lists: repeated and symbol-laden headers, a quoted delimiter, leading zeros.
    csv_path = _write(d, "a.csv", 'NPI Number,ME #,Tier,Tier,Zip + 4\n1000000001,0000123,A,x,"02134,1"\n')
    got = files.read_list(spark, csv_path)
    assert got.columns == ["npi", "me", "Tier", "Tier_1", "whatever"]
    assert [tuple(r) for r in got.collect()] == [("1000000001", "0000123", "A", "x", "02134,1")]
    pipe = _write(d, "b.txt", 'npi|First Name\n1|"Ann|Jr"\n2|Bob\n')
    assert [tuple(r) for r in files.read_list(spark, pipe).collect()] == [("1", "Ann|Jr"), ("2", "Bob")]
    tab = _write(d, "c.TXT", "npi\tlast name\n1\tLee\n")
    assert files.read_list(spark, tab).columns == ["npi", "lname"]
    tie = _write(d, "d.txt", "a|b\tc\n")
    with pytest.raises(ValueError):
        files.read_list(spark, tie)
    with pytest.raises(ValueError):
        files.read_list(spark, _write(d, "e.pdf", "x"))


def test_sniff_counts_quoted_characters(spark):
    d = tempfile.mkdtemp(prefix="reachlist-sniff-")
    _write(d, "x.txt", 'a\tb\n"c|d"\t"e|f|g"\n')
    row = files.sniff_files(spark, d).first()
    assert (row.pipes, row.tabs, row.delimiter) == (3, 2, "|")


def test_latest_file(spark):
    d = tempfile.mkdtemp(prefix="reachlist-latest-")
    _write(d, "old.csv", "a\n1\n")
    time.sleep(1.1)
    newest = _write(d, "new.csv", "a\n2\n")
    assert files.latest_file(spark, d).endswith(os.path.basename(newest))


def test_records_of_another_width_go_to_quarantine(spark):
    d = tempfile.mkdtemp(prefix="reachlist-width-")
    # Made-up list: one surplus field, one field too few.
    path = _write(d, "w.csv", "id,flag\n1,N\n2,Y,surplus\n3\n4,N\n")
    assert [r.id for r in files.read_csv_list(spark, path).select("id").collect()] == ["1", "4"]
    assert [r.record for r in files.read_delimited(spark, path, quarantine=True).collect()] == ["2,Y,surplus", "3"]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("name,sep", [("a.csv", ","), ("b.txt", "|"), ("c.txt", "\t")])
def test_quoted_line_breaks_stay_in_their_field(spark, name, sep, end):
    d = tempfile.mkdtemp(prefix="reachlist-breaks-")
    # Made-up list: fields with line breaks, delimiters and doubled quotes; one record of another width.
    records = [["id", "note\nof the list", f"a{sep}b"], ["1", "two\nlines", ""], ["2", f'say ""{sep} ""', "x"], ["3", "\nthree\n\n", "y"], ["4"]]
    text = end.join(sep.join(f'"{f}"' if set(f) & {"\n", sep, '"'} else f for f in r) for r in records) + end
    path = _write(d, name, text.replace("\r\n", "\n") if end == "\n" else text)
    with open(path, newline="") as file:
        want = [tuple(f or None for f in r) for r in csv.reader(file, delimiter=sep)]
    got = files.read_delimited(spark, path, sep, recognise=False)
    assert [tuple(r) for r in got.collect()] == want[1:-1]
    assert [r.record for r in files.read_delimited(spark, path, sep, quarantine=True).collect()] == ["4"]


def _workbook(path, sheet_rows):
    """Write a workbook of one sheet with the given XML rows, made up for these tests."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {main}><sheets><sheet name="List" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/sharedStrings.xml", f"<sst {main}><si><t>npi</t></si><si><r><t>ti</t></r><r><t>er</t></r></si></sst>")
        with z.open("xl/worksheets/sheet1.xml", "w") as part:
            part.write(f"<worksheet {main}><sheetData>".encode())
            for row in sheet_rows:
                part.write(row.encode())
            part.write(b"</sheetData></worksheet>")


def test_workbook_cells_of_every_kind(spark, tmp_path):
    path = str(tmp_path / "kinds.xlsx")
    _workbook(path, ['<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>',
                     '<row r="2"><c r="A2"><v>12</v></c><c r="B2"/><c r="C2" t="b"><v>1</v></c></row>',
                     '<row><c t="inlineStr"><is><t>x</t></is></c><c t="str"><v></v></c></row>'])
    cells = workbooks.workbook_cells(spark, path).select("row", "col", "value").collect()
    assert [tuple(c) for c in cells] == [(0, 0, "npi"), (0, 2, "tier"), (1, 0, "12"), (1, 2, "TRUE"), (2, 0, "x"), (2, 1, "")]


def test_large_sheets_are_read_in_little_memory(tmp_path):
    def peak(rows):
        path = tmp_path / f"{rows}.xlsx"
        _workbook(path, (f'<row r="{i + 1}"><c r="A{i + 1}"><v>{i}</v></c><c r="B{i + 1}"><v>{-i}</v></c></row>' for i in range(rows)))
        content = path.read_bytes()
        tracemalloc.start()
        cells = sum(1 for _ in workbooks.decode_workbook(content))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert cells == 2 * rows
        return most - len(content)
    assert peak(40_000) < peak(2_000) + 500_000
