"""Comma-separated lists, staging, preflight checks, extracts with extra columns and named feeds."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from reachlist.operators import terms as tm
from reachlist.plans import intake, lists
from reachlist.sources.csv_lists import parse_csv_lists
from tests.conftest import duck_rows


def plain_records(text: str) -> list[list[str]]:
    """A character-by-character reading of the same format."""
    text = text.removeprefix("\ufeff")
    records, i = [], 0
    while i < len(text):
        if text[i] == "\n" or text.startswith("\r\n", i):
            i += 1 if text[i] == "\n" else 2
            continue
        fields = []
        while True:
            field = ""
            if text.startswith('"', i):
                i += 1
                while i < len(text):
                    if text.startswith('""', i):
                        field, i = field + '"', i + 2
                    elif text[i] == '"':
                        i += 1
                        break
                    else:
                        field, i = field + text[i], i + 1
            while i < len(text) and text[i] not in ",\n" and not text.startswith("\r\n", i):
                field, i = field + text[i], i + 1
            fields.append(field)
            if not text.startswith(",", i):
                break
            i += 1
        records.append(fields)
    return records


def check_texts(spark, texts):
    parse = parse_csv_lists(spark.createDataFrame(list(enumerate(texts)), "file_id long, content string"))
    got = {(r.file_id, r.record_no): r.fields for r in parse.records.collect()}
    broken = {(r.file_id, r.record_no): r.n_fields for r in parse.quarantine.collect()}
    for i, text in enumerate(texts):
        head, *rest = plain_records(text or "") or [[]]
        for no, fields in enumerate(rest, start=1):
            if len(fields) == len(head):
                assert got.pop((i, no)) == fields, repr(text)
            else:
                assert broken.pop((i, no)) == len(fields), repr(text)
    assert not got and not broken


def test_csv_records_equal_a_plain_reading(spark):
    check_texts(spark, [
        None, "", "\n\r\n", "a,b", "\ufeffa,b\r\n1,2\r\n\r\n3\n4,5,6", 'a,b\n"x, ""y""\r\nz"tail,5" pipe\n""\n,',
        'a,b\n1,"never closed\n2,3', "a\n\r\r\nx\ry\n", "a,b\n" + "1," + '"' + '""x' * 50_000 + '"\n',
        "," * 999 + "\n" + ",".join(['"q"'] * 1000)])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet='a",\r\n ', max_size=30), min_size=40, max_size=40))
def test_csv_records_of_random_texts(spark, texts):
    check_texts(spark, texts)


def test_csv_header_names_are_unique(spark):
    parse = parse_csv_lists(spark.createDataFrame([(1, "tier,Tier x,tier\n1,2,3")], "file_id long, content string"))
    assert [(r.position, r.header, r.value) for r in parse.cells.orderBy("position").collect()] == [
        (0, "tier", "1"), (1, "Tier_x", "2"), (2, "tier_1", "3")]


@pytest.fixture
def landing_folder(spark, tmp_path):
    """Made-up landed files of every kind and fault."""
    from datetime import datetime
    files = [(1, 1, "A list.txt"), (2, 1, "a-list.csv"), (3, 1, "A LIST.XLSX"), (4, 2, "a list.txt"), (5, 1, "none.txt"),
             (6, 1, "tie.txt"), (7, 1, "old.doc"), (8, 1, "blank.csv")]
    tables = {
        "list_files": ([(i, c, n, "list", datetime(2025, 1, 20 - i)) for i, c, n in files],
                       "file_id long, campaign_id long, file_name string, kind string, landed_at timestamp"),
        "list_lines": ([(1, 0, "a|b"), (1, 1, "1|2"), (4, 0, "a\tb"), (4, 1, "1\t2"), (4, 2, "1\t2"), (4, 3, "1"),
                        (6, 0, "a|b\tc")], "file_id long, line_no int, line string"),
        "csv_files": ([(2, "a,b\n1,2\n3"), (8, "\n\n")], "file_id long, content string"),
        "list_rows": ([(1, 3, 1, "5", None), (2, 3, 2, "6", "x")], "row_id long, file_id long, line_no int, npi string, me string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_staging_reports_every_file(spark, landing_folder):
    got = {r.file_id: (r.table_name, r.status, r.staged_rows, r.quarantined_rows)
           for r in intake.stage_landed_lists(spark, landing_folder).collect()}
    assert got == {
        1: ("a_list", "name taken", 0, 0), 2: ("a_list", "name taken", 0, 0), 3: ("a_list", "staged", 2, 0),
        4: ("a_list", "staged", 2, 1), 5: ("none", "unreadable", 0, 0), 6: ("tie", "unreadable", 0, 0),
        7: ("old", "unsupported", 0, 0), 8: ("blank", "unreadable", 0, 0)}


def test_extract_adds_columns_to_the_keys(spark, sf001):
    extract = lists.target_extract(spark, sf001)
    keys = extract.drop("extras").collect()
    assert Counter(keys) == Counter(lists.prepare_list_keys(spark, sf001).collect())
    jobs = {r[0]: r[1:] for r in duck_rows("SELECT campaign_id, case_type, match_mode, project, seg_variable FROM campaigns", sf001)}
    raw = {r[0]: r[1:] for r in duck_rows("SELECT row_id, tier, grp, segment1, client_id FROM list_rows", sf001)}
    for r in extract.collect():
        case, mode, project, split_by = jobs[r.campaign_id]
        tier, grp, segment1, client_id = raw[r.row_id]
        extras = dict(r.extras)
        if case == "Targeting" and ("CMI" in project or "Compas" in project) and mode.startswith("Standard"):
            want = set(lists.AGENCY_EXTRAS)
            assert (extras["clientid"], extras["cl_zip"], extras["compasid"]) == (client_id, r.zip, None)
        else:
            want = {"tier", "grp"} if case == "Targeting" or mode.endswith("_Seg") else set()
        want |= {split_by} if case == "Targeting" and split_by else set()
        assert set(extras) == want and len(r.extras) == len(want)
        known = {"tier": tier, "grp": grp, "segment1": segment1}
        assert all(extras[c] == known[c] for c in known.keys() & want)


def test_suggestions_from_a_vocabulary_of_many_blocks(spark):
    names = [f"drug{i:05d}" for i in range(3500)]
    vocab = spark.createDataFrame([(n, None) for n in names], "drug string, therapy_class string")
    unknown = spark.createDataFrame([(1, 0, "drug0123"), (1, 1, "drug0123")], "addon_id long, position int, term string")
    got = [tuple(r) for r in tm.suggest_terms(unknown, vocab).orderBy("position", "rank").collect()]
    assert [g[2:] for g in got] == [(1, "drug00123", 88), (2, "drug01023", 88)] * 2


OWN_FIELDS = {
    "amgen": {"cma_id": "c:cma_id", "primary_keycode": "c:primary_keycode", "me_number": "me", "npi_number": "npi",
              "first_name": "first_name", "last_name": "last_name", "address1": "address1", "city": "city",
              "state_cd": "state_code", "zip": "zip", "email_address": "c:email_address"},
    "biogen": {"VEEVA_NETWORK_ID": "c:vnid"},
    "merck": {"Customer_id": "c:customer_id", "Campaign_id": "c:campaign_id", "Wave_id": "c:wave_id",
              "Tactic_id": "c:tactic_id", "Product_id": "c:product_id"},
    "sanofi": {"cct_id": "c:cct_id", "npi_number": "npi", "finder_number": "c:finder_number", "me_number": "me",
               "first_name": "first_name", "middle_name": "c:middle_name", "last_name": "last_name", "address1": "address1",
               "city": "city", "state": "state_code", "zip": "zip", "country": "c:country",
               "email_address": "c:email_address", "keycode": "c:keycode", "brand": "c:brand", "tactic": "c:tactic",
               "vendor": "c:vendor"},
}
