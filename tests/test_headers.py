"""Header recognition and audits: hand-traced cases and a plain-Python rerun of the rules."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql import Row

from reachlist.operators import headers as hd
from reachlist.operators.audit import (
    audit_header_health, detect_match_type, ensure_columns, missing_keys,
)
from reachlist.plans import landing as q
from tests.conftest import assert_same, sf_dir


def _headers(spark, names, file_id=1):
    return spark.createDataFrame([Row(file_id=file_id, position=i, header=h) for i, h in enumerate(names)])


def _names(df):
    return [r.name for r in df.orderBy("file_id", "position").collect()]


def test_sanitize_hand_cases(spark):
    got = _names(hd.sanitize_headers(_headers(spark, ["Zip + 4", "Rx (%)", "", "a.b", "Zoë"])))
    assert got == ["Zip___4", "Rx____", "", "a.b", "Zoë"]


def test_numbering_hand_cases(spark):
    assert _names(hd.dedupe_headers(_headers(spark, ["a", "a", "a", "b", "b"]))) == \
        ["a", "a_1", "a_2", "b", "b_2"]
    assert _names(hd.dedupe_headers(_headers(spark, ["a_1", "a_2", "a", "a"]))) == \
        ["a_1", "a_2", "a", "a_3"]
    assert _names(hd.dedupe_headers(_headers(spark, ["a", "A"]))) == ["a", "A_1"]


def test_canonical_hand_cases(spark):
    std = ["NPI Number", "ME #", "First Name", "Last Name", "Zip Code"]
    assert _names(hd.canonical_headers(_headers(spark, std))) == ["npi", "me", "fname", "lname", "zip"]
    assert _names(hd.canonical_headers(_headers(spark, ["HCP NPI", "FIRST_NM", "Postal"]))) == \
        ["HCP_NPI", "FIRST_NM", "Postal"]
    assert _names(hd.canonical_headers(_headers(spark, ["date_last_seen", "last_name"]))) == \
        ["lname", "lname_1"]
    assert _names(hd.canonical_headers(_headers(spark, ["Zip4", "Group", "2018_Decile"]))) == \
        ["whatever", "_group", "_2018_Decile"]


def test_suppression_rules_hand_cases(spark):
    got = _names(hd.suppression_headers(_headers(spark, ["firstname", "location_name", "Full Name"])))
    assert got == ["firstname", "lname", "full_name"]


def _py_number(names):
    taken, out, counter = [], [], 1
    for n in names:
        if n.lower() in taken:
            while (n + "_" + str(counter)).lower() in taken:
                counter += 1
            n = n + "_" + str(counter)
        taken.append(n.lower())
        out.append(n)
    return out


def _py_rules(name, rules, digit=True):
    n = name.lower().replace("/", "_").replace("-", "_")
    for r in rules:
        if n in r.equals or (r.pattern and re.search(r.pattern, n)):
            return r.target
    if digit and re.match(r"[0-9]", name):
        return "_" + name
    return name


def _py_sanitize(h):
    return "".join("_" if c in hd.LIST_HEADER_CHARS else c for c in h)


def _per_file(folder):
    rows = duckdb.connect().execute(
        f"SELECT file_id, position, header FROM '{folder}/list_headers.parquet' ORDER BY 1, 2").fetchall()
    files = {}
    for f, p, h in rows:
        files.setdefault(f, []).append((p, h))
    return files


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_canonical_and_agency_equal_python(spark, folder):
    d = sf_dir(folder)
    want_c, want_a = set(), set()
    for f, cols in _per_file(d).items():
        pos = [p for p, _ in cols]
        canon = _py_number([_py_rules(_py_sanitize(h), hd.LIST_RULES) for _, h in cols])
        agency = _py_number([_py_rules(n, hd.AGENCY_RULES, digit=False) for n in canon])
        want_c |= set(zip([f] * len(pos), pos, canon))
        want_a |= set(zip([f] * len(pos), pos, agency))
    assert {tuple(r) for r in q.canonical_headers(spark, d).collect()} == want_c
    assert {tuple(r) for r in q.agency_headers(spark, d).collect()} == want_a
    dedup = set()
    for f, cols in _per_file(d).items():
        dedup |= {(f, p, n) for (p, _), n in zip(cols, _py_number([_py_sanitize(h) for _, h in cols]))}
    assert {tuple(r) for r in q.dedupe_headers(spark, d).collect()} == dedup


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_sql(spark, folder):
    d = sf_dir(folder)
    assert_same(q.sanitize_headers(spark, d), q.SANITIZE_HEADERS_SQL, d)
    assert_same(q.audit_header_health(spark, d), q.AUDIT_HEADER_HEALTH_SQL, d)
    assert_same(q.sniff_delimiter(spark, d), q.SNIFF_DELIMITER_SQL, d)
    assert_same(q.count_rows(spark, d), q.COUNT_ROWS_SQL, d)


def test_audits_hand_cases(spark):
    h = _headers(spark, ["NPI", "Full Name", "Zip"], 1).unionByName(
        _headers(spark, ["NPI", "ME", "First_Name", "Last_Name", "Zip", "address_1"], 2)).unionByName(
        _headers(spark, ["foo", " "], 3))
    assert {tuple(r) for r in missing_keys(h).collect()} == {
        (1, "me"), (1, "fname"), (1, "lname"), (3, "npi"), (3, "me"), (3, "fname"), (3, "lname"), (3, "zip")}
    assert {r.file_id: r.match_type for r in detect_match_type(h).collect()} == {
        1: "NPI Exact Match", 2: "NPI + ME + 3PT Match", 3: None}
    files = spark.createDataFrame([Row(file_id=1, campaign_id=1, file_name="a.CSV", kind="list"),
                                   Row(file_id=3, campaign_id=1, file_name="b.pdf", kind="suppression"),
                                   Row(file_id=4, campaign_id=1, file_name="c.txt", kind="feed")])
    health = {r.file_id: tuple(r)[1:] for r in audit_header_health(files, h).collect()}
    assert health == {1: (3, True, False, False), 3: (2, True, True, True)}
    padded = ensure_columns(spark.createDataFrame([Row(npi="1")]), ["npi", "zip"])
    assert padded.columns == ["npi", "zip"] and padded.first().zip is None


def test_suppression_headers_are_recognised(spark):
    want = {"NPI": "npi", "npi#": "npi", "the npi number": "npi", "our npi": "our_npi", "ME": "me", "me id": "me", "MEDED": "me", "a me b": "me",
            "menu": "menu", "some me": "some_me", "fname": "fname", "cl_fname": "fname", "First Name": "fname", "firstname": "firstname",
            "is first": "fname", "hcp frst nm": "fname", "first": "first", "Full Name": "full_name", "hcp full name": "full_name",
            "Prescriber Name": "full_name", "lname": "lname", "Last Name": "lname", "Legal name": "lname", "hcp last": "lname", "last": "last",
            "zip+4": "whatever", "Group": "_group", "ZIP": "zip", "Postal Code": "zip", "home-zip": "zip", "unzip": "unzip", "2nd": "_2nd"}
    table = spark.createDataFrame([(i, 0, h) for i, h in enumerate(want)], "file_id long, position int, header string")
    got = {r.file_id: r.name for r in hd.suppression_headers(table).collect()}
    assert [got[i] for i in range(len(want))] == list(want.values())


def test_required_columns_and_agency_fields_of_every_file(spark, sf001):
    names, loose = {}, {}
    headers = spark.read.parquet(f"{sf001}/list_headers.parquet")
    for r in hd.agency_headers(headers).collect():
        names.setdefault(r.file_id, set()).add(r.name.lower())
    columns = ("npi", "me", "fname", "lname", "zip", "address1", "city", "state_code", "clientid", "segment1")
    assert {tuple(r) for r in q.ensure_columns(spark, sf001).collect()} == {(i, c, c in own) for i, own in names.items() for c in columns}
    campaigns = {r.campaign_id: r.project for r in spark.read.parquet(f"{sf001}/campaigns.parquet").collect()}
    files = {r.file_id: r.campaign_id for r in spark.read.parquet(f"{sf001}/list_files.parquet").where("kind = 'list'").collect()}
    segments = {"segment1", "segment2", "segment3"}
    for i in files:
        own = names.get(i, set())
        loose[i] = any("segment" in n for n in own - segments)
    found = q.audit_agency_layout(spark, sf001).collect()
    assert {r.file_id for r in found} == set(files) and len(found) == len({(r.file_id, r.field) for r in found})

    def status(i, field):
        return "found" if field in names.get(i, set()) else "possible" if field in segments and loose[i] else "missing"
    for r in found:
        assert r.status == status(r.file_id, r.field)
        agency = any(word in (campaigns[r.campaign_id] or "") for word in ("CMI", "Compas"))
        assert r.blocks_job == (agency and any(status(r.file_id, s) == "possible" for s in segments))
