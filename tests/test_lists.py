"""List extracts, edits, feeds and per-file statistics."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from reachlist.operators import edit as ed
from reachlist.plans import lists as q
from tests.conftest import assert_same, duck_rows, sf_dir

CASES = [
    (q.prepare_list_keys, q.PREPARE_LIST_KEYS_SQL),
    (q.suppression_extract, q.SUPPRESSION_EXTRACT_SQL),
    (q.split_name_positional, q.SPLIT_NAME_POSITIONAL_SQL),
    (q.concat_columns, q.CONCAT_COLUMNS_SQL),
    (q.filter_values, q.FILTER_VALUES_SQL),
    (q.distinct_values, q.DISTINCT_VALUES_SQL),
    (q.count_values, q.COUNT_VALUES_SQL),
    (q.feed_suppression, q.FEED_SUPPRESSION_SQL),
    (q.latest_list, q.LATEST_LIST_SQL),
    (q.stage_list_names, q.STAGE_LIST_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_list_queries_equal_sql(spark, job, sql, folder):
    d = sf_dir(folder)
    assert_same(job(spark, d), sql, d)


def test_replace_values_every_text_column(spark, sf001):
    got = {r.row_id: tuple(r) for r in q.replace_values(spark, sf001).collect()}
    raw = duck_rows("SELECT * FROM list_rows", sf001)
    for row in raw:
        want = tuple("UNKNOWN" if v == "" else v for v in row)
        assert got[row[0]] == want


def test_edit_hand_cases(spark):
    df = spark.createDataFrame([Row(a="1", b="1", c="11"), Row(a=None, b="", c="x")])
    assert [tuple(r) for r in ed.replace_values(df, ["1"], "X").collect()] == [("X", "X", "11"), (None, "", "x")]
    tiers = spark.createDataFrame([Row(tier="A"), Row(tier=None), Row(tier="a"), Row(tier=" A")])
    assert ed.filter_values(tiers, "tier", ["A", ""]).count() == 2
    assert ed.filter_values(tiers, "tier", []).count() == 0
    seg = spark.createDataFrame([("A", None)], "tier string, region string")
    assert ed.concat_columns(seg, "tier", "region").first().tier_region == "A_"
    names = spark.createDataFrame([Row(row_id=i, full_name=n) for i, n in
                                   enumerate(["Ann B Lee", "Ann Lee Jr", "Li Wu", "Ann"])])
    assert [r.lname for r in ed.split_names_positional(names).orderBy("row_id").collect()] == \
        ["Lee", "Lee", None, None]
    # Made-up feed lines: 31 pipe-separated fields with the flag in field 11.
    lines = [Row(file_id=1, line_no=i, line="|".join(["r", "1", "2", "Ann", "Lee", "02134", "MA", "", "", "", f]
                                                    + [""] * 20)) for i, f in enumerate(["Y", "y", "N", ""])]
    lines.append(Row(file_id=1, line_no=9, line="short|line"))
    kept = ed.feed_suppression(spark.createDataFrame(lines)).collect()
    assert [(r.line_no, r.zip) for r in kept] == [(0, "02134")]


def test_carry_segments_and_prepare_suppression(spark):
    # Made-up list and suppression rows for the test.
    df = spark.createDataFrame([("1", "A", "web", "x")], "npi string, Tier string, Group string, `2018_Decile` string")
    out = ed.carry_segments(df, ["npi"], ["Tier", "Group"], "2018_Decile")
    assert out.columns == ["npi", "tier", "_group", "_2018_decile"]
    supp = spark.createDataFrame([("1234.0", None, "Ann Lee", "2134.0")], "npi string, me string, full_name string, zip string")
    assert [tuple(r) for r in ed.prepare_suppression(supp).collect()] == [(None, "1234", "Ann", "Lee", "2134")]
    assert ed.prepare_suppression(supp, "Exact").columns == ["me", "npi"]
