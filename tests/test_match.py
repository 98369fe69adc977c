"""Matching: every mode against its SQL statement, hand-built cases and plan shape."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Row

from reachlist.operators import match as m
from reachlist.plans import matching as q
from tests.conftest import assert_same, sf_dir

CASES = [
    (q.match_npi, q.MATCH_NPI_SQL),
    (q.match_me, q.MATCH_ME_SQL),
    (q.match_name_zip, q.MATCH_NAME_ZIP_SQL),
    (q.match_npi_me, q.MATCH_NPI_ME_SQL),
    (q.match_npi_name_zip, q.MATCH_NPI_NAME_ZIP_SQL),
    (q.match_me_name_zip, q.MATCH_ME_NAME_ZIP_SQL),
    (q.match_standard, q.MATCH_STANDARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_match_modes_equal_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same(job(spark, d), sql, d)


def _people(spark):
    # Made-up members and list rows for the test.
    members = spark.createDataFrame([
        Row(userid=1, npi="1000000001", me="0000000011", first_name="Ann", last_name="Lee", zip="02134"),
        Row(userid=2, npi="1000000002", me="0000000022", first_name="Bob", last_name="Wu", zip="10001"),
        Row(userid=3, npi=None, me="0000000033", first_name="Bob", last_name="Wu", zip="10001"),
        Row(userid=4, npi="1000000004", me=None, first_name="Cara", last_name="O'Neil", zip="60601"),
        Row(userid=5, npi="", me="", first_name="Dev", last_name="Smith", zip="94105"),
    ])
    rows = spark.createDataFrame([
        Row(row_id=10, npi="1000000001.0", me=None, first_name="Ann", last_name="Lee", full_name=None, zip="2134.0"),
        Row(row_id=11, npi=None, me="33.0", first_name=None, last_name=None, full_name=None, zip=None),
        Row(row_id=12, npi=None, me=None, first_name=" BOB ", last_name=" WU ", full_name=None, zip="10001-1234"),
        Row(row_id=13, npi=None, me=None, first_name="Cara", last_name="ONeil", full_name=None, zip="60601"),
        Row(row_id=14, npi="", me="", first_name="", last_name="", full_name=None, zip=""),
        Row(row_id=15, npi=None, me=None, first_name=None, last_name=None, full_name="Dev Smith", zip="94105"),
        Row(row_id=16, npi="1000000002", me="0000000011", first_name="Cara", last_name="Lee", full_name=None, zip="1"),
        Row(row_id=17, npi=None, me=None, first_name="Cara", last_name="ONeill", full_name=None, zip="60601"),
    ])
    return rows, members


def test_standard_hand_cases(spark):
    rows, members = _people(spark)
    got = {r.row_id: (r.userid, r.match_tier, r.n_candidates)
           for r in m.match_standard(rows, members).collect()}
    assert got[10] == (1, 1, 1)        # float damage on NPI and ZIP
    assert got[11] == (3, 2, 1)        # unpadded ME with ".0"
    assert got[12] == (2, 3, 2)        # two members share name and ZIP; lowest userid wins
    assert got[13] == (4, 3, 1)        # apostrophe removed on both sides
    assert 14 not in got               # blanks never match, not even other blanks
    assert got[15] == (5, 3, 1)        # names taken from the full name
    assert got[16] == (2, 1, 1)        # NPI outranks a conflicting ME
    assert 17 not in got               # two edits away


def test_fuzzy_allows_one_edit(spark):
    rows, members = _people(spark)
    got = {r.row_id: r.userid for r in m.match_name_zip(rows, members, max_edits=1).collect()}
    assert got[13] == 4 and got[17] == 4  # ONEILL is one insertion away from ONEIL
    exact = {r.row_id for r in m.match_name_zip(rows, members).collect()}
    assert 17 not in exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fuzzy_equals_brute_force(spark, folder):
    """The deletion-variant join finds exactly the pairs a full comparison finds."""
    from pyspark.sql import functions as F
    d = sf_dir(folder)
    got = q.match_name_zip_fuzzy(spark, d)
    lk = m.list_keys(spark.read.parquet(f"{d}/list_rows.parquet")).alias("l")
    mk = m.member_keys(spark.read.parquet(f"{d}/members.parquet")).alias("r")
    pairs = lk.join(mk, (F.col("l.k_zip") == F.col("r.k_zip")) & (F.col("l.k_fname") == F.col("r.k_fname")))
    close = pairs.where(F.levenshtein("l.k_lname", "r.k_lname") <= 1)
    brute = (close.groupBy("l.row_id").agg(F.min("r.userid").alias("userid"),
                                            F.count("*").alias("n")))
    assert sorted(map(tuple, got.select("row_id", "userid", "n_candidates").collect())) == \
        sorted(map(tuple, brute.collect()))


@pytest.mark.parametrize("edits", [2, 3, 5])
def test_more_edits_equal_brute_force(spark, edits):
    """Random made-up names of few letters, short and long, so that edits fall anywhere."""
    from pyspark.sql import functions as F
    rng = random.Random(edits)
    names = ["".join(rng.choices("ABÉ", k=rng.randint(1, 14))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(names[:200])), "row_id long, k_lname string")
    members = spark.createDataFrame(list(enumerate(names[200:])), "userid long, k_lname string")
    rows, members = (df.withColumns({"k_zip": F.lit("01234"), "k_fname": F.lit("ANN")}) for df in (rows, members))
    got = m.fuzzy_name_zip_candidates(rows, members, edits).select("row_id", "userid", "n_cand")
    near = rows.alias("l").join(members.alias("r"), F.levenshtein("l.k_lname", "r.k_lname") <= edits)
    want = near.groupBy("row_id").agg(F.min("userid"), F.count("*"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_exact_rows_subset_of_standard(spark, sf001):
    exact = {r.row_id for r in q.match_npi_me(spark, sf001).collect()}
    standard = {r.row_id for r in q.match_standard(spark, sf001).collect()}
    assert exact <= standard


def test_plan_has_no_cartesian_or_python(spark, sf001):
    plan = q.match_standard(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_repartitioning_changes_nothing(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/list_rows.parquet")
    members = spark.read.parquet(f"{sf001}/members.parquet")
    a = sorted(map(tuple, m.match_standard(rows, members).collect()))
    b = sorted(map(tuple, m.match_standard(rows.repartition(3), members.repartition(5)).collect()))
    assert a == b
