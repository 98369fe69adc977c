"""Add-on criteria, vocabulary checks and add-on audiences."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Row

from reachlist.functions.terms import split_terms
from reachlist.operators.addons import lookup_counts
from reachlist.operators.terms import request_specialties, specialty_lists


def test_split_terms_and_specialties(spark):
    df = spark.createDataFrame([Row(d="red widget, Red Widget\nred widgit, , x ",
                                    specialties="Oncology, Surgery, General, Surgery, Generalist, A, B, C, D")])
    vocab = spark.createDataFrame([("Surgery, General",), ("A, B",), ("B, C, D",), ("A, B, C",), ("Oncology",)], "specialty string")
    assert df.select(split_terms("d")).first()[0] == ["red widget", "Red Widget", "red widgit", "x"]
    assert specialty_lists(df, vocab).first().specialty_list == [
        "Oncology", "Surgery, General", "Surgery", "Generalist", "A, B, C", "D"]
    assert specialty_lists(df, vocab.limit(0)).first().specialty_list == df.first().specialties.split(", ")


def test_specialty_vocabularies_may_be_of_any_size(spark):
    vocab = spark.range(150_000).selectExpr("concat('Clinic ', id, ', General') as specialty")
    requests = spark.createDataFrame([(1, "Clinic 149999, General, Other"), (2, "General, Clinic 5"), (3, " "), (4, None)],
                                     "addon_id long, specialties string")
    assert sorted(map(tuple, request_specialties(requests, vocab).collect())) == [
        (1, 0, "Clinic 149999, General"), (1, 1, "Other"), (2, 0, "General"), (2, 1, "Clinic 5")]


def test_lookups_are_counted_to_the_instant_over_short_and_long_windows(spark):
    dice = random.Random(5)
    day = datetime(2025, 1, 1)
    ends = [day, day + timedelta(days=40), day + timedelta(days=40, hours=7), day + timedelta(days=3, seconds=1)]
    campaigns = [(i, end) for i, end in enumerate(ends)]
    requests = [(10 * i + j, i, "BDA", "x", False, period) for i in range(len(ends)) for j, period in enumerate((1, 20, 100, 400))]
    near = [e - timedelta(days=p) + timedelta(microseconds=m) for e in ends for p in (0, 1, 20, 100, 400) for m in (-1, 0, 1)]
    times = near + [day - timedelta(minutes=dice.randint(-60_000, 500_000)) for _ in range(500)]
    log = [(i, dice.randint(1, 3), "X ", at) for i, at in enumerate(times)]
    want = Counter((r[0], user) for r in requests for _, user, _, at in log if ends[r[1]] - timedelta(days=r[5]) < at < ends[r[1]])
    got = lookup_counts(
        spark.createDataFrame(requests, "addon_id long, campaign_id long, kind string, drugs string, by_class boolean, period_days int"),
        spark.createDataFrame(campaigns, "campaign_id long, as_of timestamp_ntz"),
        spark.createDataFrame([("x", None)], "drug string, therapy_class string"),
        spark.createDataFrame(log + log[:50], "lookup_id long, userid long, drug string, looked_up_at timestamp_ntz"))
    assert {(r.addon_id, r.userid): r.n_lookups for r in got.collect()} == want


def _brute_specialty_addon(folder):
    """Specialty add-on computed row by row in plain Python from the raw tables."""
    import duckdb

    from tests.conftest import duck_rows
    from reachlist.plans.matching import MATCH_STANDARD_SQL
    con = duckdb.connect()
    reqs = con.execute(f"SELECT addon_id, campaign_id, occupations, specialties FROM "
                       f"'{folder}/addon_requests.parquet' WHERE kind = 'SDA'").fetchall()
    comma = [r[0] for r in con.execute(f"SELECT specialty FROM '{folder}/specialty_vocab.parquet' "
                                       f"WHERE has_comma OR specialty LIKE '%, %'").fetchall()]
    members = con.execute(f"SELECT userid, occupation, specialty FROM '{folder}/members.parquet'").fetchall()
    matched = duck_rows(MATCH_STANDARD_SQL, folder)
    row_campaign = dict(con.execute(
        f"SELECT r.row_id, f.campaign_id FROM '{folder}/list_rows.parquet' r JOIN "
        f"'{folder}/list_files.parquet' f USING (file_id) WHERE f.kind = 'list'").fetchall())
    on_list = {(row_campaign[r[0]], r[1]) for r in matched if r[0] in row_campaign}

    def split_spec(text):
        items, parts, i = [], text.split(", "), 0
        while i < len(parts):
            for n in sorted(comma, key=len, reverse=True):
                k = n.count(", ") + 1
                if ", ".join(parts[i:i + k]) == n:
                    items.append(n)
                    i += k
                    break
            else:
                items.append(parts[i])
                i += 1
        return items

    out = set()
    for addon_id, campaign_id, occs, specs in reqs:
        occ = {o.strip() for o in occs.split(", ")}
        any_spec = specs is None or specs.strip() == ""
        spec = set() if any_spec else set(split_spec(specs))
        for userid, o, s in members:
            if o in occ and (any_spec or s in spec) and (campaign_id, userid) not in on_list:
                out.add((addon_id, campaign_id, userid))
    return out


def test_combine_audience_keeps_sources(spark):
    from reachlist.operators.addons import combine_audience
    listed = spark.createDataFrame([(1, 10), (1, 10), (1, 11)], "campaign_id long, userid long")
    added = spark.createDataFrame([(5, 1, 10), (6, 1, 12)], "addon_id long, campaign_id long, userid long")
    got = sorted(map(tuple, combine_audience(listed, added).collect()), key=str)
    assert got == sorted([(1, 10, None, "list"), (1, 11, None, "list"), (1, 10, 5, "addon"),
                          (1, 12, 6, "addon")], key=str)


def _above(df, join):
    """The executed plan from the result down to ``join``."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert join in plan
    return plan.split(join)[0]
