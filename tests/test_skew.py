"""Hot keys: one list key and one account holding a third of the rows give exact results."""

from __future__ import annotations

import datetime as dt

from reachlist.operators import addons as ad
from reachlist.operators import match as m


def test_hot_list_key_matches_exactly(spark):
    # Made-up members and list rows: a third of the rows carry the same NPI.
    members = spark.createDataFrame(
        [(u, f"{1000000000 + u}", None, "Ann", "Lee", f"{u % 90000 + 10000}") for u in range(1, 301)],
        "userid long, npi string, me string, first_name string, last_name string, zip string")
    rows = [(r, "1000000007" if r % 3 == 0 else f"{1000000000 + r % 400}", None, None, None, None, None)
            for r in range(1, 3001)]
    lst = spark.createDataFrame(rows, "row_id long, npi string, me string, first_name string, "
                                      "last_name string, full_name string, zip string")
    got = {r.row_id: r.userid for r in m.match_standard(lst.repartition(16), members).collect()}
    want = {r: int(n) - 1000000000 for r, n, *_ in rows if 1 <= int(n) - 1000000000 <= 300}
    assert got == want


def test_heavy_account_counts_exactly(spark):
    as_of = dt.datetime(2025, 6, 1)
    # Made-up request, campaign, vocabulary and lookups: account 1 holds a third of them,
    # and every tenth lookup is delivered twice.
    requests = spark.createDataFrame(
        [(1, 1, "BDA", "MD", "", "Alpha, beta", None, 1, False, False, "100")],
        "addon_id long, campaign_id long, kind string, occupations string, specialties string, "
        "drugs string, period_days int, min_lookups int, by_class boolean, dedupe boolean, target string")
    campaigns = spark.createDataFrame([(1, as_of)], "campaign_id long, as_of timestamp_ntz")
    vocab = spark.createDataFrame([("alpha", "x"), ("Beta ", "x")], "drug string, therapy_class string")
    log = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else 2 + i % 50
        when = as_of - dt.timedelta(days=1 + i % 40)
        drug = [" ALPHA", "beta", "gamma"][i % 3 if user != 1 else i % 2]
        log.append((i, user, drug, when, when))
        if i % 10 == 0:
            log.append((i, user, drug, when, when + dt.timedelta(days=60)))
    lookups = spark.createDataFrame(log, "lookup_id long, userid long, drug string, "
                                         "looked_up_at timestamp_ntz, received_at timestamp_ntz")
    got = {r.userid: r.n_lookups for r in ad.lookup_counts(requests, campaigns, vocab,
                                                             lookups.repartition(16)).collect()}
    want = {}
    for i, user, drug, when, _ in log:
        if drug.strip().lower() in ("alpha", "beta") and as_of - dt.timedelta(days=31) < when < as_of:
            want.setdefault(user, set()).add(i)
    assert got == {u: len(ids) for u, ids in want.items()}
    plan = ad.lookup_counts(requests, campaigns, vocab, lookups)._jdf.queryExecution().executedPlan().toString()
    # The log meets the criteria in a broadcast join: it is never shuffled on the drug key,
    # where a popular drug would pile up in one task.
    assert "BroadcastHashJoin" in plan and "hashpartitioning(drug_key" not in plan


def test_key_hot_on_both_sides_is_not_paired(spark):
    # Made-up data: 200 members share one NPI and a third of 3000 list rows carry it.
    members = spark.createDataFrame(
        [(u, "1000000007" if u <= 200 else f"{1000000000 + u}", None, "Ann", "Lee", "10001")
         for u in range(1, 401)],
        "userid long, npi string, me string, first_name string, last_name string, zip string")
    rows = [(r, "1000000007" if r % 3 == 0 else f"{1000000000 + 200 + r % 300}", None, None, None, None, None)
            for r in range(1, 3001)]
    lst = spark.createDataFrame(rows, "row_id long, npi string, me string, first_name string, "
                                      "last_name string, full_name string, zip string")
    got = {r.row_id: (r.userid, r.match_tier, r.n_candidates)
           for r in m.match_npi(lst.repartition(16), members).collect()}
    want = {}
    for r, npi, *_ in rows:
        n = int(npi) - 1000000000
        if n == 7:
            want[r] = (1, 1, 200)
        elif 201 <= n <= 400:
            want[r] = (n, 1, 1)
    assert got == want
    plan = m.match_npi(lst, members)._jdf.queryExecution().executedPlan().toString()
    # Members are reduced to one row per key before they meet the list rows.
    assert "HashAggregate(keys=[m_tier" in plan


def test_hot_list_key_is_split_in_the_match_join(spark):
    # Made-up data: most list rows carry one NPI.
    members = spark.range(1, 3001).selectExpr(
        "id as userid", "cast(1000000000 + id as string) as npi", "cast(null as string) as me",
        "'Ann' as first_name", "'Lee' as last_name", "'10001' as zip")
    rows = spark.range(60_000).selectExpr(
        "id as row_id", "cast(1000000000 + if(id % 10 < 8, 7, 1 + id % 3000) as string) as npi",
        *(f"cast(null as string) as {c}" for c in ("me", "first_name", "last_name", "full_name", "zip"))).repartition(16)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        matched = m.match_npi(rows, members)
        assert len(matched.collect()) == 60_000
        assert "skew=true" in matched._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_repeated_suppression_keys_name_each_member_once(spark):
    from reachlist.plans.audience import suppressed_members
    # Made-up data: 150 members share one NPI; campaign 1's suppression file repeats that NPI
    # on 1000 rows next to other keys, campaign 2 names two members by name and ZIP.
    members = spark.createDataFrame(
        [(u, "1000000007" if u <= 150 else f"{1000000000 + u}", f"M{u}", "Ann", "Lee" + "abcdefg"[u % 7], "10001")
         for u in range(1, 301)],
        "userid long, npi string, me string, first_name string, last_name string, zip string")
    files = spark.createDataFrame([(10, 1, "suppression"), (20, 2, "suppression"), (30, 2, "list")],
                                  "file_id long, campaign_id long, kind string")
    supp = [(r, 10, "1000000007" if r % 3 else f"{1000000000 + 150 + r % 150}", None, None, None, None)
            for r in range(1, 3001)]
    supp += [(5001, 20, None, None, "ann", "leed", "10001-1234"), (5002, 30, "1000000200", None, None, None, None)]
    rows = spark.createDataFrame(supp, "row_id long, file_id long, npi string, me string, "
                                       "first_name string, last_name string, zip string")
    got = sorted(map(tuple, suppressed_members(files, rows.repartition(16), members).collect()))
    want = {}
    for _, file_id, npi, _me, first, last, _zip in supp:
        if file_id == 10:
            n = int(npi) - 1000000000
            for u in (range(1, 151) if n == 7 else [n] if 151 <= n <= 300 else []):
                want[(1, u)] = 1
        elif file_id == 20:
            for u in range(1, 301):
                if u % 7 == 3:
                    want.setdefault((2, u), 3)
    assert got == sorted((c, u, t) for (c, u), t in want.items())
    plan = suppressed_members(files, rows, members)._jdf.queryExecution().executedPlan().toString()
    # Keys are made distinct per campaign before they meet the members.
    assert "HashAggregate(keys=[campaign_id" in plan
