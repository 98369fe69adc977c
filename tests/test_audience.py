"""Campaign audiences, suppression and reach reports against their SQL statements."""

from __future__ import annotations

import pytest

from reachlist.plans import matching as q
from tests.conftest import assert_same, sf_dir

CASES = [
    (q.suppress_exact, q.SUPPRESS_EXACT_SQL),
    (q.suppress_standard, q.SUPPRESS_STANDARD_SQL),
    (q.match_summary, q.MATCH_SUMMARY_SQL),
    (q.segment_counts, q.SEGMENT_COUNTS_SQL),
    (q.segment_pivot, q.SEGMENT_PIVOT_SQL),
    (q.reach_by_tier, q.REACH_BY_TIER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_campaign_queries_equal_sql(spark, job, sql, folder):
    d = sf_dir(folder)
    assert_same(job(spark, d), sql, d)


def test_no_suppressed_member_survives(spark, sf001):
    from reachlist.plans.audience import suppressed_members
    from reachlist.tables import load_tables
    t = load_tables(spark, sf001)
    kept = q.suppress_standard(spark, sf001)
    supp = suppressed_members(t.list_files, t.suppression_rows, t.members)
    assert kept.join(supp, ["campaign_id", "userid"]).count() == 0


def test_pivot_sums_to_counts(spark, sf001):
    from pyspark.sql import functions as F
    pivot = q.segment_pivot(spark, sf001).groupBy("campaign_id", "tier").agg(
        F.sum("members").alias("members"))
    counts = (q.segment_counts(spark, sf001).where("segment = 'tier'")
              .selectExpr("campaign_id", "value AS tier", "members"))
    assert sorted(map(tuple, pivot.collect())) == sorted(map(tuple, counts.collect()))

