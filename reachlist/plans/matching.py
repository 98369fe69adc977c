"""Table-level matching and suppression jobs over a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlist.operators import match as m
from reachlist.plans import audience as a
from reachlist.plans.keys_sql import AUDIENCE_CTES_SQL, SUPPRESSED_CTES_SQL, match_sql
from reachlist.tables import load_tables

MATCH_NPI_SQL = match_sql("1")
MATCH_ME_SQL = match_sql("2")
MATCH_NAME_ZIP_SQL = match_sql("3")
MATCH_NPI_ME_SQL = match_sql("1, 2")
MATCH_NPI_NAME_ZIP_SQL = match_sql("1, 3")
MATCH_ME_NAME_ZIP_SQL = match_sql("2, 3")
MATCH_STANDARD_SQL = match_sql("1, 2, 3")


def _rows_members(spark: SparkSession, data_dir: str):
    t = load_tables(spark, data_dir)
    return t.list_rows, t.members


def match_npi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list row matched to members by NPI alone."""
    return m.match_npi(*_rows_members(spark, data_dir))


def match_me(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list row matched to members by ME number alone."""
    return m.match_me(*_rows_members(spark, data_dir))


def match_name_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list row matched to members by first name, last name and ZIP."""
    return m.match_name_zip(*_rows_members(spark, data_dir))


def match_name_zip_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list row matched by ZIP and first name, allowing one edit in the last name."""
    return m.match_name_zip(*_rows_members(spark, data_dir), max_edits=1)


def match_npi_me(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mode over every list row: NPI, else ME."""
    return m.match_npi_me(*_rows_members(spark, data_dir))


def match_npi_name_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list row matched by NPI, else by name and ZIP."""
    return m.match_npi_name_zip(*_rows_members(spark, data_dir))


def match_me_name_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list row matched by ME, else by name and ZIP."""
    return m.match_me_name_zip(*_rows_members(spark, data_dir))


def match_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard mode over every list row: NPI, else ME, else name and ZIP."""
    return m.match_standard(*_rows_members(spark, data_dir))


def _suppressed_audience(spark: SparkSession, data_dir: str, tiers) -> DataFrame:
    t = load_tables(spark, data_dir)
    audience = a.matched_audience(t.campaigns, t.list_files, t.list_rows, t.members)
    supp = a.suppressed_members(t.list_files, t.suppression_rows, t.members, tiers)
    return a.suppress(audience, supp).select("campaign_id", "userid", "row_id")


def suppress_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's matched audience less the members its suppression rows name by NPI or ME."""
    return _suppressed_audience(spark, data_dir, (m.NPI, m.ME))


def suppress_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's matched audience less the members named by NPI, ME or name and ZIP."""
    return _suppressed_audience(spark, data_dir, m.ALL_TIERS)


SUPPRESS_EXACT_SQL = ("WITH " + AUDIENCE_CTES_SQL + "," + SUPPRESSED_CTES_SQL + """
SELECT campaign_id, userid, row_id FROM aud
WHERE NOT EXISTS (SELECT 1 FROM sup WHERE sup.campaign_id = aud.campaign_id
                  AND sup.userid = aud.userid AND sup.tier IN (1, 2))
""")

SUPPRESS_STANDARD_SQL = ("WITH " + AUDIENCE_CTES_SQL + "," + SUPPRESSED_CTES_SQL + """
SELECT campaign_id, userid, row_id FROM aud
WHERE NOT EXISTS (SELECT 1 FROM sup WHERE sup.campaign_id = aud.campaign_id
                  AND sup.userid = aud.userid)
""")


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-sales size of each campaign's list match: rows, matched rows and members, match rate."""
    t = load_tables(spark, data_dir)
    from reachlist.operators.report import match_summary as summarize
    rows = a.campaign_list_rows(t.campaigns, t.list_files, t.list_rows)
    matched = a.matched_rows(t.campaigns, t.list_files, t.list_rows, t.members)
    return summarize(t.campaigns, rows, matched)


MATCH_SUMMARY_SQL = ("WITH " + AUDIENCE_CTES_SQL + """,
  n AS (SELECT campaign_id, count(*) AS list_rows FROM lr GROUP BY campaign_id),
  k AS (SELECT campaign_id, count(*) AS matched_rows, count(DISTINCT userid) AS matched_members
        FROM mr GROUP BY campaign_id)
SELECT c.campaign_id, coalesce(n.list_rows, 0) AS list_rows,
       coalesce(k.matched_rows, 0) AS matched_rows,
       coalesce(k.matched_members, 0) AS matched_members,
       CASE WHEN coalesce(n.list_rows, 0) = 0 THEN NULL
            ELSE coalesce(k.matched_rows, 0) / n.list_rows END AS match_rate
FROM campaigns c LEFT JOIN n ON n.campaign_id = c.campaign_id
LEFT JOIN k ON k.campaign_id = c.campaign_id
WHERE c.match_mode <> 'None'
""")


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched members of each campaign by each value of the carried segments tier and grp."""
    from reachlist.operators.report import segment_counts as counts
    t = load_tables(spark, data_dir)
    audience = a.matched_audience(t.campaigns, t.list_files, t.list_rows, t.members,
                                  carry=("tier", "grp"))
    return counts(audience, ("tier", "grp"))


SEGMENT_COUNTS_SQL = ("WITH " + AUDIENCE_CTES_SQL + """,
  seg AS (SELECT aud.campaign_id, aud.userid, coalesce(r.tier, '') AS tier,
                 coalesce(r.grp, '') AS grp FROM aud JOIN list_rows r ON r.row_id = aud.row_id)
SELECT campaign_id, 'tier' AS segment, tier AS value, count(DISTINCT userid) AS members
FROM seg GROUP BY campaign_id, tier
UNION ALL
SELECT campaign_id, 'grp' AS segment, grp AS value, count(DISTINCT userid) AS members
FROM seg GROUP BY campaign_id, grp
""")


def segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way table of matched members by tier and grp for each campaign."""
    from reachlist.operators.report import segment_pivot as pivot
    t = load_tables(spark, data_dir)
    audience = a.matched_audience(t.campaigns, t.list_files, t.list_rows, t.members,
                                  carry=("tier", "grp"))
    return pivot(audience, "tier", "grp")


SEGMENT_PIVOT_SQL = ("WITH " + AUDIENCE_CTES_SQL + """
SELECT aud.campaign_id, coalesce(r.tier, '') AS tier, coalesce(r.grp, '') AS grp,
       count(*) AS members
FROM aud JOIN list_rows r ON r.row_id = aud.row_id
GROUP BY 1, 2, 3
""")


# Reach by tier: the matched audience less what each campaign's own supp_mode removes (Standard:
# any tier, Exact: NPI or ME, otherwise nothing), counted by the tier of the member's lowest row.
REACH_BY_TIER_SQL = ("WITH " + AUDIENCE_CTES_SQL + "," + SUPPRESSED_CTES_SQL + """,
  kept AS (
    SELECT aud.* FROM aud JOIN campaigns k ON k.campaign_id = aud.campaign_id
    WHERE NOT EXISTS (SELECT 1 FROM sup WHERE sup.campaign_id = aud.campaign_id
                      AND sup.userid = aud.userid
                      AND (k.supp_mode = 'Standard' OR (k.supp_mode = 'Exact' AND sup.tier IN (1, 2)))))
SELECT kept.campaign_id, coalesce(r.tier, '') AS tier, count(*) AS members
FROM kept JOIN list_rows r ON r.row_id = kept.row_id
GROUP BY kept.campaign_id, coalesce(r.tier, '')
""")


def reach_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people of each campaign's list can be reached, by tier, after its suppression.

    The campaign's own ``supp_mode`` decides the suppression (none when it is NULL).
    """
    t = load_tables(spark, data_dir)
    audience = a.targeting_audience(t.campaigns, t.list_files, t.list_rows, t.members,
                                    t.suppression_rows, carry=("tier",), case_type=None)
    return (audience.groupBy("campaign_id", F.coalesce("tier", F.lit("")).alias("tier"))
            .agg(F.count("*").alias("members")))
