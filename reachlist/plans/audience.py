"""Campaign-level audience plans: which members a campaign's lists reach, after suppression.

A campaign's *matched audience* is the set of members its match mode matches to rows of its
files of kind ``list`` (Standard modes use tiers 1-3, Exact modes 1-2, Fuzzy tier 3, None
nothing).  A member on several rows keeps the row with the lowest ``row_id``.

All campaigns are matched in one plan: every list row offers one key per tier its campaign's
mode uses, one join finds all candidates, and the per-row choice depends on the row's mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlist.operators.match import (
    ALL_TIERS, ME, MODE_TIERS, NPI, best_of_sql, list_keys, member_keys, named_members,
    tier_aggregates, tier_candidates,
)
from reachlist.functions.keys import match_id, match_name, match_zip

def modes_using(tier: int) -> list[str]:
    return [m for m, ts in MODE_TIERS.items() if tier in ts]


def tier_uses() -> dict[int, str]:
    """Per tier the SQL condition, on ``match_mode``, under which a list row uses it."""
    return {t: "match_mode IN ({})".format(", ".join(f"'{m}'" for m in modes_using(t))) for t in ALL_TIERS}


def campaign_list_rows(campaigns: DataFrame, list_files: DataFrame, list_rows: DataFrame,
                       carry: Sequence[str] = ()) -> DataFrame:
    """List rows of files of kind ``list`` whose campaign has a match mode other than None."""
    files = list_files.where(F.col("kind") == "list").select("file_id", "campaign_id")
    camps = (campaigns.where(F.col("match_mode").isin(list(MODE_TIERS)))
             .select("campaign_id", "match_mode"))
    return (list_rows.join(files, "file_id").join(camps, "campaign_id")
            .select("row_id", "campaign_id", "match_mode", *carry,
                    "npi", "me", "first_name", "last_name", "full_name", "zip"))


def mode_choice() -> Column:
    """The (match_tier, userid, n_candidates) struct a row takes under its campaign's mode."""
    whens = " ".join(f"WHEN '{name}' THEN {best_of_sql(tiers)}" for name, tiers in MODE_TIERS.items())
    return F.expr(f"CASE match_mode {whens} END")


def matched_rows(campaigns: DataFrame, list_files: DataFrame, list_rows: DataFrame,
                 members: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Matched list rows of every campaign: row_id, campaign_id, userid, match_tier, carried columns.

    A row offers a key only for the tiers its campaign's mode uses, so one join serves every
    mode.  The row's campaign, mode and carried columns travel with its keys, which spares a
    join back to the list.
    """
    rows = campaign_list_rows(campaigns, list_files, list_rows, carry)
    payload = ("campaign_id", "match_mode", *carry)
    keyed = list_keys(rows, *payload)
    cands = tier_candidates(keyed, member_keys(members), ALL_TIERS, left_carry=payload, uses=tier_uses())
    # Payload columns are the same on every candidate of a row.
    aggs = tier_aggregates(ALL_TIERS) + [F.min(c).alias(c) for c in payload]
    summary = cands.groupBy("row_id").agg(*aggs)
    chosen = (summary.select("row_id", "campaign_id", *carry,
                             mode_choice().alias("m"))
              .where(F.col("m").isNotNull()))
    return chosen.select("row_id", "campaign_id", "m.userid", "m.match_tier", *carry)


def matched_audience(campaigns: DataFrame, list_files: DataFrame, list_rows: DataFrame,
                     members: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per campaign and matched member: campaign_id, userid, row_id (lowest), carried columns."""
    matched = matched_rows(campaigns, list_files, list_rows, members, carry)
    first = F.min(F.struct("row_id", *carry)).alias("r")
    return (matched.groupBy("campaign_id", "userid").agg(first)
            .select("campaign_id", "userid", "r.row_id", *[f"r.{c}" for c in carry]))


def cleaned_keys(rows: DataFrame, *carry: str | Column) -> DataFrame:
    """Match keys of suppression records, cleaned for comparison, after the columns ``carry``."""
    return rows.select(
        *carry, match_id("npi").alias("k_npi"), match_id("me").alias("k_me"),
        match_name("first_name").alias("k_fname"), match_name("last_name").alias("k_lname"),
        match_zip("zip").alias("k_zip"))


def suppression_keys(list_files: DataFrame, suppression_rows: DataFrame) -> DataFrame:
    """Cleaned keys of the rows of every campaign's suppression files."""
    files = list_files.where(F.col("kind") == "suppression").select("file_id", "campaign_id")
    return cleaned_keys(suppression_rows.join(files, "file_id"), F.col("row_id").alias("supp_row_id"), "campaign_id")


def suppressed_members(list_files: DataFrame, suppression_rows: DataFrame, members: DataFrame,
                       tiers: Sequence[int] = ALL_TIERS) -> DataFrame:
    """Members named by a campaign's suppression rows: campaign_id, userid, tier (least tier)."""
    skeys = suppression_keys(list_files, suppression_rows)
    named = named_members(skeys, member_keys(members), tiers, "campaign_id")
    return named.groupBy("campaign_id", "userid").agg(F.min("cand_tier").alias("tier"))


def suppressed_by_mode(campaigns: DataFrame, list_files: DataFrame, suppression_rows: DataFrame,
                       members: DataFrame) -> DataFrame:
    """``campaign_id, userid`` of everyone whom a campaign must not reach under its ``supp_mode``.

    Standard counts members named by NPI, ME or 3PT, Exact by NPI or ME, and no mode nobody.
    """
    modes = campaigns.where(F.col("supp_mode").isNotNull()).select("campaign_id", "supp_mode")
    applies = (F.col("supp_mode") == "Standard") | (
        (F.col("supp_mode") == "Exact") & F.col("tier").isin(NPI, ME))
    files = list_files.join(modes, "campaign_id", "left_semi")
    named = suppressed_members(files, suppression_rows, members)
    return named.join(modes, "campaign_id").where(applies).select("campaign_id", "userid")


def suppress(audience: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Remove suppressed (campaign_id, userid) pairs from an audience."""
    return audience.join(suppressed.select("campaign_id", "userid"), ["campaign_id", "userid"],
                         "left_anti")


def targeting_audience(campaigns: DataFrame, list_files: DataFrame, list_rows: DataFrame,
                       members: DataFrame, suppression_rows: DataFrame,
                       carry: Sequence[str] = (), case_type: str | None = "Targeting") -> DataFrame:
    """Each campaign's matched audience after its own suppression mode."""
    camps = campaigns if case_type is None else campaigns.where(F.col("case_type") == case_type)
    audience = matched_audience(camps, list_files, list_rows, members, carry)
    return suppress(audience, suppressed_by_mode(camps, list_files, suppression_rows, members))
