"""Matching client list rows to members.

A member is a *candidate* for a list row in tier 1 when their cleaned NPI is equal, tier 2
when the ME number is equal and tier 3 when first name, last name and ZIP all are (3PT).  A
row takes its best (lowest) tier, the lowest ``userid`` of that tier and reports how many
members were candidates there.

Plan shape: never a join on ``npi OR me OR name`` (which Spark can only run as a nested
loop).  Each list row and each member is exploded into one tier-tagged key per tier it can
match in, and a single equi-join on that key finds the candidates of every tier at once.  A
row only needs, per tier, the least candidate ``userid`` and the number of candidates, so the
member side is first reduced to one row per key with exactly those two values: the join then
gives at most one row per list row and tier, however many list rows and members share a hot
key, and never pairs them all.  One aggregation on ``row_id`` picks the best tier.  Blank keys
are NULL and produce no key, so they never match each other.

The fuzzy 3PT variant allows one edit in the last name without comparing every pair of a
ZIP and first-name block: each distinct last name is expanded into its one-deletion variants
and names join on (ZIP, first name, variant).  Two names within one edit always share a
variant, so the candidates are exact after a final ``levenshtein`` check.  For more edits, names
are cut into segments, one of which is always left whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlist.functions.keys import list_first_last, match_id, match_name, match_zip

NPI, ME, NAME_ZIP = 1, 2, 3
ALL_TIERS = (NPI, ME, NAME_ZIP)

# Tiers each match mode uses.  "None" matches nothing.
MODE_TIERS = {
    "Standard": (NPI, ME, NAME_ZIP),
    "Standard_Seg": (NPI, ME, NAME_ZIP),
    "Exact": (NPI, ME),
    "Exact_Seg": (NPI, ME),
    "Fuzzy": (NAME_ZIP,),
}


def list_keys(list_rows: DataFrame, *carry: str) -> DataFrame:
    """Cleaned match keys of list rows, with ``row_id`` and any carried columns."""
    fname, lname = list_first_last()
    return list_rows.select(
        "row_id", *carry,
        match_id("npi").alias("k_npi"),
        match_id("me").alias("k_me"),
        match_name(fname).alias("k_fname"),
        match_name(lname).alias("k_lname"),
        match_zip("zip").alias("k_zip"),
    )


def member_keys(members: DataFrame) -> DataFrame:
    """Cleaned match keys of members (``userid`` is unique in the member table).

    A member without an id cannot be reached and is left out.  Stating that filter here, not
    leaving it to be inferred from later joins, keeps like uses of the member keys in one plan
    identical, so Spark can reuse one scan and exchange for them.
    """
    return members.where(F.col("userid").isNotNull()).select(
        "userid",
        match_id("npi").alias("k_npi"),
        match_id("me").alias("k_me"),
        match_name("first_name").alias("k_fname"),
        match_name("last_name").alias("k_lname"),
        match_zip("zip").alias("k_zip"),
    )


TIER_KEYS = {NPI: ("k_npi",), ME: ("k_me",), NAME_ZIP: ("k_fname", "k_lname", "k_zip")}


def tier_key_sql(tier: int, use: str | None = None) -> str:
    """SQL of a row's tier-tagged join key for one tier; NULL when a part is missing or ``use`` fails.

    The parts of the 3PT key are joined by ``chr(1)``, which never occurs in a cleaned name or ZIP.
    """
    parts = TIER_KEYS[tier]
    present = " AND ".join(f"{p} IS NOT NULL" for p in parts)
    if use:
        present = f"({use}) AND {present}"
    return f"CASE WHEN {present} THEN concat_ws(chr(1), '{tier}', {', '.join(parts)}) END"


def tier_keys(tiers: Sequence[int], uses: dict[int, str] | None = None) -> Column:
    """Array of ``(cand_tier, key)`` structs of a row, one per tier it can match in.

    ``uses`` optionally restricts a tier to rows where an SQL condition holds.
    """
    entries = ", ".join(
        f"named_struct('cand_tier', {t}, 'key', {tier_key_sql(t, (uses or {}).get(t))})" for t in tiers)
    return F.expr(f"filter(array({entries}), e -> e.key IS NOT NULL)")


def member_tier_keys(members: DataFrame, tiers: Sequence[int] = ALL_TIERS) -> DataFrame:
    """``userid, m_tier, key``: one tier-tagged key per tier a member can be matched in."""
    return members.select("userid", F.inline(tier_keys(tiers)).alias("m_tier", "key"))


def key_candidates(members: DataFrame, tiers: Sequence[int] = ALL_TIERS) -> DataFrame:
    """``key, userid, n_cand``: per tier-tagged key, the least member id and the number of members.

    Both are combinable aggregates, so a key shared by many members collapses on the map side.
    Grouping by tier as well leaves the rows dealt otherwise than a join on ``key`` needs.  The
    join then has an exchange of its own on either side, and adaptive execution can split a list
    key that very many rows share.
    """
    return (member_tier_keys(members, tiers).groupBy("m_tier", "key")
            .agg(F.min("userid").alias("userid"), F.count("*").alias("n_cand")).drop("m_tier"))


def tier_candidates(left: DataFrame, members: DataFrame, tiers: Sequence[int] = ALL_TIERS,
                    left_id: str = "row_id", left_carry: Sequence[str] = (),
                    uses: dict[int, str] | None = None) -> DataFrame:
    """Per left row and tier with candidates: ``cand_tier``, least ``userid`` and ``n_cand``.

    Each side is exploded into its tier-tagged keys, so every tier is matched by the same join
    and blank keys never join.  The member side is one row per key (:func:`key_candidates`), so
    a left row meets each of its keys once.  ``left`` and ``members`` carry the cleaned key
    columns of :func:`list_keys` and :func:`member_keys`.
    """
    lhs = left.select(left_id, *left_carry, F.inline(tier_keys(tiers, uses)))
    return (lhs.join(key_candidates(members, tiers), "key")
            .select(left_id, *left_carry, "userid", "cand_tier", "n_cand"))


def named_members(left: DataFrame, members: DataFrame, tiers: Sequence[int], group: str) -> DataFrame:
    """``group, userid, cand_tier``: every member a ``group`` (such as a campaign) names by a key.

    For lists that remove members, where every named member counts.  Keys are made distinct per
    group before the join, so repeated rows of a group do not repeat its members; the join gives
    at most one row per group, member and tier.
    """
    keys = left.select(group, F.inline(tier_keys(tiers))).distinct()
    return keys.join(member_tier_keys(members, tiers), "key").select(group, "userid", "cand_tier")


def _deletion_variants(c: str) -> Column:
    # The name itself plus every string made by deleting one of its characters.
    return F.expr(
        f"array_distinct(concat(array({c}), transform(sequence(1, length({c})), "
        f"i -> concat(substr({c}, 1, i - 1), substr({c}, i + 1)))))"
    )


def _segments(c: str, edits: int) -> Column:
    # The name cut into one more even segment than edits, each with the name's length and its place.
    n = f"length({c})"
    return F.expr(f"""transform(sequence(0, {edits}), i -> concat_ws(':', {n}, i, substr(
        {c}, int(i * {n} div {edits + 1}) + 1, int((i + 1) * {n} div {edits + 1}) - int(i * {n} div {edits + 1}))))""")


def _segment_probes(c: str, edits: int) -> Column:
    """The segments that a name within ``edits`` edits of ``c`` may share with it, as :func:`_segments` writes them.

    With fewer edits than segments, some segment ``i`` is free of edits, has ``i`` of them before it and the
    others after it.  That bounds how far it can have moved, from either end, for every length of the other name.
    """
    own, parts = f"length({c})", edits + 1
    moved = f"sequence(greatest(-i, {own} - n - {edits} + i), least(i, {own} - n + {edits} - i))"
    places = f"""transform({moved}, d -> struct(
        int(i * n div {parts}) + d AS at, int((i + 1) * n div {parts}) - int(i * n div {parts}) AS size))"""
    inside = f"filter({places}, p -> p.at >= 0 AND p.at + p.size <= {own})"
    probes = f"transform({inside}, p -> concat_ws(':', n, i, substr({c}, p.at + 1, p.size)))"
    by_length = f"flatten(transform(sequence(0, {edits}), i -> {probes}))"
    return F.expr(f"""array_distinct(flatten(transform(
        sequence(greatest(1, {own} - {edits}), {own} + {edits}), n -> {by_length})))""")


def fuzzy_name_zip_candidates(left: DataFrame, members: DataFrame, max_edits: int = 1,
                              left_id: str = "row_id") -> DataFrame:
    """3PT candidates with equal ZIP and first name and last names within ``max_edits`` edits.

    ``max_edits`` 0 is the exact 3PT join, 1 joins on one-deletion variants and more on shared segments,
    of which names within that many edits always have one.  Names, not rows, are paired: the list side is its distinct (ZIP, first, last) names and the member
    side one row per name with its least id and member count, so repeated rows and members who
    share a name never multiply.  Each list name's close member names are summed into one
    candidate row, joined back to the list rows that carry it.  Columns as
    :func:`tier_candidates`.
    """
    if max_edits <= 0:
        return tier_candidates(left, members, (NAME_ZIP,), left_id)
    if max_edits == 1:
        probes, index = _deletion_variants("l_lname"), _deletion_variants("m_lname")
    else:
        probes, index = _segment_probes("l_lname", max_edits), _segments("m_lname", max_edits)
    keys = ("k_zip", "k_fname")
    cond = F.col("k_zip").isNotNull() & F.col("k_fname").isNotNull() & F.col("k_lname").isNotNull()
    rows = left.where(cond).select(left_id, *keys, "k_lname")
    list_names = (rows.select(*keys, F.col("k_lname").alias("l_lname")).distinct()
                  .select("*", F.explode(probes).alias("variant")))
    member_names = (members.where(cond).groupBy(*keys, F.col("k_lname").alias("m_lname"))
                    .agg(F.min("userid").alias("m_userid"), F.count("*").alias("m_n"))
                    .select("*", F.explode(index).alias("variant")))
    pairs = list_names.join(member_names, [*keys, "variant"])
    close = (pairs.where(F.levenshtein("l_lname", "m_lname", max_edits) >= 0)
             .select(*keys, "l_lname", "m_lname", "m_userid", "m_n").distinct())
    # The length keeps the join below splittable, as the tier does in key_candidates.
    per_name = close.groupBy(*keys, F.col("l_lname").alias("k_lname"), F.length("l_lname").alias("_length")).agg(
        F.min("m_userid").alias("userid"), F.sum("m_n").alias("n_cand")).drop("_length")
    return rows.join(per_name, [*keys, "k_lname"]).select(
        left_id, "userid", F.lit(NAME_ZIP).alias("cand_tier"), "n_cand")


def tier_summary(candidates: DataFrame, tiers: Sequence[int] = ALL_TIERS,
                 left_id: str = "row_id") -> DataFrame:
    """Per left row and tier: the least candidate ``userid`` (``u{t}``) and the count (``n{t}``).

    Members are unique, so the count is the number of distinct candidates.
    """
    return candidates.groupBy(left_id).agg(*tier_aggregates(tiers))


def tier_aggregates(tiers: Sequence[int]) -> list[Column]:
    """``u{t}`` and ``n{t}`` of each tier over candidate rows of :func:`tier_candidates`."""
    aggs = []
    for t in tiers:
        in_tier = F.col("cand_tier") == t
        aggs.append(F.min(F.when(in_tier, F.col("userid"))).alias(f"u{t}"))
        aggs.append(F.coalesce(F.sum(F.when(in_tier, F.col("n_cand"))), F.lit(0).cast("bigint"))
                    .alias(f"n{t}"))
    return aggs


def best_of_sql(tiers: Sequence[int]) -> str:
    """SQL of the struct (match_tier, userid, n_candidates) of the best tier among ``tiers``."""
    whens = " ".join(
        f"WHEN n{t} > 0 THEN named_struct('match_tier', {t}, 'userid', u{t}, 'n_candidates', n{t})"
        for t in tiers)
    return f"CASE {whens} END"


def best_of(tiers: Sequence[int]) -> Column:
    """Struct (match_tier, userid, n_candidates) of the best tier among ``tiers`` with candidates."""
    return F.expr(best_of_sql(tiers))


def best_match(candidates: DataFrame, tiers: Sequence[int], left_id: str = "row_id") -> DataFrame:
    """One row per matched left row: ``row_id, userid, match_tier, n_candidates``."""
    summary = tier_summary(candidates, tiers, left_id)
    return (summary.select(left_id, best_of(tiers).alias("m"))
            .select(left_id, "m.userid", "m.match_tier", "m.n_candidates"))


def match_rows(list_rows: DataFrame, members: DataFrame, tiers: Sequence[int]) -> DataFrame:
    """Match every list row to members over the given tiers (see the module docstring)."""
    cands = tier_candidates(list_keys(list_rows), member_keys(members), tiers)
    return best_match(cands, tiers)


def match_npi(list_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Match by NPI alone (tier 1)."""
    return match_rows(list_rows, members, (NPI,))


def match_me(list_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Match by ME number alone (tier 2)."""
    return match_rows(list_rows, members, (ME,))


def match_name_zip(list_rows: DataFrame, members: DataFrame, max_edits: int = 0) -> DataFrame:
    """3PT: match by first name, last name and ZIP; ``max_edits`` allows that many edits in the last name."""
    cands = fuzzy_name_zip_candidates(list_keys(list_rows), member_keys(members), max_edits)
    return best_match(cands, (NAME_ZIP,))


def match_npi_me(list_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Exact mode: NPI, else ME."""
    return match_rows(list_rows, members, (NPI, ME))


def match_npi_name_zip(list_rows: DataFrame, members: DataFrame) -> DataFrame:
    """NPI, else 3PT."""
    return match_rows(list_rows, members, (NPI, NAME_ZIP))


def match_me_name_zip(list_rows: DataFrame, members: DataFrame) -> DataFrame:
    """ME, else 3PT."""
    return match_rows(list_rows, members, (ME, NAME_ZIP))


def match_standard(list_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Standard mode, the default: NPI, else ME, else 3PT."""
    return match_rows(list_rows, members, ALL_TIERS)
