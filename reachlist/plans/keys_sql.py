"""DuckDB SQL fragments for the comparison cleaning of match keys.

They state the same rules as :mod:`reachlist.functions.keys` in SQL, so the SQL statements of
the matching, suppression and audience queries can be written against the raw tables.
"""

ID_SQL = "nullif(ltrim(regexp_replace(trim({c}), '\\.0$', ''), '0'), '')"
NAME_SQL = "nullif(upper(regexp_replace({c}, '[^\\p{{L}}]', '', 'g')), '')"
ZIP_SQL = (
    "CASE WHEN length(regexp_extract(trim({c}), '^[0-9]+')) = 0 THEN NULL "
    "WHEN length(regexp_extract(trim({c}), '^[0-9]+')) > 5 "
    "THEN substr(lpad(regexp_extract(trim({c}), '^[0-9]+'), 9, '0'), 1, 5) "
    "ELSE lpad(regexp_extract(trim({c}), '^[0-9]+'), 5, '0') END"
)
LIST_FIRST_SQL = (
    "CASE WHEN first_name IS NULL AND last_name IS NULL "
    "THEN string_split(trim(full_name), ' ')[1] ELSE first_name END"
)
LIST_LAST_SQL = (
    "CASE WHEN first_name IS NULL AND last_name IS NULL "
    "THEN string_split(trim(full_name), ' ')[-1] ELSE last_name END"
)


def keys_select(first: str, last: str) -> str:
    """SELECT list of the five cleaned keys given first- and last-name expressions."""
    return ", ".join([
        ID_SQL.format(c="npi") + " AS k_npi",
        ID_SQL.format(c="me") + " AS k_me",
        NAME_SQL.format(c=first) + " AS k_fname",
        NAME_SQL.format(c=last) + " AS k_lname",
        ZIP_SQL.format(c="zip") + " AS k_zip",
    ])


LIST_KEYS_SQL = keys_select(LIST_FIRST_SQL, LIST_LAST_SQL)
MEMBER_KEYS_SQL = keys_select("first_name", "last_name")

# Candidate (row_id, userid, tier) triples of cleaned list rows l and members m.
CANDIDATES_SQL = """
  SELECT l.row_id, m.userid, 1 AS tier FROM l JOIN m ON l.k_npi = m.k_npi
  UNION ALL
  SELECT l.row_id, m.userid, 2 AS tier FROM l JOIN m ON l.k_me = m.k_me
  UNION ALL
  SELECT l.row_id, m.userid, 3 AS tier FROM l JOIN m
    ON l.k_fname = m.k_fname AND l.k_lname = m.k_lname AND l.k_zip = m.k_zip
"""


def best_tier_sql(tiers: str) -> str:
    """Best-tier reduction of candidates c restricted to ``tiers`` (an SQL list like ``1, 2``)."""
    return f"""
  b AS (SELECT row_id, min(tier) AS t FROM c WHERE tier IN ({tiers}) GROUP BY row_id)
SELECT c.row_id, min(c.userid) AS userid, b.t AS match_tier,
       count(DISTINCT c.userid) AS n_candidates
FROM c JOIN b ON c.row_id = b.row_id AND c.tier = b.t
GROUP BY c.row_id, b.t
"""


def match_sql(tiers: str) -> str:
    return (f"WITH l AS (SELECT row_id, {LIST_KEYS_SQL} FROM list_rows),\n"
            f"  m AS (SELECT userid, {MEMBER_KEYS_SQL} FROM members),\n"
            f"  c AS ({CANDIDATES_SQL}),\n" + best_tier_sql(tiers))


# Matched audience of every campaign: campaign_id, userid, row_id (lowest row of the member).
AUDIENCE_CTES_SQL = f"""
  lr AS (
    SELECT r.*, f.campaign_id, k.match_mode FROM list_rows r
    JOIN list_files f ON r.file_id = f.file_id AND f.kind = 'list'
    JOIN campaigns k ON k.campaign_id = f.campaign_id
    WHERE k.match_mode IN ('Standard', 'Standard_Seg', 'Exact', 'Exact_Seg', 'Fuzzy')),
  l AS (SELECT row_id, {LIST_KEYS_SQL} FROM lr),
  m AS (SELECT userid, {MEMBER_KEYS_SQL} FROM members),
  c AS ({CANDIDATES_SQL}),
  ct AS (
    SELECT c.*, lr.campaign_id FROM c JOIN lr ON c.row_id = lr.row_id
    WHERE (lr.match_mode IN ('Standard', 'Standard_Seg'))
       OR (lr.match_mode IN ('Exact', 'Exact_Seg') AND c.tier IN (1, 2))
       OR (lr.match_mode = 'Fuzzy' AND c.tier = 3)),
  bt AS (SELECT row_id, min(tier) AS t FROM ct GROUP BY row_id),
  mr AS (
    SELECT ct.row_id, ct.campaign_id, min(ct.userid) AS userid
    FROM ct JOIN bt ON ct.row_id = bt.row_id AND ct.tier = bt.t
    GROUP BY ct.row_id, ct.campaign_id),
  aud AS (SELECT campaign_id, userid, min(row_id) AS row_id FROM mr GROUP BY campaign_id, userid)
"""

# Suppressed (campaign_id, userid, tier) of every campaign's suppression files.
SUPPRESSED_CTES_SQL = f"""
  sk AS (
    SELECT f.campaign_id, {MEMBER_KEYS_SQL} FROM suppression_rows s
    JOIN list_files f ON s.file_id = f.file_id AND f.kind = 'suppression'),
  sm AS (SELECT userid, {MEMBER_KEYS_SQL} FROM members),
  sup AS (
    SELECT sk.campaign_id, sm.userid, 1 AS tier FROM sk JOIN sm ON sk.k_npi = sm.k_npi
    UNION ALL
    SELECT sk.campaign_id, sm.userid, 2 AS tier FROM sk JOIN sm ON sk.k_me = sm.k_me
    UNION ALL
    SELECT sk.campaign_id, sm.userid, 3 AS tier FROM sk JOIN sm
      ON sk.k_fname = sm.k_fname AND sk.k_lname = sm.k_lname AND sk.k_zip = sm.k_zip)
"""
