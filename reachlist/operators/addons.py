"""Add-on audiences: members chosen by specialty (SDA) or by recent drug lookups (BDA).

The lookup log is by far the largest table.  It is scanned once for all behavioural requests, with their
overall time window as a pushed-down range filter, and only lookups of drugs that some request wants are
shuffled, once: all lookups of a member go to one task.  There redeliveries, which name the same member, are removed,
and what is left is added up per drug and day, so a very heavy account has a bounded number of rows a drug.

Requests meet these totals by drug and block of days, never by drug alone: a lookup is not compared with
requests for other times.  Blocks that lie whole in a request's window count by their own total.

An add-on holds many members and a member is in many add-ons, so their pairs grow with the product of both
tables.  Requests are therefore sent to the members, and pairs are judged and added up where they arise: what is
shuffled grows with the tables alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlist.functions.terms import split_terms
from reachlist.operators.joins import broadcast_if_small
from reachlist.operators.terms import DEFAULT_PERIOD_DAYS, request_criteria
from reachlist.session import materialize


def drug_key(c) -> F.Column:
    """A drug name as compared: trimmed and lower-cased."""
    return F.lower(F.trim(c))


def lookup_criteria(requests: DataFrame, campaigns: DataFrame, drug_vocab: DataFrame) -> DataFrame:
    """``addon_id, drug_key, start, end``: what each behavioural request counts.

    A lookup counts when its drug key is the request's and ``start < looked_up_at < end``,
    with ``end`` the campaign's ``as_of`` and ``start`` that less the period (31 days when not
    given).  With ``by_class`` every vocabulary drug sharing a term's therapy class counts too.
    """
    bda = requests.where(F.col("kind") == "BDA")
    terms = (bda.select("addon_id", F.coalesce("by_class", F.lit(False)).alias("by_class"),
                        F.explode(split_terms("drugs")).alias("term"))
             .select("addon_id", "by_class", drug_key("term").alias("drug_key")))
    # The vocabulary is broadcast once its size is checked.
    vocab = broadcast_if_small(drug_vocab.select(drug_key("drug").alias("vkey"), "therapy_class"))
    classes = (terms.where("by_class").join(vocab.where(F.col("therapy_class").isNotNull()),
                                           F.col("drug_key") == F.col("vkey"))
               .select("addon_id", "therapy_class").distinct())
    by_class = (classes.join(vocab, "therapy_class")
                .select("addon_id", F.col("vkey").alias("drug_key")))
    keys = terms.select("addon_id", "drug_key").unionByName(by_class).distinct()
    window = bda.join(campaigns.select("campaign_id", "as_of"), "campaign_id").select(
        "addon_id",
        F.col("as_of").alias("end"),
        F.timestamp_add("DAY", -F.coalesce("period_days", F.lit(DEFAULT_PERIOD_DAYS)),
                        F.col("as_of")).alias("start"))
    return keys.join(window, "addon_id")


BLOCK_DAYS = 32

# Pairs of lookup and request that one task counts.  Their sums fit its memory.
HITS_PER_TASK = 2_000_000


def _block(at: F.Column) -> F.Column:
    return F.floor(F.unix_date(F.to_date(at)) / BLOCK_DAYS).cast("int")


class LookupWindows(NamedTuple):
    """Requests by drug and block of days, their windows, and what to read of the log for them."""
    criteria: DataFrame
    pieces: DataFrame
    windows: DataFrame
    drugs: DataFrame
    first: str | None
    last: str | None
    uneven_days: list
    whole_blocks: bool


def lookup_windows(criteria: DataFrame) -> LookupWindows:
    """Prepare :func:`lookup_criteria` for :func:`count_lookups`; the small criteria are computed once.

    ``pieces`` has one row per drug and block with the ids of all requests that want it, which keeps
    very many requests small enough to broadcast.
    """
    criteria = materialize(criteria)
    cut = (criteria.withColumn("from", _block(F.col("start"))).withColumn("to", _block(F.col("end")))
           .withColumn("block", F.explode(F.sequence("from", "to")))
           .withColumn("whole", (F.col("block") > F.col("from")) & (F.col("block") < F.col("to"))))
    pieces = broadcast_if_small(materialize(cut.groupBy("drug_key", "block", "whole").agg(F.collect_list("addon_id").alias("addons"))))
    windows = broadcast_if_small(materialize(criteria.select("addon_id", "start", "end").distinct()))
    uneven = [F.when(F.col(c) != F.to_date(c), F.to_date(c)) for c in ("start", "end")]
    stats = cut.agg(F.min("start").cast("string").alias("first"), F.max("end").cast("string").alias("last"),
                    F.array_union(*[F.collect_set(day) for day in uneven]).alias("days"), F.max("whole").alias("whole")).first()
    return LookupWindows(criteria, pieces, windows, broadcast_if_small(materialize(criteria.select("drug_key").distinct())),
                         stats["first"], stats["last"], stats["days"], bool(stats["whole"]))


def wanted_lookups(lookups: DataFrame, windows: LookupWindows) -> DataFrame:
    """``lookup_id, userid, at, drug_key`` of lookups that a request may count, redeliveries included.

    Windows begin and end at midnight, but for those on uneven days.  So ``at`` is noon for a day's other lookups.
    """
    log = lookups.where(F.col("userid").isNotNull() & F.col("drug").isNotNull())
    if windows.first is not None:
        kind = lookups.schema["looked_up_at"].dataType
        log = log.where((F.col("looked_up_at") > F.lit(windows.first).cast(kind)) & (F.col("looked_up_at") < F.lit(windows.last).cast(kind)))
    at, day = F.col("looked_up_at"), F.to_date("looked_up_at")
    midnight = day.cast(log.schema["looked_up_at"].dataType)
    exact = (at == midnight) | day.isin(windows.uneven_days)
    return (log.select("lookup_id", "userid", F.when(exact, at).otherwise(midnight + F.expr("interval 12 hours")).alias("at"),
                       drug_key("drug").alias("drug_key"))
            .join(windows.drugs, "drug_key", "left_semi"))


def daily_totals(log: DataFrame) -> DataFrame:
    """``userid, drug_key, at, n`` from :func:`wanted_lookups` without redeliveries."""
    return log.groupBy("userid", "drug_key", "at").agg(F.count("*").alias("n"))


def counting_tasks(drug_times: DataFrame, windows: LookupWindows) -> int:
    """Into how many tasks to deal the members, by the pairs of lookup and request that they have.

    ``drug_times`` has ``drug_key, at, n``.  It is added up per drug and block before it meets the requests.
    """
    asked = windows.pieces.select("drug_key", "block", F.size("addons").alias("asked"))
    pairs = (drug_times.groupBy("drug_key", _block(F.col("at")).alias("block")).agg(F.sum("n").alias("n"))
             .join(asked, ["drug_key", "block"]).agg(F.sum(F.col("n").cast("double") * F.col("asked"))).first()[0] or 0)
    # With fewer partitions than other tables have, a join with these would deal the lookups again.
    spark = drug_times.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), int(pairs // HITS_PER_TASK) + 1)


def lookup_hits(totals: DataFrame, windows: LookupWindows, people: DataFrame | None = None) -> DataFrame:
    """``addon_id, userid, n``, and the columns of ``people``, for the :func:`daily_totals` that each request counts.

    ``totals`` are dealt by ``userid``, into :func:`counting_tasks`.  There are far more pairs of member and
    request than lookups, and so they can be added up where they arise.
    """
    rows = totals.withColumn("block", _block(F.col("at")))
    if windows.whole_blocks:
        # A total counts by itself and in its block's.  Both come from one pass, so a member's rows stay in their task.
        rows = (rows.withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True))))
                .groupBy("userid", "drug_key", "block", "whole", F.when(~F.col("whole"), F.col("at")).alias("at"))
                .agg(F.sum("n").alias("n")))
    else:
        rows = rows.withColumn("whole", F.lit(False))
    if people is not None:
        rows = rows.join(people, "userid")
    return (rows.join(windows.pieces, ["drug_key", "block", "whole"]).withColumn("addon_id", F.explode("addons"))
            .drop("addons", "drug_key", "block").join(windows.windows, "addon_id")
            .where(F.col("whole") | ((F.col("at") > F.col("start")) & (F.col("at") < F.col("end"))))
            .drop("whole", "at", "start", "end"))


def count_lookups(totals: DataFrame, windows: LookupWindows) -> DataFrame:
    """``addon_id, userid, n_lookups`` from :func:`daily_totals` as :func:`lookup_hits` takes them."""
    return lookup_hits(totals, windows).groupBy("addon_id", "userid").agg(F.sum("n").alias("n_lookups"))


def _dealt_totals(lookups: DataFrame, windows: LookupWindows) -> DataFrame:
    log = wanted_lookups(lookups, windows)
    tasks = counting_tasks(log.select("drug_key", "at", F.lit(1).alias("n")), windows)
    return daily_totals(log.repartition(tasks, "userid").dropDuplicates(["lookup_id", "userid"]))


def lookup_counts(requests: DataFrame, campaigns: DataFrame, drug_vocab: DataFrame,
                  lookups: DataFrame) -> DataFrame:
    """``addon_id, userid, n_lookups``: distinct qualifying lookups per request and member."""
    windows = lookup_windows(lookup_criteria(requests, campaigns, drug_vocab))
    return count_lookups(_dealt_totals(lookups, windows), windows)


ANY_SPECIALTY = ""


def _specialty_key(name: F.Column | str) -> F.Column:
    """A specialty as SDA requests are keyed by it; no name has the key ``ANY_SPECIALTY``."""
    return F.concat(F.lit("="), name)


def specialty_rules(requests: DataFrame, specialty_vocab: DataFrame) -> DataFrame:
    """Whom SDA requests choose: a row per request, occupation and key of a specialty or of any."""
    crit = request_criteria(requests.where(F.col("kind") == "SDA"), specialty_vocab)
    named = F.when(F.col("any_specialty"), F.array(F.lit(ANY_SPECIALTY))).otherwise(
        F.transform(F.array_distinct("specialty_list"), _specialty_key))
    return (crit.select("addon_id", "campaign_id", "product", named.alias("named"),
                        F.explode(F.array_distinct("occupation_list")).alias("occupation"))
            .withColumn("specialty", F.explode("named")).drop("named"))


def candidate_members(members: DataFrame, on_list: DataFrame, grants: DataFrame | None = None,
                      audience: DataFrame | None = None) -> DataFrame:
    """Members with all that decides on their place in an add-on.

    The campaigns that leave a member out (``left_out``) or have matched them (``matched_by``) and the
    ``products`` that reach them are short arrays on the member's row.  A request and a member are thus
    judged where they meet: such pairs far outnumber both tables, and none is shuffled.
    """
    people = members.select("userid", "occupation", "specialty")
    for pairs, value, name in ((on_list, "campaign_id", "left_out"), (grants, "product", "products"),
                               (audience, "campaign_id", "matched_by")):
        if pairs is None:
            people = people.withColumn(name, F.lit(None).cast("array<string>" if value == "product" else "array<bigint>"))
        else:
            people = people.join(pairs.groupBy("userid").agg(F.collect_set(value).alias(name)), "userid", "left")
    return people


def _holds(values: str, value: str) -> F.Column:
    return F.coalesce(F.array_contains(values, F.col(value)), F.lit(False))


def _allowed() -> F.Column:
    """Whether a request may take a candidate who meets its criteria."""
    return ~_holds("left_out", "campaign_id") & (F.col("product").isNull() | _holds("products", "product"))


def campaign_list_matches(list_files: DataFrame, list_rows: DataFrame, members: DataFrame) -> DataFrame:
    """``campaign_id, userid`` of members Standard matching puts on each campaign's client list."""
    from reachlist.operators.match import match_standard
    files = list_files.where(F.col("kind") == "list").select("file_id", "campaign_id")
    rows = list_rows.join(files.select("file_id"), "file_id", "left_semi")
    matched = match_standard(rows, members)
    row_campaign = list_rows.select("row_id", "file_id").join(files, "file_id")
    return matched.join(row_campaign, "row_id").select("campaign_id", "userid").distinct()


def specialty_addon(requests: DataFrame, members: DataFrame, specialty_vocab: DataFrame,
                    list_files: DataFrame | None, list_rows: DataFrame | None,
                    on_list: DataFrame | None = None, grants: DataFrame | None = None,
                    audience: DataFrame | None = None) -> DataFrame:
    """``addon_id, campaign_id, userid``: SDA members not already on the campaign's client list.

    ``on_list`` may pass :func:`campaign_list_matches` when the caller has it already, or another
    audience to leave out; the list tables are not read then.  Requests with a ``product`` take only members
    whom it reaches by ``grants`` (``userid, product``).  With an ``audience`` (``campaign_id, userid``), the
    column ``in_audience`` says whether it holds the member, too.
    """
    rules = broadcast_if_small(materialize(specialty_rules(requests, specialty_vocab)))
    if on_list is None:
        on_list = campaign_list_matches(list_files, list_rows, members)
    # Members offer a key for requests that name specialties and one for those that take any.
    people = candidate_members(members, on_list, grants, audience).withColumn(
        "specialty", F.explode(F.array(F.lit(ANY_SPECIALTY), _specialty_key("specialty"))))
    marks = [] if audience is None else [_holds("matched_by", "campaign_id").alias("in_audience")]
    return (people.join(rules, ["occupation", "specialty"]).where(_allowed())
            .select("addon_id", "campaign_id", "userid", *marks))


def behavior_addon(requests: DataFrame, campaigns: DataFrame, lookups: DataFrame,
                   drug_vocab: DataFrame, members: DataFrame, specialty_vocab: DataFrame,
                   list_files: DataFrame | None, list_rows: DataFrame | None,
                   on_list: DataFrame | None = None, grants: DataFrame | None = None,
                   audience: DataFrame | None = None) -> DataFrame:
    """``addon_id, userid, n_lookups``: BDA members with enough recent lookups.

    Members must meet the request's occupation and specialty criteria, must not be on the
    campaign's client list, and, when ``dedupe`` is set, must not be in any specialty add-on of
    the same campaign.  ``on_list``, ``grants`` and ``audience`` are those of :func:`specialty_addon`.
    """
    windows = lookup_windows(lookup_criteria(requests, campaigns, drug_vocab))
    totals = _dealt_totals(lookups, windows)
    # A member who is not on the client list is in a specialty add-on when its rules choose them.
    chosen = F.collect_set(F.struct("occupation", "specialty")).alias("sda_rules")
    sda = specialty_rules(requests, specialty_vocab).groupBy("campaign_id").agg(chosen)
    crit = request_criteria(requests.where(F.col("kind") == "BDA"), specialty_vocab).join(sda, "campaign_id", "left")
    crit = broadcast_if_small(materialize(crit.select(
        "addon_id", "campaign_id", "product", "min_lookups", "occupation_list", "any_specialty", "specialty_list",
        F.when(F.col("dedupe"), F.col("sda_rules")).alias("sda_rules"))))
    if on_list is None:
        on_list = campaign_list_matches(list_files, list_rows, members)
    in_sda = F.exists("sda_rules", lambda r: (r["occupation"] == F.col("occupation")) & (
        (r["specialty"] == ANY_SPECIALTY) | F.coalesce(r["specialty"] == _specialty_key("specialty"), F.lit(False))))
    marks = [] if audience is None else ["in_audience"]
    return (lookup_hits(totals, windows, candidate_members(members, on_list, grants, audience)).join(crit, "addon_id")
            .where(_holds("occupation_list", "occupation") & (F.col("any_specialty") | _holds("specialty_list", "specialty")))
            .where(_allowed() & ~F.coalesce(in_sda, F.lit(False)))
            .withColumn("in_audience", _holds("matched_by", "campaign_id"))
            .groupBy("addon_id", "userid", "min_lookups", *marks).agg(F.sum("n").alias("n_lookups"))
            .where(F.col("n_lookups") >= F.col("min_lookups")).select("addon_id", "userid", "n_lookups", *marks))


def sizes_by_threshold(counted: DataFrame) -> DataFrame:
    """``addon_id, min_lookups, members``: an add-on's size at every number of lookups that a member has.

    ``counted`` has ``addon_id, userid, n_lookups``.  It is first added up per number of lookups, so the
    running total from the highest number down goes over few rows, however many members an add-on has.
    """
    sizes = counted.groupBy("addon_id", F.col("n_lookups").alias("min_lookups")).agg(F.count("*").alias("n"))
    down = Window.partitionBy("addon_id").orderBy(F.desc("min_lookups"))
    return sizes.select("addon_id", "min_lookups", F.sum("n").over(down).alias("members"))


def eligible_members(eligibility: DataFrame, members: DataFrame) -> DataFrame:
    """``userid, product, earliest_grant``: distinct grants of known members, product normalised."""
    grants = eligibility.select("userid", F.lower(F.trim("product")).alias("product"), "granted_at")
    known = grants.join(members.select("userid"), "userid", "left_semi")
    return known.groupBy("userid", "product").agg(F.min("granted_at").alias("earliest_grant"))


def addon_summary(requests: DataFrame, sda: DataFrame, bda: DataFrame, audience: DataFrame) -> DataFrame:
    """Per request: its add-on's size, and the distinct members of it and the matched list together.

    ``sda`` and ``bda`` were made with this ``audience``, so their rows say whom it holds.  ``with_list =
    members + list audience - overlap`` then takes one count of the add-ons.
    """
    addon = sda.select("addon_id", "in_audience").unionByName(bda.select("addon_id", "in_audience"))
    sized = addon.groupBy("addon_id").agg(F.count("*").alias("members"), F.count_if("in_audience").alias("n_both"))
    aud_size = audience.groupBy("campaign_id").agg(F.count("*").alias("n_list"))
    zero = F.lit(0).cast("bigint")
    out = (requests.select("addon_id", "campaign_id").join(sized, "addon_id", "left")
           .join(aud_size, "campaign_id", "left"))
    members_n = F.coalesce("members", zero)
    return out.select("addon_id", "campaign_id", members_n.alias("members"),
                      (members_n + F.coalesce("n_list", zero) - F.coalesce("n_both", zero))
                      .cast("bigint").alias("with_list"))


def merge_lookups(lookups: DataFrame) -> DataFrame:
    """One clean row per ``lookup_id``: drug trimmed (empty as NULL), other columns copied.

    Redeliveries of one ``lookup_id`` are identical, so any one stands; the least whole row is
    kept, which makes the choice deterministic.
    """
    cleaned = lookups.select(
        "lookup_id", "userid",
        F.when(F.trim("drug") != "", F.trim("drug")).alias("drug"),
        "looked_up_at", "received_at", "channel")
    fields = ["userid", "drug", "looked_up_at", "received_at", "channel"]
    return (cleaned.groupBy("lookup_id").agg(F.min(F.struct(*fields)).alias("r"))
            .select("lookup_id", *[f"r.{c}" for c in fields]))


def combine_audience(list_members: DataFrame, addon_members: DataFrame) -> DataFrame:
    """One audience from a campaign's list members and its add-on members.

    ``list_members`` has ``campaign_id, userid`` (a fresh match or an earlier, saved one);
    ``addon_members`` has ``addon_id, campaign_id, userid``.  Each row keeps its source
    (``list`` or the add-on id); a member in several sources appears once per source.
    """
    listed = list_members.select("campaign_id", "userid", F.lit(None).cast("bigint").alias("addon_id"),
                                 F.lit("list").alias("source"))
    added = addon_members.select("campaign_id", "userid", "addon_id", F.lit("addon").alias("source"))
    return listed.unionByName(added).dropDuplicates(["campaign_id", "userid", "addon_id", "source"])
