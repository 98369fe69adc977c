"""Not-modified web captures resolved to the response that they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlist.session import materialize

#: Headers that describe the stored body or one connection; a not-modified answer never changes them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """The URL without fragment and default port, with scheme and host in lower case and ``/`` for an empty path."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    origin = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substr(url, F.length(origin) + 1)
    origin = F.regexp_replace(F.regexp_replace(origin, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(origin, F.when(rest.startswith("/") | (origin == ""), rest).otherwise(F.concat(F.lit("/"), rest)))


def _named(headers: Column) -> Column:
    """Headers by lower-case name; of a repeated name the first in order of spelling."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_entries(F.transform(names, lambda name: F.struct(
        name, F.filter(entries, lambda e: F.lower(e["key"]) == name)[0]["value"])))


def latest_before(rows: DataFrame, key: str, order: list[str], value: Column) -> DataFrame:
    """``rows`` with ``found``: the last ``value`` that is not null among earlier rows of the same ``key``.

    Rows are cut into ranges of ``key`` and ``order``, so a key with very many rows spans several ranges.  Each range is
    searched by itself; a small table carries the last value over to the next range of the same key.
    """
    rows = rows.withColumn("_value", value).repartitionByRange(key, *order)
    rows = materialize(rows.withColumn("_range", F.spark_partition_id()))
    place = F.struct(*order)
    ends = rows.groupBy(key, "_range").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), place)).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    spanning = ends.groupBy(key).count().where("count > 1").drop("count")
    carried = ends.join(spanning, key, "left_semi").withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier))
    inside = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("found", F.last("_value", ignorenulls=True).over(inside))
    return found.join(carried.drop("_last"), [key, "_range"], "left").withColumn(
        "found", F.coalesce("found", "_carried")).drop("_value", "_range", "_carried")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every not-modified capture with the headers and body of the response that it confirms.

    ``records`` has ``record_id, url, fetched_at, status, headers, payload``, headers as a map.  A row of status 304
    is a revisit; one of status 200 with a payload is a full response; others are ignored.  Returns one row a revisit:
    ``record_id, url, fetched_at, outcome, response_id, headers, payload``, the URL in canonical form.

    The response is the latest full one of the same canonical URL fetched before the revisit; of several at that time
    the one with the largest id.  ``outcome`` is ``resolved``; ``changed`` if the entity tags of both differ, or their
    Last-Modified dates where one lacks a tag; or ``missing`` without an earlier response, as for a null URL or
    time.  Only ``resolved`` rows have ``response_id`` and ``payload``.  Their headers are the response's, updated by
    the revisit's except for `FIXED_HEADERS`; others keep their own.  Header names come in lower case.  Record ids
    must be unique; other columns are ignored.
    """
    full = (F.col("status") == 200) & F.col("payload").isNotNull()
    slim = records.where(full | (F.col("status") == 304)).select(
        F.col("record_id").cast("long"), canonical_url(F.col("url")).alias("url"), "fetched_at", full.cast("int").alias("is_full"),
        _named(F.col("headers")).alias("headers"))
    known = F.when((F.col("is_full") == 1) & F.col("fetched_at").isNotNull(), F.struct("record_id", "headers"))
    # At the same time a revisit comes first, so that it finds earlier responses only.
    rows = latest_before(slim, "url", ["fetched_at", "is_full", "record_id"], known).where("is_full = 0")
    tag, old_tag = (F.regexp_replace(h["etag"], "^W/", "") for h in (F.col("headers"), F.col("found.headers")))
    date, old_date = F.col("headers")["last-modified"], F.col("found.headers")["last-modified"]
    same = F.coalesce(tag == old_tag, date == old_date, F.lit(True))
    rows = rows.withColumn("outcome", F.when(
        F.col("found").isNull() | F.col("url").isNull() | F.col("fetched_at").isNull(), "missing").when(same, "resolved").otherwise("changed"))
    resolved = F.col("outcome") == "resolved"
    updates = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter("found.headers", lambda name, _: ~F.map_contains_key(updates, name))
    rows = rows.select(
        "record_id", "url", "fetched_at", "outcome", F.when(resolved, F.col("found.record_id")).alias("response_id"),
        F.when(resolved, F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"))
    bodies = records.where(full).select(F.col("record_id").cast("long").alias("response_id"), "payload")
    return rows.join(bodies, "response_id", "left").select(
        "record_id", "url", "fetched_at", "outcome", "response_id", "headers", "payload")
