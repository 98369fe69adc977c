"""Sharding of documents by balanced label propagation: linked documents together, equal counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlist.llm.cells import apart
from reachlist.session import materialize

ROWS_A_BUCKET = 100_000


def _pick(values: list, index: Column, kind: str = "long") -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int") + 1).cast(kind)


def _admitted(wishes: dict[tuple[int, int], int], counts: list[int], room: float) -> list[float]:
    """Share of those who wish to enter each shard that fit, given that as many leave as are let go."""
    shares = [1.0] * len(counts)
    for _ in range(200):
        leave, enter = [0.0] * len(counts), [0.0] * len(counts)
        for (here, there), n in wishes.items():
            leave[here] += n * shares[there]
            enter[there] += n
        shares = [min(s, max(0.0, room - c + out) / into) if into else s
                  for s, c, out, into in zip(shares, counts, leave, enter, strict=True)]
    return shares


def _packed(large: list[int], lots: dict[tuple[int, int], int], shards: int, room: int) -> tuple[list[tuple], list[tuple]]:
    """Shards for linked groups, largest first, each with ``room``: whole ones where they wish or else where most is left.

    ``large`` has the sizes of the groups that exceed a shard, ``lots`` the number of others by wish and size.
    Returns the runs ``lot, first, last, shard`` of the documents of each large group, and of the groups of each lot.
    """
    left, parts, whole = [room] * shards, [], []
    for i, n in enumerate(large):
        first = 0
        while first < n:
            best = max(range(shards), key=left.__getitem__)
            last = min(n, first + max(1, left[best]))
            left[best] -= last - first
            parts.append((str(i), first, last, best))
            first = last
    for n in sorted({n for _, n in lots}, reverse=True):
        waiting = []
        for wish in range(shards):
            count = lots.get((wish, n), 0)
            stay = min(count, max(0, left[wish]) // n)
            left[wish] -= stay * n
            whole.append((f"{wish}-{n}", 0, stay, wish))
            waiting.append((wish, stay, count))
        for wish, first, count in waiting:
            while first < count:
                best = max(range(shards), key=left.__getitem__)
                last = min(count, first + max(1, left[best] // n))
                left[best] -= (last - first) * n
                whole.append((f"{wish}-{n}", first, last, best))
                first = last
    return parts, whole


def _gathered(linked: DataFrame, same: list[str], shards: int, total: int) -> DataFrame:
    """``linked`` with each group that fits into a shard in one, and larger ones in as few as have room."""
    spark, room = linked.sparkSession, total // shards
    groups = materialize(linked.groupBy(*same, "shard").count().groupBy(same).agg(
        F.sum("count").alias("n"), F.max_by("shard", F.struct("count", F.xxhash64("print", "shard"))).alias("wish")))
    large = groups.where(F.col("n") > room).orderBy(F.desc("n"), *same).collect()  # fewer than there are shards
    lots = {(r["wish"], r["n"]): r["count"] for r in groups.where(F.col("n") <= room).groupBy("wish", "n").count().collect()}
    parts, whole = _packed([r["n"] for r in large], lots, shards, room)
    runs = "lot string, first long, last long, to int"
    inside = (F.col("slot") >= F.col("first")) & (F.col("slot") < F.col("last"))
    buckets = math.ceil(total / shards / ROWS_A_BUCKET) + 1

    def dealt(rows: DataFrame, plan: list[tuple]) -> DataFrame:
        return numbered(rows, "lot", F.lit(True), buckets).join(F.broadcast(spark.createDataFrame(plan, runs)), "lot").where(inside)
    small = dealt(groups.where(F.col("n") <= room).select(
        *same, F.col("print").alias("doc_id"), F.concat_ws("-", "wish", "n").alias("lot")), whole).select(*same, "to")
    keys = spark.createDataFrame([(*(r[c] for c in same), str(i)) for i, r in enumerate(large)], "print long, text_crc32 long, size long, lot string")
    big = dealt(linked.join(F.broadcast(keys), same), parts)
    columns = [F.col("to").alias("shard") if c == "shard" else F.col(c) for c in linked.columns]
    return linked.join(small, same).select(columns).unionByName(big.select(columns))


def numbered(rows: DataFrame, group: str, early: Column, buckets: int) -> DataFrame:
    """``rows`` with ``slot``: a gapless number from 0 within each ``group``, ``early`` rows first.

    Rows are numbered within buckets of their id; a table of bucket sizes gives each its start.
    """
    bucket = F.when(early, 0).otherwise(buckets) + F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(buckets))
    rows = rows.withColumn("_bucket", bucket)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_bucket").count().withColumn(
        "_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    inside = Window.partitionBy(group, "_bucket").orderBy("doc_id", "size", "text_crc32")
    return rows.join(starts, [group, "_bucket"]).withColumn(
        "slot", F.col("_start") + F.row_number().over(inside) - 1).drop("_start", "_bucket")


def shard_documents(documents: DataFrame, shards: int = 16, rounds: int = 3) -> DataFrame:
    """Deal documents (``doc_id, text``) into ``shards``: counts differ by one at most, copies meet.

    Returns ``doc_id, size, text_crc32, shard, slot`` for every row: UTF-8 bytes of the text plus
    one, the text's CRC-32 (0 for a null text), its shard, and its gapless place there.
    Documents with equal texts are linked; null texts link with nothing.  Repeated rows are
    documents of their own.  Reruns give the same shards.  Other columns are ignored.

    Every document starts in the shard of its id's hash.  In each round, linked documents wish for the
    shard that holds most of their group, and move as far as it can hold all its linked documents.
    Groups that are still split then move whole, the largest first, to their wished shard or the one with
    most room; a group larger than a shard fills as few as it can.  At the end, shards that are over their share pass on documents, unlinked ones first.
    """
    text = F.col("text")
    base = materialize(documents.select(
        F.col("doc_id").cast("long"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("print"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")))
    same = ["print", "text_crc32", "size"]
    groups = base.where("print is not null").groupBy(*same, apart(*same)).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    linked = materialize(base.join(groups, same, "left_semi"))
    alone = base.join(groups, same, "left_anti")
    total = base.count()
    for turn in range(rounds):
        tally = linked.groupBy(*same, "shard").count()
        wish = tally.groupBy(*same, apart(*same)).agg(
            F.max_by("shard", F.struct("count", F.xxhash64("print", "shard"))).alias("wish")).drop("_apart")
        wishing = materialize(linked.join(wish, same))
        held = {(r["shard"], r["wish"]): r["count"] for r in wishing.groupBy("shard", "wish").count().collect()}
        counts = [sum(n for (here, _), n in held.items() if here == s) for s in range(shards)]
        shares = _admitted({k: n for k, n in held.items() if k[0] != k[1]}, counts, total / shards)
        draw = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        linked = wishing.withColumn(
            "shard", F.when(draw < _pick(shares, F.col("wish"), "double"), F.col("wish")).otherwise(F.col("shard"))).drop("wish")
    linked = _gathered(linked, same, shards, total)
    rows = materialize(linked.withColumn("linked", F.lit(True)).unionByName(alone.withColumn("linked", F.lit(False))))
    held = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    counts = [held.get(s, 0) for s in range(shards)]
    larger = sorted(range(shards), key=lambda s: (-counts[s], s))[:total % shards]
    quotas = [total // shards + (s in larger) for s in range(shards)]
    over, free = [0], [0]
    for count, quota in zip(counts, quotas, strict=True):
        over.append(over[-1] + max(0, count - quota))
        free.append(free[-1] + max(0, quota - count))
    slots = numbered(rows, "shard", F.col("linked"), math.ceil(total / shards / ROWS_A_BUCKET) + 1)
    here = F.col("shard")
    rank = F.when(F.col("slot") >= _pick(quotas, here), F.col("slot") - _pick(quotas, here) + _pick(over, here))
    there = F.size(F.filter(F.array(*[F.lit(n) for n in free[1:]]), lambda end: end <= F.col("rank")))
    return (
        slots.withColumn("rank", rank).withColumn("to", F.when(F.col("rank").isNotNull(), there))
        .withColumn("slot", F.coalesce(_pick(counts, F.col("to")) + F.col("rank") - _pick(free, F.col("to")), F.col("slot")))
        .select("doc_id", "size", "text_crc32", F.coalesce("to", "shard").cast("int").alias("shard"), F.col("slot").cast("long")))
