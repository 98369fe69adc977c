"""Mixing sources to target weights by balanced (cube method) sampling."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlist.llm.cells import runs
from reachlist.session import materialize

BLOCK = 5_000
_EDGE = 1e-9
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``source, n, source_size, target``: the words that each source gives to the mix.

    Sources in code-point order, null last, take the weights in turn and share the total size by
    weight.  A source gives ``most`` times its own size at most; what is over is shared again by
    weight.  One row a source.
    """
    in_order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                         (F.row_number().over(in_order) - 1) % len(weights) + 1)
    full = F.col("source_size") * most
    sources = sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", given).withColumn("_full", full)
    # Sources reach their limit in the order of limit to weight; the level at which no further one
    # does is the largest level that leaving out the sources before any source gives.
    filling = Window.partitionBy(F.lit(0)).orderBy(F.col("_full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    sources = sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    return sources.select("source", "n", "source_size", F.least("_full", F.col("_level") * F.col("weight")).alias("target"))


def flight(chances: np.ndarray, sizes: np.ndarray, draws: np.ndarray, land: bool) -> np.ndarray:
    """Move inclusion chances to 0 or 1, keeping their sum and their size-weighted sum.

    Three open units at a time move along the one direction that changes neither sum, until one of
    them is settled.  Two units at most stay open; ``land`` settles these too, first keeping the
    count alone, then by a draw, and brings the size-weighted sum back as near as it can.
    """
    out = chances.tolist()
    size, draw = sizes.tolist(), draws.tolist()
    waiting = [i for i in range(len(out)) if _EDGE < out[i] < 1 - _EDGE]
    waiting.reverse()
    units: list[int] = []
    while True:
        while len(units) < 3 and waiting:
            units.append(waiting.pop())
        if len(units) < 3 and not (land and units):
            break
        if len(units) == 3:
            a, b, c = (size[i] for i in units)
            step = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        else:
            step = (1, -1) if len(units) == 2 else (1,)
        up = down = math.inf
        for i, s in zip(units, step, strict=True):
            if s > 0:
                up, down = min(up, (1 - out[i]) / s), min(down, out[i] / s)
            elif s < 0:
                up, down = min(up, out[i] / -s), min(down, (1 - out[i]) / -s)
        move = up if draw[units[0]] * (up + down) < down else -down
        still = []
        for i, s in zip(units, step, strict=True):
            out[i] = min(1.0, max(0.0, out[i] + move * s))
            if out[i] < _EDGE or out[i] > 1 - _EDGE:
                out[i] = round(out[i])
            else:
                still.append(i)
        units = still
    if land:
        # A very large last unit may leave the words off; rows of fitting size make up for it.
        missing = float(np.dot(chances, sizes)) - sum(o * s for o, s in zip(out, size, strict=True))
        for i in np.argsort(-sizes, kind="stable").tolist():
            change = size[i] * (1 - 2 * out[i])
            if _EDGE < chances[i] < 1 - _EDGE and abs(missing - change) < abs(missing):
                out[i], missing = 1 - out[i], missing - change
    return np.array(out, dtype=np.float64)


def _settle(rows: pa.Table) -> pa.Table:
    blocks, ids, chances, sizes, draws, last = (
        rows.column(c).to_numpy() for c in ("block", "doc_id", "chance", "size", "draw", "last"))
    out = chances.copy()
    singles = np.ones(len(out), dtype=bool)
    parts = list(runs(blocks))
    for part in parts:
        singles[part] = False
    for part in [*parts, *np.flatnonzero(singles)[:, None]]:
        # Large documents first, so that the rows left open are small ones.
        part = part[np.lexsort((ids[part], draws[part], -sizes[part]))]
        out[part] = flight(chances[part], sizes[part], draws[part], bool(last[part[0]]))
    return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(out))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """How often the mix takes each document (``doc_id, text, source``), for sources to meet their targets.

    Returns ``doc_id, size, source, source_size, target, copies, taken`` for every row: its words, its source's
    words and target (see `source_targets`), how often it is taken whole, and the words that gives.
    A source with a target of 2.3 times its size takes every document twice and three tenths of
    them once more.  These are drawn with equal chances, balanced so that both their words and
    their number come out right.  Null and blank texts have size 0.  Draws follow from ``doc_id``,
    so reruns agree.  Repeated rows are drawn each by itself.  Other columns are ignored.

    The draw runs in blocks of bounded size, which leave two open rows each; these meet in the next
    pass, until one block a source is left to settle its last rows.
    """
    sized = materialize(documents.select(
        F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = materialize(source_targets(sized, weights, most))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (
        sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        # A share next to a whole number is that number: the draw takes such chances for settled.
        .withColumn("whole", F.floor(share + _EDGE).cast("int"))
        .withColumn("chance", F.greatest(share - F.col("whole"), F.lit(0.0)))
        .withColumn("chance", F.when(F.col("chance") > _EDGE, F.col("chance")).otherwise(0.0))
        .withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30))
        .withColumn("n", F.col("n").cast("long")).drop("_source"))
    largest, total = sources.agg(F.max("n"), F.sum("n")).first()
    largest, total = largest or 0, total or 0
    settled = []
    while True:
        blocks = F.ceil(F.col("n") / BLOCK)
        rows = rows.withColumn("last", blocks <= 1).withColumn("block", F.xxhash64(
            "source", F.pmod(F.xxhash64("doc_id", F.col("n")), F.greatest(blocks, F.lit(1)))))
        dealt = rows.withColumn("task", F.pmod("block", F.lit(math.ceil(total / BLOCK) + 1)).cast("int"))
        rows = materialize(dealt.groupBy("task").applyInArrow(_settle, dealt.schema))
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(rows.where(~is_open))
        if largest <= BLOCK:
            break
        # Each block leaves two open rows at most.
        rows = rows.where(is_open).withColumn("n", 2 * F.ceil(F.col("n") / BLOCK))
        largest, total = 2 * math.ceil(largest / BLOCK), 2 * math.ceil(total / BLOCK)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    copies = F.col("whole") + F.col("chance").cast("int")
    return out.select("doc_id", "size", "source", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"))
