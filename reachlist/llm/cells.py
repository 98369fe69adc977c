"""Groups of very different sizes dealt to tasks of bounded size, for comparing members pairwise."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apart(*keys: str) -> Column:
    """One more column to group by where the groups are joined back on ``keys``.

    The groups are then dealt otherwise than the join needs, so it has an exchange of its own on either side, and
    adaptive execution can split a key that very many rows share.
    """
    return F.xxhash64(*keys, F.lit("apart")).alias("_apart")


def deal(members: DataFrame, group: str, member: str, weight: str, limit: int) -> DataFrame:
    """Rows of ``members`` with ``cell, block, task``: what to compare together, and where.

    A group up to ``limit`` in weight is one cell.  A larger one is cut into blocks, and each pair
    of blocks is a cell of its own, so every pair of members meets in exactly one cell:
    the one of both their blocks.  ``task`` gathers cells up to about the limit.
    """
    sizes = members.groupBy(group, apart(group)).agg(F.sum(weight).alias("_weight"), F.count("*").alias("_n"))
    sizes = sizes.where("_n > 1").select(group, F.ceil(F.col("_weight") / limit).cast("int").alias("_blocks"), "_weight")
    total = sizes.agg(F.sum(F.col("_weight") * F.greatest("_blocks", F.lit(1)))).first()[0] or 0
    tasks = max(1, math.ceil(total / limit))
    dealt = (
        members.join(sizes.drop("_weight"), group)
        .withColumn("block", F.expr(f"cast(pmod(xxhash64({member}), greatest(_blocks, 1)) as int)"))
        .withColumn("_other", F.explode(F.expr("sequence(0, greatest(_blocks, 1) - 1)")))
        .withColumn("cell", F.xxhash64(group, F.least("block", "_other"), F.greatest("block", "_other")))
        .withColumn("task", F.pmod("cell", F.lit(tasks)).cast("int"))
    )
    return dealt.drop("_blocks", "_other")


def runs(values: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of each distinct value, more than one position only."""
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order])) + 1
    for part in np.split(order, cuts):
        if len(part) > 1:
            yield part
