"""Connected components of a table of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlist.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; the component is its smallest node.

    Each round points the neighbours of a node to the smallest node among them: first the larger
    neighbours, then the smaller ones, until every node has one link, to a smallest node.  The number of
    rounds grows with the logarithm of the longest chain.  A node with very many links is an
    aggregate and a join that can be split, never one group in a task.  Links with a null end are
    ignored.  Every round is checkpointed, so a lost executor costs one round at most.
    """
    links = materialize(links.where("a != b")
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.union(least.where("m < u")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
        )).alias("x")).select("x.*").where("u != v").distinct()
        links = materialize(smaller)
        # A node that still links to two smallest nodes joins their components in a later round.
        split = links.groupBy("u").count().where("count > 1")
        if split.isEmpty() and links.join(links.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
