"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscope.session import materialize


def both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def with_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the least of ``a`` and all its neighbours."""
    least = (links.groupBy("a").agg(F.min("b").alias("m"))
             .select(F.col("a").alias("of"), F.least("a", "m").alias("least")))
    return links.join(least, F.col("a") == F.col("of"))


def components(links: DataFrame) -> DataFrame:
    """node and root (the least node of its component) of every linked node.

    ``links`` has columns a and b of one type, in any direction. Each round
    links every node's larger neighbours to its least neighbour, then its
    smaller ones, which halves the depth of the trees; it ends when the links
    no longer change. Self-links count as nodes without neighbours. Each
    round's links are checkpointed, so a lost executor repeats one round.
    """
    now, mark = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .where("a > b").distinct()), None
    while True:
        larger = with_least(both_ways(now).distinct()).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = with_least(larger.distinct())
        now = materialize(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                          .union(smaller.select("a", F.col("least").alias("b")))
                          .where("a > b").distinct())
        last, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == last:
            break
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
