"""Which landed blocks survive when the chain has replaced some of them.

Several blocks may land under one number. The chain is settled from the highest number
down: directly below a surviving block stands the block that its ``parent_hash`` names, or
none if that one hasn't landed. Elsewhere the latest block stands, then the one with the
smallest hash.

Under most numbers only one block can stand whatever the rest of the chain looks like; one
comparison with the number above shows this. Only the blocks of the other numbers are
followed link by link, in steps that double, so a fork of a million blocks takes twenty
rounds. No step needs the chain, or a fork, in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.session import materialize

HEADER = ["number", "hash", "parent_hash", "timestamp"]


def settled_numbers(headers: DataFrame) -> DataFrame:
    """Per number its ``preferred`` block, and whether that one is ``certain`` to survive: no
    block stands above, or all blocks above name it as their parent."""
    latest_first = F.struct((-F.col("timestamp")).alias("age"), "hash")
    numbers = headers.groupBy("number").agg(
        F.min(latest_first)["hash"].alias("preferred"),
        F.min(F.coalesce("parent_hash", F.lit(""))).alias("_first"),
        F.max(F.coalesce("parent_hash", F.lit(""))).alias("_last"))
    above = numbers.select((F.col("number") - 1).alias("number"), "_first", "_last")
    named = (F.col("_first") == F.col("preferred")) & (F.col("_last") == F.col("preferred"))
    return numbers.drop("_first", "_last").join(above, "number", "left").select(
        "number", "preferred", F.coalesce(named, F.lit(True)).alias("certain"))


def _block(number: Column, block_hash: Column) -> Column:
    return F.struct(number.alias("number"), block_hash.alias("hash"))


def surviving_blocks(headers: DataFrame) -> DataFrame:
    """``number`` and ``hash`` of the surviving blocks; at most one a number.

    ``headers`` has the columns ``HEADER``; copies of a block count once."""
    headers = headers.select(*HEADER).distinct()
    numbers = materialize(settled_numbers(headers))
    certain = numbers.where("certain").select("number", F.col("preferred").alias("hash"))
    disputed = headers.select("number", "hash").join(numbers.where("not certain"), "number")

    # From each block to the disputed one that survives if it does: its parent, or without a
    # landed parent the preferred block two numbers below.
    child = headers.select(F.col("number").alias("n"), F.col("hash").alias("h"), F.col("parent_hash").alias("p"))
    to_parent = child.join(disputed, (F.col("n") == F.col("number") + 1) & (F.col("p") == F.col("hash")))
    parents = headers.select(F.col("number").alias("pn"), F.col("hash").alias("ph"))
    past_gap = (child.join(disputed.where("hash = preferred"), F.col("n") == F.col("number") + 2)
                .join(parents, (F.col("pn") == F.col("n") - 1) & (F.col("ph") == F.col("p")), "left_anti"))
    links = materialize(to_parent.unionByName(past_gap).select(
        _block(F.col("n"), F.col("h")).alias("block"), _block(F.col("number"), F.col("hash")).alias("next")))

    reached = links.join(certain.select(_block(F.col("number"), F.col("hash")).alias("block")), "block", "left_semi")
    reached = reached.select(F.col("next").alias("block"))
    while not links.isEmpty():
        reached = materialize(reached.unionByName(
            reached.join(links, "block").select(F.col("next").alias("block"))).distinct())
        onward = links.select(F.col("block").alias("next"), F.col("next").alias("after"))
        links = materialize(links.join(onward, "next").select("block", F.col("after").alias("next")))
    return certain.unionByName(reached.select("block.number", "block.hash"))


def span_to_settle(headers: DataFrame, low: int, high: int, reach: int = 256) -> tuple[int, int]:
    """The numbers from which and up to which blocks have to be known after blocks between
    ``low`` and ``high`` have landed: what survives below the first doesn't depend on them, and
    what survives up to ``high`` doesn't depend on anything above the second.

    Looks at ``reach`` numbers on both sides, and at eight times as many until it has found both."""
    first, last = headers.agg(F.min("number"), F.max("number")).first()
    if first is None:
        return low, high
    while True:
        near = headers.where(F.col("number").between(low - reach, high + reach))
        number, is_inner = F.col("number"), F.col("number") < high + reach
        below, above = settled_numbers(near).where("certain").agg(
            F.max(F.when(number < low - 1, number)), F.min(F.when((number > high) & is_inner, number))).first()
        if (below is not None or low - reach <= first) and (above is not None or high + reach >= last):
            return (min(first, low) if below is None else below), (max(last, high) if above is None else above)
        reach *= 8
