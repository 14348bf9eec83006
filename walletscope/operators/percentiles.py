"""Per-group percentiles: an exact discrete one and a bounded-error approximation.

The exact form returns, per key, the smallest value ``v`` such that at least
``num/den`` of the group's rows have ``value <= v`` (the SQL ``percentile_disc``
definition). It is computed in integer arithmetic, so a boundary such as
9 of 10 rows is never lost to floating-point rounding.

A sketch first brackets the wanted value: its rank error is known, so two
percentiles a little below and above always enclose it. Then only the values
inside the bracket are ordered. All smaller ones are one row with their count,
and larger ones aren't needed. So a key with a billion distinct values orders a
few thousandths of them, and every key takes the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch's rank error is a group's rows divided by this.
SKETCH_ACCURACY = 2000


def exact_percentile(df: DataFrame, key: str, value: str, num: int, den: int, out: str,
                     accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """One row per key: ``key``, ``out`` = smallest v with count(value <= v)*den >= n*num.

    Null values are ignored; a key whose values are all null gets a null.
    """
    margin = 2 / accuracy
    bounds = [max(0.0, num / den - margin), min(1.0, num / den + margin)]
    bracket = df.groupBy(key).agg(F.percentile_approx(value, bounds, accuracy).alias("_bracket"),
                                  F.count(value).alias("_n"))
    low, high = F.col("_bracket")[0], F.col("_bracket")[1]
    # The hint keeps Spark from broadcasting the rows, many to a key, instead of the brackets.
    counts = (df.select(key, value).join(bracket.hint("shuffle_hash"), key)
              .where(F.coalesce(F.col(value) <= high, F.lit(True)))
              .groupBy(key, "_n", F.when(F.col(value) >= low, F.col(value)).alias("_v"))
              .agg(F.count(value).alias("_cnt")))
    running = Window.partitionBy(key).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_cnt").over(running))
    hit = F.col("_v").isNotNull() & (F.col("_cum") * F.lit(den) >= F.col("_n") * F.lit(num))
    return ranked.groupBy(key).agg(F.min(F.when(hit, F.col("_v"))).alias(out))


def exact_percentile_of_counts(counts: DataFrame, keys: list[str], value: str, n: str, num: int, den: int,
                               out: str, each: str | None = None) -> DataFrame:
    """As ``exact_percentile``, for whole numbers that come with their number of rows.

    ``counts`` holds values of a key with their positive count ``n``. With ``each``, an
    array column, a row counts once for each of its elements, and every key and element
    has a percentile of its own. Rows are moved before they are multiplied that way.

    Values are first counted by their leading 11 binary digits, which finds the range that
    holds the percentile. Only that range is then ordered value by value, after a row
    without a value that says how many rows come before the range and how many there are.
    """
    elements = [each] if each else []
    group = [*keys, *elements]

    def multiplied(rows: DataFrame) -> DataFrame:
        return rows.withColumn(each, F.explode(each)) if each else rows

    low_bits = F.greatest(F.length(F.bin(value)) - F.lit(11), F.lit(0))
    step = F.pow(F.lit(2.0), low_bits).cast("long")
    ranged = counts.select(*group, F.col(value).alias("_v"), F.col(n).alias("_n"),
                           (F.col(value) - F.pmod(F.col(value), step)).alias("_range"))
    running = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("_upto") * F.lit(den) >= F.col("_rows") * F.lit(num)
    ranges = ranged.groupBy(*group, "_range").agg(F.sum("_n").alias("_n")).repartition(*keys)
    picked = (multiplied(ranges).groupBy(*group, "_range").agg(F.sum("_n").alias("_n"))
              .withColumns({"_upto": F.sum("_n").over(running),
                            "_rows": F.sum("_n").over(Window.partitionBy(*group))})
              .where(reached).groupBy(*group)
              .agg(F.min(F.struct("_range", (F.col("_upto") - F.col("_n")).alias("_n"), "_rows")).alias("_at"))
              .select(*keys, *[F.array(e).alias(e) for e in elements], "_at.*"))
    inside = (Window.partitionBy(*group, "_range").orderBy(F.col("_v").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, 0))
    rows = ranged.unionByName(picked, allowMissingColumns=True).repartition(*keys, "_range")
    return (multiplied(rows)
            .withColumns({"_upto": F.sum("_n").over(inside), "_rows": F.first("_rows").over(inside)})
            .where(F.col("_v").isNotNull() & reached).groupBy(*group).agg(F.min("_v").alias(out)))


def approx_percentile(df: DataFrame, key: str, value: str, fraction: float, out: str,
                      accuracy: int = 10000) -> DataFrame:
    """One row per key with one of the key's own values whose rank is within
    about ``n / accuracy`` of the exact rank. The sketch merges partially per
    task, so no key's rows are ever gathered in one place."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.percentile_approx(value, fraction, accuracy).alias(out))


def interpolated_percentile(df: DataFrame, value: str, fraction: float,
                            out: str = "percentile") -> DataFrame:
    """One row: the ``fraction`` percentile of ``value`` over all rows,
    interpolated linearly between the two nearest ranks (nulls ignored; null
    when there are no values).

    The two order statistics come from a range-partitioned global row number,
    so no task holds all values -- unlike an exact ``percentile`` aggregate,
    whose single buffer would hold every distinct value.
    """
    from walletscope.operators.ranking import global_row_number
    values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
    n = values.agg(F.count(F.lit(1)).alias("_n"))
    pos = F.lit(fraction) * (F.col("_n") - 1)
    ranked = global_row_number(values, [F.col("_v")], "_r").crossJoin(F.broadcast(n))
    lo, hi = F.floor(pos) + 1, F.ceil(pos) + 1
    picked = ranked.where((F.col("_r") == lo) | (F.col("_r") == hi)).select(
        "_v", "_r", "_n", pos.alias("_pos"))
    agg = picked.agg(F.min("_v").alias("_lo_v"), F.max("_v").alias("_hi_v"),
                     F.first("_pos").alias("_pos"), F.first("_n").alias("_n"))
    l_pos, h_pos = F.floor("_pos"), F.ceil("_pos")
    result = (F.when(l_pos == h_pos, F.col("_lo_v"))
              .otherwise((h_pos - F.col("_pos")) * F.col("_lo_v")
                         + (F.col("_pos") - l_pos) * F.col("_hi_v")))
    return agg.select(result.alias(out))
