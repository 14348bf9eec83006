"""Global, gap-free row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here rows are range-partitioned on the sort key instead; each range numbers
its own rows, and a small per-range count table (one row per range) supplies
the offset of the ranges before it. The range-partitioned rows, tagged with
their range, are checkpointed to the shared folder first, so the numbering
and the count table read the very same assignment of rows to ranges (and
the input is computed once, not once per branch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.session import materialize


def global_row_number(df: DataFrame, order: list[Column], out: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..N in the order of ``order`` (which must break all ties).

    Without ``partitions`` the range count follows the shuffle setting and
    adaptive execution merges small neighbouring ranges, which keeps range
    order, so a small input does not become thousands of empty ranges.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else \
        df.repartitionByRange(*order)
    ranged = materialize(ranged.withColumn("_range", F.spark_partition_id()))
    in_range = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition: its size is bounded by the partition count.
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (in_range.join(F.broadcast(offsets), "_range")
            .withColumn(out, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("int"))
            .drop("_range", "_pos", "_offset"))
