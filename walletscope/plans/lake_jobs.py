"""Lake maintenance: a transaction lake without landed copies.

Every wallet job over the raw lake first shuffles it to drop repeated hashes. Over
the compacted lake that step is unnecessary: the jobs' sums start in the scan's own
tasks. ``compacted_lake`` opens it for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.operators.serving import publish_snapshot, read_snapshot
from walletscope.session import pin_utc, table_dir
from walletscope.sources import tables

ROWS_PER_FILE = 4_000_000


def without_copies(txs: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Each hash once with all its columns, and its UTC ``block_date``.

    Copies share their block time, so they meet within their date. One shuffle, by
    date and share of the date, both removes them and lays the rows out for writing:
    a date gets one file for about every ``rows_per_file`` rows. A row without a hash
    can't be told to be a copy and stays.
    """
    pin_utc(txs.sparkSession)
    dated = txs.withColumn("block_date", F.to_date("block_timestamp"))
    # One row a date.
    sizes = dated.groupBy("block_date").agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).alias("_files"))
    file = F.pmod(F.xxhash64(F.coalesce("hash", F.col("tx_index").cast("string"))), F.coalesce("_files", F.lit(1)))
    placed = (dated.join(F.broadcast(sizes), "block_date", "left").withColumn("_file", file).drop("_files")
              .repartition("block_date", "_file"))
    known = placed.where("hash is not null").dropDuplicates(["block_date", "_file", "hash"])
    return known.unionByName(placed.where("hash is null")).drop("_file")


def compact_lake(txs: DataFrame, root: str) -> DataFrame:
    """Publish the lake ``txs`` without copies under ``root``; one row per date on what changed.

    Readers find the previous lake until the new one is complete.
    """
    spark = txs.sparkSession
    publish_snapshot(without_copies(txs), root, partition_by=["block_date"])
    day = F.to_date("block_timestamp").alias("day")
    before = txs.groupBy(day).agg(F.count(F.lit(1)).alias("rows_read"), F.max("ingested_at").alias("last_ingested_at"))
    after = compacted_lake(spark, root).groupBy(day).agg(F.count(F.lit(1)).alias("rows_written"))
    return before.join(after, before["day"].eqNullSafe(after["day"])).select(
        before["day"], "rows_read", "rows_written", (F.col("rows_read") - F.col("rows_written")).alias("copies_removed"),
        "last_ingested_at")


def compacted_lake(spark: SparkSession, root: str) -> DataFrame:
    """The latest compacted lake. Wallet operators take it as it is, without ``distinct_transactions``."""
    lake = read_snapshot(spark, root)
    if lake is None:
        raise FileNotFoundError(f"no compacted lake under {root}; run compact_lake first")
    return lake


def compact_transaction_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the lake of ``folder``: per date, the rows before and after and the latest landing."""
    return compact_lake(tables.chain_txs(spark, folder), table_dir(spark, "compacted_lake"))


# DuckDB statement of what the compaction of ``chain_txs`` reports.
COMPACT_TRANSACTION_LAKE_SQL = """SELECT CAST(block_timestamp AS DATE) AS day, count(*) AS rows_read,
       count(DISTINCT hash) AS rows_written, count(*) - count(DISTINCT hash) AS copies_removed,
       max(ingested_at) AS last_ingested_at
FROM chain_txs GROUP BY ALL"""
