"""Ingest jobs: landed blocks and receipts into typed transactions and the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletscope.config import DEFAULTS, Settings
from walletscope.operators import ingest
from walletscope.schemas import LAKE_TRANSACTION, RAW_BLOCK, RECEIPT
from walletscope.session import pin_utc, run_dir
from walletscope.sources import tables
from walletscope.sources.lake import append_to_lake
from walletscope.sources.tables import read_parquet_or_none
from walletscope.streaming.block_ingest import start_block_ingest
from walletscope.streaming.settled_ingest import block_transactions, read_settled_lake, start_settled_ingest


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.schema(RAW_BLOCK).parquet(tables.table_path(folder, "chain_blocks"))


def _receipts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RECEIPT).parquet(tables.table_path(folder, "tx_receipts"))


def normalize_raw_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One normalised row per transaction of the landed blocks."""
    return ingest.normalize_raw_transactions(_blocks(spark, folder))


def token_transfer_events(spark: SparkSession, folder: str) -> DataFrame:
    """Token Transfer events decoded from receipt logs."""
    return ingest.token_transfer_events(_receipts(spark, folder))


def _ingested(spark: SparkSession, lake_path: str) -> DataFrame:
    """The lake's rows as ingest made them, with exact amounts."""
    schema = T.StructType([*LAKE_TRANSACTION.fields, T.StructField("exact_value", T.DecimalType(38, 18)),
                           T.StructField("receipt_missing", T.BooleanType())])
    return (spark.read.schema(schema).parquet(lake_path)
            .withColumn("value", F.col("exact_value").cast("decimal(36,18)"))
            .select(*ingest.INGESTED_COLUMNS))


def ingest_landed_blocks(spark: SparkSession, folder: str, lake_path: str | None = None) -> DataFrame:
    """Append the landed blocks' transactions, with their receipts attached, to
    the lake at ``lake_path`` (partitioned by UTC block date; hashes already
    present are skipped; by default a new lake under the shared folder) and
    return the lake's rows."""
    lake_path = lake_path or f"{run_dir(spark, 'ingest_landed_blocks')}/lake"
    append_to_lake(ingest.ingest_landed_blocks(_blocks(spark, folder), _receipts(spark, folder)), lake_path)
    return _ingested(spark, lake_path)


def block_summary(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per landed block: transactions, candidates and the first three candidates."""
    # Candidates only need to know whether a transaction moved tokens and has
    # more than a selector of calldata, so the rest of it isn't shuffled.
    blocks = _blocks(spark, folder).withColumn("transactions", F.transform(
        "transactions", lambda tx: tx.withField("input", F.substring(tx["input"], 1, 12))))
    rows = ingest.ingest_landed_blocks(blocks, _receipts(spark, folder), decode_amounts=False)
    return ingest.block_summary(blocks, rows, settings)


def validate_chain_data(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Data-quality findings on the landed blocks."""
    return ingest.validate_chain_data(_blocks(spark, folder), settings)


def incremental_block_ingest(spark: SparkSession, folder: str,
                             start_after: int | None = None) -> DataFrame:
    """Run the block-ingest stream over every landed block file into a fresh
    lake under the shared folder, and return the lake's rows."""
    base = run_dir(spark, "incremental_block_ingest")
    lake_path = f"{base}/lake"
    query = start_block_ingest(
        spark, tables.table_path(folder, "chain_block[s]"), _receipts(spark, folder),
        lake_path, f"{base}/checkpoint", start_after=start_after, available_now=True)
    query.awaitTermination()
    if read_parquet_or_none(spark, lake_path + "_progress") is None:  # no block landed
        append_to_lake(ingest.ingest_landed_blocks(_blocks(spark, folder).limit(0), _receipts(spark, folder)),
                       lake_path)
    return _ingested(spark, lake_path)


def reorg_safe_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the self-correcting ingest over every landed block and receipt file into a fresh lake
    under the shared folder, and return the transactions of the blocks that survive."""
    base = run_dir(spark, "reorg_safe_ingest")
    lake_path = f"{base}/lake"
    start_settled_ingest(spark, tables.table_path(folder, "chain_block[s]"), tables.table_path(folder, "tx_receipt[s]"),
                         lake_path, f"{base}/checkpoint").awaitTermination()
    settled = read_settled_lake(spark, lake_path)
    if settled is None:  # nothing landed
        settled = block_transactions(_blocks(spark, folder).limit(0), _receipts(spark, folder).limit(0))
    return settled
