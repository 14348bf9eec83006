"""Wallet analytics over a folder of tables: one function per report.

Each function takes a session and the folder holding the tables and returns
a DataFrame (nothing is collected). They read ``chain_txs`` with only the
columns they need and count each hash once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscope.config import DEFAULTS, Settings
from walletscope.operators import wallets
from walletscope.operators.dedup import distinct_transactions
from walletscope.sources import lake, tables


def distinct_lake(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_transactions(tables.chain_txs(spark, folder))


def wallet_statistics(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-sender statistics of the whole lake."""
    return wallets.wallet_statistics(distinct_lake(spark, folder), settings)


def hourly_burst_counts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-sender count of clock-hour bursts to one recipient."""
    return wallets.hourly_burst_counts(distinct_lake(spark, folder), settings)


def wallet_features(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-wallet feature table of the whole lake."""
    return wallets.wallet_features(distinct_lake(spark, folder), settings)


def wallet_scores(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Batch smart-money score and its six components per sender."""
    return wallets.wallet_scores(distinct_lake(spark, folder), settings)


def smart_wallet_selection(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                           threshold: float | None = None) -> DataFrame:
    """Wallets passing every selection threshold."""
    return wallets.select_smart_wallets(wallet_scores(spark, folder, settings), settings, threshold) \
        .select("from_address", "smart_money_score", "total_volume", "success_rate",
                "transaction_count")


def wallet_rank(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Selected wallets ranked by descending score (ties by address)."""
    selected = smart_wallet_selection(spark, folder, settings)
    return wallets.rank_wallets(selected.select("from_address", "smart_money_score")) \
        .select("from_address", "smart_money_score", "rank")


def run_summary(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One row: wallets scored, selected and their ratio."""
    return wallets.run_summary(wallet_scores(spark, folder, settings), settings)


def approx_wallet_gas_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based 90th-percentile gas price per sender."""
    return wallets.approx_wallet_gas_percentile(
        distinct_transactions(tables.chain_txs(spark, folder), ("hash", "from_address", "gas_price")))


def approx_unique_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct-recipient count and diversity per sender."""
    return wallets.approx_unique_recipients(
        distinct_transactions(tables.chain_txs(spark, folder), ("hash", "from_address", "to_address")))


def time_range_scan(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Lake rows between two optional inclusive bounds (whole lake without bounds)."""
    return lake.load_transactions_or_empty(spark, tables.table_path(folder, "chain_txs"), start, end)


def load_transactions_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The lake with its fixed schema; empty when the location is missing."""
    return lake.load_transactions_or_empty(spark, tables.table_path(folder, "chain_txs"))
