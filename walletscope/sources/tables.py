"""Reading the engine's input tables from a folder of Parquet tables.

Each table ``name`` lives at ``<folder>/<name>.parquet``. Readers select only
the columns a job needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from walletscope.session import pin_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder (UTC session time zone)."""
    pin_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def read_parquet_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet folder, or None when the location does not exist yet.
    Any other read failure is raised. A folder without files needs a schema."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if (exc.getCondition() or "") == "PATH_NOT_FOUND":
            return None
        raise


def chain_txs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chain_txs")


def chain_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chain_blocks")


def tx_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tx_receipts")


def tx_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tx_messages")


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_messages")


def wallet_balances(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wallet_balances")


def watch_wallets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_wallets")


def wallet_registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wallet_registry")
