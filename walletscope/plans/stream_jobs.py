"""Transaction-topic jobs over a folder of tables: decoding, scoring, alerts,
running wallet state, the flagged-transaction table and its daily statistics.

The streaming jobs read ``tx_messages`` as a file stream and run until every
landed file is processed; the batch functions give the same final results
directly from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.operators import flagged, messages, wallet_state
from walletscope.operators.serving import publish_snapshot
from walletscope.session import run_dir, table_dir
from walletscope.sources import tables
from walletscope.streaming import transaction_stream as stream
from walletscope.streaming.versions import read_batches

MESSAGES_GLOB = "tx_message[s]"


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return messages.parse_transaction_messages(tables.tx_messages(spark, folder))


def parse_transaction_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transaction messages with defaults applied."""
    return _parsed(spark, folder).select(*messages.PARSED_COLUMNS)


def rejected_transaction_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: rejected messages with their reason."""
    return messages.rejected_messages(messages.decode_messages(tables.tx_messages(spark, folder)))


def transaction_flags_score(spark: SparkSession, folder: str,
                            settings: Settings = DEFAULTS) -> DataFrame:
    """Indicator flags and score of every accepted message."""
    return messages.with_flags_and_score(_parsed(spark, folder), settings).select(
        "partition", "offset", "hash", *messages.FLAG_COLUMNS, "smart_money_score")


def transaction_alerts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                       threshold: float | None = None) -> DataFrame:
    """Transaction alerts of the whole table, in batch form."""
    return messages.transaction_alerts(
        messages.with_flags_and_score(_parsed(spark, folder), settings), settings, threshold)


def stream_transaction_alerts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                              threshold: float | None = None) -> DataFrame:
    """Run the transaction-alert stream over the landed topic and return its alerts."""
    base = run_dir(spark, "stream_transaction_alerts")
    stream.start_transaction_alerts(
        spark, tables.table_path(folder, MESSAGES_GLOB), f"{base}/out", f"{base}/checkpoint",
        settings, threshold).awaitTermination()
    out = stream.read_transaction_alerts(spark, f"{base}/out")
    return out if out is not None else transaction_alerts(spark, folder, settings, threshold).limit(0)


def running_wallet_state(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-sender state after each accepted message."""
    return wallet_state.running_wallet_state(_parsed(spark, folder), settings) \
        .select(*wallet_state.STATE_COLUMNS)


def final_wallet_state(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every wallet's state after the whole stream."""
    return wallet_state.final_wallet_state(_parsed(spark, folder), settings)


def wallet_updates(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                   threshold: float | None = None) -> DataFrame:
    """Wallet updates of the whole table, in batch form."""
    return wallet_state.wallet_updates(
        wallet_state.running_wallet_state(_parsed(spark, folder), settings), settings, threshold)


def stream_wallet_updates(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                          threshold: float | None = None) -> DataFrame:
    """Run the wallet-update stream over the landed topic and return its updates."""
    base = run_dir(spark, "stream_wallet_updates")
    stream.start_wallet_updates(
        spark, tables.table_path(folder, MESSAGES_GLOB), f"{base}/out", f"{base}/checkpoint",
        settings, threshold).awaitTermination()
    out = stream.read_wallet_updates(spark, f"{base}/out")
    return out if out is not None else wallet_updates(spark, folder, settings, threshold).limit(0)


def wallet_update_crossings(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                            threshold: float | None = None) -> DataFrame:
    """Run the wallet-update stream with one message per wallet, and return each
    wallet's first update, when its running score first exceeded the threshold."""
    base = run_dir(spark, "wallet_update_crossings")
    stream.start_wallet_updates(
        spark, tables.table_path(folder, MESSAGES_GLOB), f"{base}/out", f"{base}/checkpoint",
        settings, threshold, first_only=True).awaitTermination()
    out = stream.read_wallet_updates(spark, f"{base}/out")
    return wallet_state.first_updates(
        out if out is not None else wallet_updates(spark, folder, settings, threshold).limit(0))


def stream_smart_money_processing(spark: SparkSession, folder: str,
                                  settings: Settings = DEFAULTS) -> DataFrame:
    """The whole streaming job: both branches over one topic. Returns the
    messages written to the two alert topics as (topic, key, value)."""
    base = run_dir(spark, "stream_smart_money_processing")
    source = tables.table_path(folder, MESSAGES_GLOB)
    tx_query = stream.start_transaction_alerts(
        spark, source, f"{base}/tx", f"{base}/tx-checkpoint", settings)
    wallet_query = stream.start_wallet_updates(
        spark, source, f"{base}/wallet", f"{base}/wallet-checkpoint", settings)
    tx_query.awaitTermination()
    wallet_query.awaitTermination()
    topics = spark.createDataFrame([], "topic string, key string, value string")
    for topic, written in (("tx-alerts", "tx/alert_messages"), ("wallet-updates", "wallet/update_messages")):
        sent = read_batches(spark, f"{base}/{written}")
        if sent is not None:
            topics = topics.unionByName(sent.select(F.lit(topic).alias("topic"), "key", "value"))
    return topics


def flagged_transactions(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                         processed_at=None) -> DataFrame:
    """The flagged-transaction rows: alerts with severity, one per hash."""
    stamp = None if processed_at is None else F.lit(processed_at)
    return flagged.publish_flagged_transactions(
        transaction_alerts(spark, folder, settings), stamp)


def publish_flagged_transactions(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                                 processed_at=None, table_root: str | None = None) -> DataFrame:
    """Publish the flagged-transaction table (keyed by transaction hash) as a
    new snapshot under ``table_root`` (a fresh folder under the shared folder
    by default) and return the published table."""
    rows = flagged_transactions(spark, folder, settings, processed_at)
    path = publish_snapshot(rows, table_root or table_dir(spark, "flagged_transactions"))
    return spark.read.parquet(path)


def daily_smart_money_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics of the flagged transactions, newest day first."""
    return flagged.daily_smart_money_stats(flagged_transactions(spark, folder))


def approx_daily_smart_money_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics with a sketch-based distinct-sender count."""
    return flagged.daily_smart_money_stats(flagged_transactions(spark, folder), approximate=True)
