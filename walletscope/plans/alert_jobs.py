"""The alert consumer over a folder of tables: merge both alert topics, grade,
rate-limit, count, route, render and keep a history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscope.config import DEFAULTS, Settings
from walletscope.operators import alerts
from walletscope.operators.serving import publish_snapshot, read_snapshot
from walletscope.session import run_dir
from walletscope.sources import tables
from walletscope.streaming.alert_stream import current_admission, start_alert_consumer
from walletscope.streaming.block_ingest import start_block_ingest
from walletscope.streaming.block_notifications import read_notifications, start_block_notifications

NOTIFICATION = ("alert_type string, wallet_address string, transaction_hash string, alert_time timestamp, "
                "severity string, channels array<string>")


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.merged_alerts(alerts.decode_alerts(tables.alert_messages(spark, folder)))


def _admission(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return alerts.admitted_alerts(_merged(spark, folder), settings)


def alert_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Both alert topics decoded into one alert shape."""
    return _merged(spark, folder).select(*alerts.MERGED_COLUMNS)


def alert_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every decoded alert."""
    return alerts.with_severity(_merged(spark, folder)).select(
        "topic", "partition", "offset", "alert_type", "severity")


def alert_rate_limit(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Admission decision of every decoded alert."""
    return alerts.rate_limit(_merged(spark, folder), settings)


def alert_notification(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Run the alert consumer stream over both landed topics and return the
    admitted alerts with severity and channels."""
    base = run_dir(spark, "alert_notification")
    start_alert_consumer(spark, tables.table_path(folder, "alert_message[s]"), f"{base}/out",
                         f"{base}/checkpoint", settings).awaitTermination()
    admission = current_admission(spark, f"{base}/out")
    if admission is None:
        return alerts.notifications(_admission(spark, folder, settings)).limit(0)
    return alerts.notifications(admission)


def alert_routing_outbox(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Outbox rows for the configured channels (none with the default settings)."""
    return alerts.routing_outbox(_admission(spark, folder, settings), settings)


def chat_alert_payload(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Rendered chat messages of alerts routed to chat."""
    return alerts.chat_payload(_admission(spark, folder, settings))


def email_alert_text(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Rendered e-mail subject and body of alerts routed to e-mail."""
    return alerts.email_text(_admission(spark, folder, settings))


def alert_counts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Admitted alerts by kind and severity."""
    return alerts.alert_counts(_admission(spark, folder, settings))


def latest_alert_values(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Latest transaction value and per-wallet score gauges."""
    return alerts.latest_alert_values(_admission(spark, folder, settings))


def alert_history(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                  table_root: str | None = None) -> DataFrame:
    """History records of admitted alerts, last write wins per key, merged
    into the history table under ``table_root`` (a fresh folder under the
    shared folder by default); returns the table after the merge."""
    root = table_root or run_dir(spark, "alert_history")
    merged = alerts.merge_history(read_snapshot(spark, root),
                                  alerts.alert_history(_admission(spark, folder, settings)))
    return spark.read.parquet(publish_snapshot(merged, root))


def daily_alert_summary(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Alerts received and admitted per day, kind and severity."""
    return alerts.daily_alert_summary(_admission(spark, folder, settings))


def rate_limited_alert_sessions(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Sessions of alerts of one kind and wallet that an hour of quiet separates."""
    return alerts.alert_sessions(_merged(spark, folder), settings)


def landed_block_notifications(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The whole chain over the landed blocks: their transactions go to the lake, the alerts they
    raise to their topics, and the admitted ones are returned as notifications."""
    base = run_dir(spark, "landed_block_notifications")
    blocks, receipts = tables.table_path(folder, "chain_block[s]"), tables.tx_receipts(spark, folder)
    queries = [
        start_block_ingest(spark, blocks, receipts, f"{base}/lake", f"{base}/lake-checkpoint"),
        start_block_notifications(spark, blocks, receipts, f"{base}/out", f"{base}/checkpoint", settings)]
    for query in queries:
        query.awaitTermination()
    found = read_notifications(spark, f"{base}/out")
    return found if found is not None else spark.createDataFrame([], NOTIFICATION)


def rejected_alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: alert messages that are not JSON objects, with the reason."""
    return alerts.rejected_alerts(alerts.decode_alerts(tables.alert_messages(spark, folder)))
