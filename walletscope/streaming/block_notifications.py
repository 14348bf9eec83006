"""From landed blocks to notifications in one stream.

Each transaction of a block goes through the same steps as a message of the transaction topic:
it may raise a transaction alert, and it moves its sender's running totals, which may raise a
wallet update. Both kinds are graded and pass the hourly limit for their kind and wallet. The
totals and the limit are two keyed states of one streaming query, so blocks may land in any
order: an update that a late block changes is taken back and decided on anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletscope.config import DEFAULTS, Settings
from walletscope.operators import alerts, messages, wallet_state
from walletscope.operators.ingest import attach_receipts, flattened_blocks
from walletscope.schemas import RAW_BLOCK
from walletscope.session import pin_utc
from walletscope.streaming.alert_stream import (
    admission_changes, as_changes, current_admission, write_admissions)
from walletscope.streaming.ordered_fold import ARRIVED, position, sortable
from walletscope.streaming.transaction_stream import wallet_update_changes, wallet_update_json
from walletscope.streaming.versions import write_batch_output

IDENTITY = ["alert_type", "transaction_hash"]


def raised_alerts(txs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The graded alerts of both kinds that a stream of transactions raises, with ``withdrawn``
    for those taken back and ``place``, the order of their transactions."""
    order = [sortable(F.col("tx_index")), F.coalesce("hash", F.lit(""))]
    nowhere = txs.withColumns({"partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("long"),
                               "place": position(sortable(F.col("block_number")), *order)})
    scored = messages.with_flags_and_score(nowhere, settings)
    transfers = messages.transaction_alerts(scored, settings, keep=("place",)).withColumns({
        "wallet_address": F.when(F.col("from_address") != "", F.col("from_address")), "withdrawn": F.lit(False)})
    updates = wallet_update_changes(txs, order, settings).drop("former", "is_first").withColumnsRenamed(
        {"position": "place"}).withColumn("transaction_hash", F.col("trigger_transaction"))
    return alerts.with_severity(transfers.unionByName(updates, allowMissingColumns=True)).withColumn(
        "channels", alerts.channels(F.col("severity")))


def start_block_notifications(spark: SparkSession, blocks_path: str, receipts: DataFrame, out_dir: str,
                              checkpoint: str, settings: Settings = DEFAULTS, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the folder (or glob) where block files land. Each batch writes the
    topics ``tx-alerts/`` and ``wallet-updates/``, and the history, counts and outbox of the
    admitted alerts."""
    pin_utc(spark)
    reader = spark.readStream.schema(RAW_BLOCK)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    txs = attach_receipts(flattened_blocks(reader.parquet(blocks_path)), receipts, decode_amounts=False)
    raised = raised_alerts(txs.withColumn("value", F.col("value").cast("double")), settings)
    changes = admission_changes(raised, [F.col("place")], settings, withdrawn="withdrawn", echo=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        written = write_batch_output(batch, f"{out_dir}/changes", batch_id)
        arrived = F.col("result").eqNullSafe(ARRIVED)
        new = as_changes(written.where(arrived), raised.schema)
        is_update = F.col("alert_type") == wallet_state.WALLET_UPDATE
        write_batch_output(messages.alert_json(new.where(~is_update)).select("key", "value"),
                           f"{out_dir}/tx-alerts", batch_id)
        write_batch_output(wallet_update_json(new.where(is_update)), f"{out_dir}/wallet-updates", batch_id)
        write_admissions(as_changes(written.where(~arrived), raised.schema), out_dir, batch_id, settings, IDENTITY)

    writer = changes.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def read_notifications(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The notifications that stand: one row per admitted alert."""
    admitted = current_admission(spark, out_dir)
    return None if admitted is None else admitted.select(
        "alert_type", "wallet_address", "transaction_hash", "alert_time", "severity", "channels")
