"""The streaming job over the transaction topic: one source, two branches.

* Transaction alerts: decode, score and keep messages at or above the
  threshold; stateless. Each micro-batch writes its alerts, their topic
  messages and its rejects once, however often it is replayed.
* Wallet updates: running totals per wallet in Spark's keyed state store (see
  ``ordered_fold``). A late message takes its place by block order and corrects
  the updates after it, so the result does not depend on batch boundaries,
  arrival order or restarts. One batch's messages of one wallet are one task.

Sinks are Parquet folders, those of the two alert topics included. To publish
to a broker as well, pass a ``publish(df, topic)`` callback that writes the
``key``/``value`` columns (e.g. ``df.write.format("kafka")``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletscope.config import DEFAULTS, Settings
from walletscope.functions.scores import running_wallet_score
from walletscope.operators import messages, wallet_state
from walletscope.session import pin_utc
from walletscope.streaming.ordered_fold import Fold, ordered_fold, position, sortable
from walletscope.streaming.versions import read_batches, write_batch_output

SPAN_BLOCKS = 1000  # whose transactions of one wallet are read and written together
MESSAGE_SCHEMA = "partition int, offset long, received_at timestamp, message string"


def message_stream(spark: SparkSession, source_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Transaction-topic messages landed as Parquet files, as a stream."""
    pin_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds")
    return writer.start()


def start_transaction_alerts(spark: SparkSession, source_path: str, out_dir: str,
                             checkpoint: str, settings: Settings = DEFAULTS,
                             threshold: float | None = None, available_now: bool = True,
                             max_files_per_trigger: int | None = None,
                             publish: Callable[[DataFrame, str], None] | None = None,
                             source: DataFrame | None = None) -> StreamingQuery:
    """Transaction-alert branch. Writes ``alerts/``, ``alert_messages/`` and
    ``quarantine/`` under ``out_dir``, one folder per micro-batch. ``source``
    replaces the landed files with another stream of the same row shape
    (e.g. ``sources.topics.kafka_messages``)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = messages.decode_messages(batch).persist()
        try:
            write_batch_output(messages.rejected_messages(decoded), f"{out_dir}/quarantine", batch_id)
            scored = messages.with_flags_and_score(messages.accepted_messages(decoded), settings)
            alerts = write_batch_output(messages.transaction_alerts(scored, settings, threshold),
                                        f"{out_dir}/alerts", batch_id)
            payload = write_batch_output(messages.alert_json(alerts), f"{out_dir}/alert_messages", batch_id)
            if publish is not None:
                publish(payload, "tx-alerts")
        finally:
            decoded.unpersist()

    stream = source if source is not None else message_stream(spark, source_path,
                                                              max_files_per_trigger)
    return _start(stream, write_batch, checkpoint, available_now)


def read_transaction_alerts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    alerts = read_batches(spark, f"{out_dir}/alerts")
    return None if alerts is None else alerts.select(*messages.ALERT_COLUMNS)


def wallet_fold(threshold: float) -> Fold:
    """A wallet's running totals, and an update for each score above the threshold."""

    def step(state, event, new_recipient):
        n, volume, huge, successes, recipients, high_gas, reported = state
        n, successes, high_gas = n + 1, successes + event["ok"], high_gas + event["high_gas"]
        recipients += new_recipient
        volume += int(event.get("value", "0").replace(".", ""))
        huge += event.get("huge", 0.0)
        total = volume / 10**18 + huge
        score = running_wallet_score(total, successes, n, recipients, high_gas, lambda x: min(x, 1.0))
        update = {"smart_money_score": score, "transaction_count": n, "total_volume": total,
                  "success_rate": successes / n, "is_first": not reported} if score > threshold else None
        return [n, volume, huge, successes, recipients, high_gas, reported or update is not None], update

    return step


def wallet_update_changes(txs: DataFrame, order: list[Column], settings: Settings = DEFAULTS,
                          threshold: float | None = None) -> DataFrame:
    """The stream of changes of wallet updates: the columns of an update, ``position``, ``is_first``
    (the wallet's first update), ``withdrawn`` for one that a late transaction has undone, and
    ``former``, what the update said before.

    ``txs`` is a stream of transactions; block_number and then ``order``, which tells any two
    transactions apart, is their order.
    """
    large = F.abs("value") >= wallet_state.EXACT_BELOW
    events = wallet_state.with_sender(txs).select(
        F.col("from_address").alias("wallet_address"),
        position(sortable(F.col("block_number")), *order).alias("position"),
        F.coalesce(F.floor(F.col("block_number") / SPAN_BLOCKS), F.lit(-1)).alias("span"),
        F.col("to_address").alias("mark"),
        F.to_json(F.struct(
            F.when(~large, F.col("value")).cast("decimal(38,18)").cast("string").alias("value"),
            F.when(large, F.col("value")).alias("huge"),
            F.coalesce(F.col("status") == 1, F.lit(False)).cast("int").alias("ok"),
            F.coalesce(F.col("gas_price") > settings.high_gas_price_wei, F.lit(False)).cast("int").alias("high_gas"),
            "hash", F.unix_micros("block_timestamp").alias("time"))).alias("payload"))
    limit = settings.smart_money_threshold if threshold is None else threshold
    changes = ordered_fold(events, ["wallet_address"], wallet_fold(limit), [0, 0, 0.0, 0, 0, 0, False])
    schema = ("smart_money_score double, transaction_count long, total_volume double, success_rate double, "
              "is_first boolean")
    update, former = F.from_json("result", schema), F.from_json("former", schema)
    event = F.from_json("payload", "hash string, time long")
    return changes.select("wallet_address", "position", update.alias("u"), event.alias("e"), former.alias("former")).select(
        F.lit(wallet_state.WALLET_UPDATE).alias("alert_type"), "wallet_address", "u.smart_money_score",
        "u.transaction_count", "u.total_volume", "u.success_rate", F.col("e.hash").alias("trigger_transaction"),
        F.timestamp_micros("e.time").alias("alert_time"), "position", "u.is_first",
        F.col("u").isNull().alias("withdrawn"), "former")


def start_wallet_updates(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str,
                         settings: Settings = DEFAULTS, threshold: float | None = None,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         publish: Callable[[DataFrame, str], None] | None = None,
                         source: DataFrame | None = None, first_only: bool = False) -> StreamingQuery:
    """Wallet-update branch (``source`` as for the transaction-alert branch).

    Each batch writes the updates it adds, corrects or withdraws to ``updates/``, and the
    messages of new and corrected ones to ``update_messages/``, the wallet-update topic. With
    ``first_only`` a wallet has one message, when its score first exceeds the threshold; a
    late message that moves this moment brings a corrected one.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes = write_batch_output(batch, f"{out_dir}/updates", batch_id)
        # Of two copies of a message, the earlier takes over the later one's update word for word.
        former = changes.where("former is not null").select(
            "alert_type", "wallet_address", "trigger_transaction", "alert_time", "former.*")
        said, news = (wallet_update_json(rows.where("is_first") if first_only else rows)
                      for rows in (former, changes.where("not withdrawn")))
        payload = news.join(said, ["key", "value"], "left_anti")
        payload = write_batch_output(payload, f"{out_dir}/update_messages", batch_id)
        if publish is not None:
            publish(payload, "wallet-updates")

    stream = source if source is not None else message_stream(spark, source_path,
                                                              max_files_per_trigger)
    parsed = messages.parse_transaction_messages(stream)
    order = [sortable(F.col(c)) for c in ("tx_index", "partition", "offset")]
    return _start(wallet_update_changes(parsed, order, settings, threshold), write_batch, checkpoint,
                  available_now, "update")


def read_wallet_updates(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The wallet updates that stand: the last change of each, unless it is a withdrawal."""
    changes = read_batches(spark, f"{out_dir}/updates")
    if changes is None:
        return None
    last = changes.groupBy("wallet_address", "position").agg(F.max_by(F.struct("*"), "batch_id").alias("last"))
    return last.select("last.*").where("not withdrawn").select(*wallet_state.UPDATE_COLUMNS)


def wallet_update_json(updates: DataFrame) -> DataFrame:
    """Wallet updates as topic messages: key = wallet, value = JSON."""
    payload = F.struct(
        "alert_type", "wallet_address", "smart_money_score", "total_volume", "transaction_count",
        "success_rate", "trigger_transaction",
        F.date_format("alert_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"))
    return updates.select(F.col("wallet_address").alias("key"),
                          F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))

