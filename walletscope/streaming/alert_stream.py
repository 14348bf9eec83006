"""The alert consumer as a streaming job over both alert topics.

An alert is admitted if no alert of its kind and wallet was admitted within the hour before.
That decision runs over the alerts of each kind and wallet in order of alert time, in Spark's
keyed state store (see ``ordered_fold``), so late or redelivered messages and restarts leave
the result unchanged.

Each batch appends to the history the alerts it admitted, and those that a late alert displaced
as withdrawn; adds both to the counts by kind and severity; and writes outbox rows, for
configured channels, for alerts admitted for the first time. Undecodable messages go to a
quarantine folder. Renderings and gauges come from the history with the batch operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from walletscope.config import DEFAULTS, Settings
from walletscope.operators import alerts
from walletscope.operators.rate_limit import KEY, rate_keys
from walletscope.session import pin_utc
from walletscope.streaming.ordered_fold import Fold, ordered_fold, position, sortable
from walletscope.streaming.versions import read_batches, write_batch_output

ALERT_MESSAGE_SCHEMA = "topic string, partition int, offset long, received_at timestamp, message string"

SPAN_SECONDS = 6 * 3600  # whose alerts of one kind and wallet are read and written together
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
REJECTED = "rejected"


def admission_fold(cooldown_seconds: int) -> Fold:
    """Admits an event if the last admitted one is at least the cool-down older."""

    def step(last, event, _):
        if last is None or event["at"] - last >= cooldown_seconds * 1_000_000:
            return event["at"], True
        return last, None

    return step


def admission_changes(graded: DataFrame, order: list[Column], settings: Settings,
                      withdrawn: str = "false", echo: bool = False) -> DataFrame:
    """The stream of changes of admissions, to be read by ``as_changes``. ``order`` tells
    apart alerts of one time; ``withdrawn`` is true for
    alerts that take back an earlier one."""
    at = F.unix_micros("alert_time")
    alert = F.to_json(F.struct(F.coalesce(at, F.lit(0)).alias("at"), F.struct(*graded.columns).alias("alert")),
                      EXACT_TIMES)
    events = graded.select(
        *rate_keys(graded), position(sortable(at), *order).alias("position"),
        F.coalesce(F.floor(at / (SPAN_SECONDS * 1_000_000)), F.lit(-(1 << 40))).alias("span"),
        F.lit(None).cast("string").alias("mark"), F.when(~F.expr(withdrawn), alert).alias("payload"))
    return ordered_fold(events, KEY, admission_fold(settings.alert_cooldown_seconds), None, echo)


def as_changes(written: DataFrame, schema: T.StructType) -> DataFrame:
    """Admission changes as alerts of the given schema with ``change`` (1 admitted, -1
    withdrawn), ``repeated`` (admitted before) and the identifying ``position``."""
    alert = F.from_json("payload", T.StructType([T.StructField("alert", schema)]), EXACT_TIMES)["alert"]
    return written.select(alert.alias("a"), *KEY, "position", "repeated", F.when(
        F.col("result").isNull(), -1).otherwise(1).alias("change")).select(
        "a.*", *KEY, "position", "repeated", "change")


def write_admissions(changes: DataFrame, out_dir: str, batch_id: int, settings: Settings,
                     identity: list[str]) -> None:
    """Add one batch's changes to the history, the counts and the outbox."""
    history = write_batch_output(changes, f"{out_dir}/history", batch_id)
    write_batch_output(history.groupBy(
        F.coalesce("alert_type", F.lit("unknown")).alias("alert_type"), "severity").agg(
        F.sum("change").alias("alerts")), f"{out_dir}/counts", batch_id)
    announced = history.where("change = 1 and not repeated").withColumn("admitted", F.lit(True))
    write_batch_output(alerts.routing_outbox(announced, settings, identity), f"{out_dir}/outbox", batch_id)


def start_alert_consumer(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str,
                         settings: Settings = DEFAULTS, available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         source: DataFrame | None = None) -> StreamingQuery:
    """Start the consumer over alert-topic files landed at ``source_path``,
    or over ``source``, a stream of the same row shape (e.g. both topics via
    ``sources.topics.kafka_messages``)."""
    pin_utc(spark)
    if source is None:
        reader = spark.readStream.schema(ALERT_MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        source = reader.parquet(source_path)
    decoded = alerts.decode_alerts(source)
    graded = alerts.with_severity(alerts.merged_alerts(decoded)).withColumn(
        "channels", alerts.channels(F.col("severity")))
    order = [F.col("topic"), sortable(F.col("partition")), sortable(F.col("offset"))]
    rejects = alerts.rejected_alerts(decoded)
    nothing = F.lit(None).cast("string")
    both = admission_changes(graded, order, settings).unionByName(rejects.select(
        *(nothing.alias(k) for k in KEY), nothing.alias("position"), F.to_json(F.struct("*")).alias("payload"),
        F.lit(REJECTED).alias("result"), nothing.alias("former"), F.lit(False).alias("repeated")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        written = write_batch_output(batch, f"{out_dir}/changes", batch_id)
        rejected = F.col("result").eqNullSafe(REJECTED)
        write_batch_output(written.where(rejected).select(F.from_json("payload", rejects.schema).alias("r")).select(
            "r.*"), f"{out_dir}/quarantine", batch_id)
        write_admissions(as_changes(written.where(~rejected), graded.schema), out_dir, batch_id, settings,
                         ["topic", "partition", "offset"])

    writer = both.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second")
    return writer.start()


def current_admission(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The alerts of the history that stand admitted, with severity and channels."""
    history = read_batches(spark, f"{out_dir}/history")
    if history is None:
        return None
    alert = F.struct(*(c for c in history.columns if c not in ("change", "batch_id", "repeated")))
    last = history.groupBy(*KEY, "position").agg(
        F.sum("change").alias("standing"), F.max_by(alert, F.struct("batch_id", "change")).alias("alert"))
    return last.where("standing > 0").select("alert.*", F.lit(True).alias("admitted")).drop(*KEY, "position")


def consumer_counts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Admitted alerts by kind and severity, from the counts that each batch added."""
    counts = read_batches(spark, f"{out_dir}/counts")
    return None if counts is None else counts.groupBy("alert_type", "severity").agg(
        F.sum("alerts").alias("alerts")).where("alerts > 0")


def consumer_history(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The history records of the alerts that stand admitted."""
    standing = current_admission(spark, out_dir)
    return None if standing is None else alerts.alert_history(standing)
