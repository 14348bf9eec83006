"""The serving wallet table: keyed upsert of a scoring run, atomic snapshot
publication, and the top-wallets report."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.functions.scores import confidence_band
from walletscope.sources.tables import read_parquet_or_none

SERVING_COLUMNS = ["wallet_address", "wallet_category", "confidence_level", "smart_money_score",
                   "success_rate", "mev_activity_score", "defi_interaction_score", "total_volume",
                   "transaction_count", "first_detected", "last_activity", "last_updated"]


def to_serving_shape(df: DataFrame) -> DataFrame:
    """Cast to the serving types: scores rounded half up to 4 places, volume
    to 18, count as int."""
    return df.select(
        "wallet_address", "wallet_category", "confidence_level",
        *[F.round(F.col(c).cast("decimal(38,18)"), 4).cast("decimal(5,4)").alias(c)
          for c in ["smart_money_score", "success_rate", "mev_activity_score",
                    "defi_interaction_score"]],
        F.col("total_volume").cast("decimal(36,18)").alias("total_volume"),
        F.col("transaction_count").cast("int").alias("transaction_count"),
        "first_detected", "last_activity", "last_updated")


def merge_serving_wallets(registry: DataFrame, run: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Keyed upsert: one row per wallet of the registry or the run.

    ``run`` holds one row per scored wallet with from_address, smart_money_category,
    smart_money_score, success_rate, total_volume, transaction_count,
    mev_score, contract_interaction_rate and last_transaction. Run wallets
    take the run's values, ``last_updated = as_of`` and keep the registry's
    ``first_detected`` (``as_of`` when new); registry-only wallets are kept
    unchanged. A full outer join on the wallet key, both sides one row per
    wallet, so no key can be skewed.
    """
    stamp = F.lit(as_of).cast("timestamp")
    r = run.select(
        F.col("from_address").alias("wallet_address"), F.lit(True).alias("_in_run"),
        F.col("smart_money_category").alias("_category"),
        F.col("smart_money_score").alias("_score"), F.col("success_rate").alias("_success"),
        F.col("mev_score").alias("_mev"), F.col("contract_interaction_rate").alias("_defi"),
        F.col("total_volume").alias("_volume"), F.col("transaction_count").alias("_count"),
        F.col("last_transaction").alias("_last_activity"))
    joined = registry.join(r, "wallet_address", "full_outer")
    in_run = F.coalesce(F.col("_in_run"), F.lit(False))

    def pick(run_col: str, reg_col: str):
        return F.when(in_run, F.col(run_col)).otherwise(F.col(reg_col))

    score = pick("_score", "smart_money_score")
    merged = joined.select(
        "wallet_address",
        pick("_category", "wallet_category").alias("wallet_category"),
        F.when(in_run, confidence_band(F.round(F.col("_score").cast("decimal(38,18)"), 4)))
        .otherwise(F.col("confidence_level")).alias("confidence_level"),
        score.alias("smart_money_score"),
        pick("_success", "success_rate").alias("success_rate"),
        pick("_mev", "mev_activity_score").alias("mev_activity_score"),
        pick("_defi", "defi_interaction_score").alias("defi_interaction_score"),
        pick("_volume", "total_volume").alias("total_volume"),
        pick("_count", "transaction_count").alias("transaction_count"),
        F.coalesce(F.col("first_detected"), stamp).alias("first_detected"),
        pick("_last_activity", "last_activity").alias("last_activity"),
        F.when(in_run, stamp).otherwise(F.col("last_updated")).alias("last_updated"))
    return to_serving_shape(merged)


def publish_snapshot(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Replace a table atomically: write a complete new snapshot folder, then
    append its name to the table's version log. Readers resolve the latest
    logged snapshot, so they see either the old or the new table, never a
    half-written one. Returns the snapshot path."""
    spark = df.sparkSession
    name = f"snapshot={uuid.uuid4().hex}"
    path = f"{table_root}/{name}"
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
    spark.createDataFrame([(name, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                          "snapshot string, published_at timestamp") \
        .write.mode("append").parquet(f"{table_root}/_versions")
    return path


def read_snapshot(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The latest published snapshot of a table, or None before the first."""
    versions = read_parquet_or_none(spark, f"{table_root}/_versions")
    if versions is None:
        return None
    latest = versions.orderBy(F.col("published_at").desc(), F.col("snapshot").desc()).first()
    return spark.read.parquet(f"{table_root}/{latest['snapshot']}")


def top_smart_wallets(serving: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Serving wallets scoring at least ``min_score``, highest first (ties by
    address), with their confidence band. No row limit."""
    score = F.col("smart_money_score")
    band = (F.when(score >= F.lit(0.9), F.lit("Very High"))
            .when(score >= F.lit(0.8), F.lit("High"))
            .when(score >= F.lit(0.7), F.lit("Medium")))
    return (serving.where(score >= F.lit(min_score))
            .select("wallet_address", "wallet_category", "smart_money_score", "total_volume",
                    "success_rate", "transaction_count", band.alias("confidence_band"))
            .orderBy(score.desc(), F.col("wallet_address")))
