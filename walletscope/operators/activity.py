"""Unusual activity: hours and wallet days that depart from those before them.

Transactions are first summed by hour or day. The windows then run over these sums,
whose number per window is bounded by the calendar, not by the lake's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_HOURS = 24
BASELINE_DAYS = 7
LEAST_BASELINE_DAYS = 3


def hourly_volume_spikes(txs: DataFrame, factor: float = 3) -> DataFrame:
    """Each clock hour with a transaction against the mean of the up to 24 landed
    hours before it. ``txs`` holds each transaction once. Hours without any are gaps
    in the lake, so they have no row and no part in a baseline."""
    hours = txs.groupBy(F.date_trunc("hour", "block_timestamp").alias("hour")).agg(
        F.sum("value").alias("volume"), F.count("*").alias("transactions"))
    before = Window.orderBy("hour").rowsBetween(-BASELINE_HOURS, -1)
    rated = hours.select("*", F.count("*").over(before).cast("int").alias("baseline_hours"),
                         F.avg("volume").over(before).alias("baseline_volume"),
                         F.avg("transactions").over(before).alias("baseline_transactions"))
    return rated.withColumns({
        f"{name}_spike": F.coalesce(F.col(of) > factor * F.col(f"baseline_{of}"), F.lit(False))
        for name, of in (("volume", "volume"), ("transaction", "transactions"))})


def wallet_behaviour_change(daily: DataFrame, factor: float = 5) -> DataFrame:
    """Each wallet day of ``daily_wallet_performance`` against the mean of the wallet's
    up to seven active days before it; no verdict with fewer than three."""
    before = Window.partitionBy("wallet_address").orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    days = daily.select("wallet_address", F.col("date_recorded").alias("day"), F.col("daily_volume").alias("volume"),
                        F.col("daily_transactions").cast("long").alias("transactions"))
    known = days.withColumn("baseline_days", F.count("*").over(before).cast("int"))
    rated = known.withColumns({
        f"baseline_{c}": F.when(F.col("baseline_days") >= LEAST_BASELINE_DAYS, F.avg(c).over(before))
        for c in ("volume", "transactions")})
    return rated.withColumns({
        f"{c}_changed": F.coalesce((F.col(c) > factor * F.col(f"baseline_{c}"))
                                   | (F.col(c) * factor < F.col(f"baseline_{c}")), F.lit(False))
        for c in ("volume", "transactions")})


HOURLY_VOLUME_SPIKES_SQL = """WITH hours AS (
  SELECT date_trunc('hour', block_timestamp) AS hour, sum(value) AS volume, count(*) AS transactions
  FROM (SELECT DISTINCT hash, block_timestamp, value FROM chain_txs) GROUP BY 1),
rated AS (
  SELECT *, (count(*) OVER w)::INTEGER AS baseline_hours, avg(volume) OVER w AS baseline_volume,
         avg(transactions) OVER w AS baseline_transactions
  FROM hours WINDOW w AS (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(volume > 3 * baseline_volume, false) AS volume_spike,
       coalesce(transactions > 3 * baseline_transactions, false) AS transaction_spike
FROM rated"""

WALLET_BEHAVIOUR_CHANGE_SQL = """WITH days AS (
  SELECT from_address AS wallet_address, block_timestamp::DATE AS day, sum(value) AS volume,
         count(*) AS transactions
  FROM (SELECT DISTINCT hash, from_address, block_timestamp, value FROM chain_txs) GROUP BY 1, 2),
counted AS (
  SELECT *, (count(*) OVER w)::INTEGER AS baseline_days, avg(volume) OVER w AS v, avg(transactions) OVER w AS t
  FROM days WINDOW w AS (PARTITION BY wallet_address ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
rated AS (
  SELECT wallet_address, day, volume, transactions, baseline_days,
         CASE WHEN baseline_days >= 3 THEN v END AS baseline_volume,
         CASE WHEN baseline_days >= 3 THEN t END AS baseline_transactions
  FROM counted)
SELECT *, coalesce(volume > 5 * baseline_volume OR volume * 5 < baseline_volume, false) AS volume_changed,
       coalesce(transactions > 5 * baseline_transactions OR transactions * 5 < baseline_transactions, false)
         AS transactions_changed
FROM rated"""
