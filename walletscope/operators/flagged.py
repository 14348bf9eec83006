"""The flagged-transaction table and its daily statistics.

Flagged transactions are transaction alerts before rate limiting, with
severity and flags, one row per transaction hash. A hash that alerts more
than once (a redelivered message) keeps the copy with the smallest
(partition, offset): a partial ``min`` over a struct led by those columns, so
no hash -- however often repeated -- gathers its copies in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.functions.severity import transaction_severity

FLAGGED_COLUMNS = ["transaction_hash", "from_address", "to_address", "block_number", "gas_price",
                   "value", "smart_money_score", "alert_severity", "characteristics",
                   "block_timestamp", "processed_at"]


def publish_flagged_transactions(alerts: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """One row per alerted hash (null hashes excluded). An amount beyond the
    table's 18 whole digits has no value there; its severity is still right."""
    first = (alerts.where(F.col("transaction_hash").isNotNull())
             .groupBy("transaction_hash")
             .agg(F.min(F.struct("partition", "offset", "from_address", "to_address",
                                 "block_number", "gas_price", "value", "smart_money_score",
                                 "characteristics", "alert_time")).alias("a")))
    stamp = F.current_timestamp() if processed_at is None else processed_at
    return first.select(
        "transaction_hash", "a.from_address", "a.to_address", "a.block_number", "a.gas_price",
        F.col("a.value").try_cast("decimal(36,18)").alias("value"),
        F.col("a.smart_money_score").cast("decimal(5,4)").alias("smart_money_score"),
        transaction_severity(F.col("a.value"), F.col("a.smart_money_score")).alias("alert_severity"),
        "a.characteristics",
        F.col("a.alert_time").alias("block_timestamp"),
        stamp.cast("timestamp").alias("processed_at"))


def daily_smart_money_stats(flagged: DataFrame, approximate: bool = False,
                            rsd: float = 0.01) -> DataFrame:
    """Per UTC day of block_timestamp (a null day included), newest first:
    transactions, distinct senders (exact, or a HyperLogLog++ estimate kept
    within [0, transactions]), volume, mean score, critical and high alerts."""
    day = F.to_date("block_timestamp").alias("day")
    if approximate:
        senders = F.least(F.approx_count_distinct("from_address", rsd), F.count("from_address")) \
            .cast("bigint").alias("unique_wallets_approx")
    else:
        senders = F.count_distinct("from_address").alias("unique_wallets")
    return (flagged.groupBy(day).agg(
        F.count(F.lit(1)).alias("transactions"), senders,
        F.sum(F.col("value").cast("decimal(38,18)")).cast("decimal(38,18)").alias("total_volume"),
        F.avg(F.col("smart_money_score").cast("double")).alias("avg_score"),
        F.count_if(F.col("alert_severity") == "CRITICAL").alias("critical_alerts"),
        F.count_if(F.col("alert_severity") == "HIGH").alias("high_alerts"))
        .orderBy(F.col("day").desc_nulls_last()))


# ----------------------------------------------------------------- oracle SQL

def _flagged_sql() -> str:
    from walletscope.operators.messages import PARSED_CTE
    return f"""{PARSED_CTE},
published AS (
  SELECT transaction_hash, from_address, to_address, block_number, gas_price,
         value::DECIMAL(36,18) AS value, smart_money_score::DECIMAL(5,4) AS smart_money_score,
         CASE WHEN value > 1000 OR smart_money_score > 0.95e0 THEN 'CRITICAL'
              WHEN value > 100 OR smart_money_score > 0.8e0 THEN 'HIGH'
              WHEN value > 10 OR smart_money_score > 0.6e0 THEN 'MEDIUM'
              ELSE 'LOW' END AS alert_severity,
         characteristics, alert_time AS block_timestamp
  FROM alerts WHERE transaction_hash IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY partition, "offset") = 1)"""


FLAGGED_CTE = _flagged_sql()

# processed_at is the publication time, so the statement leaves it out.
PUBLISH_FLAGGED_TRANSACTIONS_SQL = f"WITH {FLAGGED_CTE} SELECT * FROM published"

DAILY_SMART_MONEY_STATS_SQL = f"""WITH {FLAGGED_CTE}
SELECT block_timestamp::DATE AS day, count(*) AS transactions,
       count(DISTINCT from_address) AS unique_wallets,
       sum(value)::DECIMAL(38,18) AS total_volume, avg(smart_money_score::DOUBLE) AS avg_score,
       count(*) FILTER (WHERE alert_severity = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (WHERE alert_severity = 'HIGH') AS high_alerts
FROM published GROUP BY 1 ORDER BY day DESC NULLS LAST"""
