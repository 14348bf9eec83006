"""Wallet profiles: current balances, per-sender profile and the profile score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.functions.scores import profile_score
from walletscope.operators.watchlist import normalized_watchlist

PROFILE_COLUMNS = ["address", "total_volume", "transaction_count", "success_rate", "avg_gas_price",
                   "unique_contracts", "first_seen", "last_seen", "balance", "smart_money_score"]


def latest_wallet_balances(snapshots: DataFrame) -> DataFrame:
    """Per lower-cased address, the non-null balance of the snapshot with the
    greatest block number (the greatest balance among equal block numbers).

    ``max`` over a (block_number, balance) struct is a partial aggregate, so an
    address with many snapshots never gathers them in one place.
    """
    latest = (snapshots.where(F.col("balance").isNotNull())
              .groupBy(F.lower("address").alias("address"))
              .agg(F.max(F.struct("block_number", "balance")).alias("_s")))
    return latest.select("address", F.col("_s.balance").alias("balance"),
                         F.col("_s.block_number").alias("block_number"))


def wallet_profiles(txs: DataFrame, balances: DataFrame, addresses: list[str] | None = None,
                    settings: Settings = DEFAULTS) -> DataFrame:
    """Profile of every sender (or of ``addresses`` only): volume, count,
    success share, mean gas price, distinct non-empty recipients, first and
    last seen, current balance (0 when unknown) and the profile score.

    An address filter is a plain predicate on ``from_address`` and reaches
    the Parquet scan.
    """
    if addresses is not None:
        txs = txs.where(F.col("from_address").isin(list(addresses)))
    to = F.col("to_address")
    agg = txs.groupBy(F.col("from_address").alias("address")).agg(
        F.sum("value").alias("total_volume"),
        F.count(F.lit(1)).alias("transaction_count"),
        (F.count_if(F.col("status") == 1) / F.count(F.lit(1))).alias("success_rate"),
        F.avg("gas_price").alias("avg_gas_price"),
        F.count_distinct(F.when(to != F.lit(""), to)).alias("unique_contracts"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"))
    bal = balances.select(F.col("address").alias("_addr"), F.col("balance").alias("_balance"))
    joined = agg.join(bal, F.lower(F.col("address")) == F.col("_addr"), "left") \
        .withColumn("balance", F.coalesce("_balance", F.lit(0.0)))
    return joined.withColumn(
        "smart_money_score",
        profile_score(F.col("total_volume"), F.col("success_rate"), F.col("balance"),
                      F.col("transaction_count"), F.col("unique_contracts"), settings)
    ).select(*PROFILE_COLUMNS)


def watchlist_wallet_profiles(profiles: DataFrame, watch: DataFrame) -> DataFrame:
    """Profiles of watched addresses that transacted, with the watch label."""
    watched = normalized_watchlist(watch)
    return profiles.join(watched, "address").select(
        "address", "label", *[c for c in PROFILE_COLUMNS if c != "address"])


# ----------------------------------------------------------------- oracle SQL

LATEST_BALANCES_CTE = """latest AS (
  SELECT address, arg_max(balance, (block_number, balance)) AS balance,
         max(block_number) AS block_number
  FROM (SELECT lower(address) AS address, balance, block_number FROM wallet_balances
        WHERE balance IS NOT NULL)
  GROUP BY address)"""

LATEST_WALLET_BALANCES_SQL = f"""WITH {LATEST_BALANCES_CTE}
SELECT address, balance, block_number FROM latest"""

PROFILES_CTE = f"""{LATEST_BALANCES_CTE},
t AS (SELECT DISTINCT ON (hash) * FROM chain_txs),
p AS (
  SELECT from_address AS address, sum(value) AS total_volume, count(*) AS transaction_count,
         (count(*) FILTER (WHERE status = 1))::DOUBLE / count(*) AS success_rate,
         avg(gas_price) AS avg_gas_price,
         count(DISTINCT to_address) FILTER (WHERE to_address <> '') AS unique_contracts,
         min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
  FROM t GROUP BY from_address),
pb AS (
  SELECT p.*, coalesce(l.balance, 0e0) AS balance FROM p LEFT JOIN latest l
  ON lower(p.address) = l.address),
profiles AS (
  SELECT address, total_volume, transaction_count, success_rate, avg_gas_price,
         unique_contracts, first_seen, last_seen, balance,
         least(
           CASE WHEN total_volume > 10000e0 THEN 0.3e0 * least(total_volume / 10000e0, 1e0)
                ELSE 0e0 END
           + CASE WHEN success_rate > 0.75e0 THEN 0.25e0 * success_rate ELSE 0e0 END
           + CASE WHEN balance > 100e0 THEN 0.2e0 * least(balance / 1000e0, 1e0) ELSE 0e0 END
           + 0.15e0 * least(transaction_count / 100e0, 1e0)
           + 0.1e0 * least(unique_contracts / 50e0, 1e0), 1e0) AS smart_money_score
  FROM pb)"""

WALLET_PROFILES_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"

WATCHLIST_WALLET_PROFILES_SQL = f"""WITH {PROFILES_CTE},
w AS (SELECT lower(trim(address, E' \\t\\n\\r')) AS address, min(label) AS label
      FROM watch_wallets GROUP BY 1)
SELECT p.address, w.label, p.total_volume, p.transaction_count, p.success_rate, p.avg_gas_price,
       p.unique_contracts, p.first_seen, p.last_seen, p.balance, p.smart_money_score
FROM profiles p JOIN w USING (address)"""
