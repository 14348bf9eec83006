"""Per-transaction rules over the lake: the candidate predicate, watch-list
matching, fee and risk flags, and per-wallet daily performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.functions.hexcodec import wei_to_eth_exact
from walletscope.operators.watchlist import normalized_watchlist

CANDIDATE_FLAGS = ["is_large", "is_high_gas", "is_contract_call", "has_token_transfers"]


def candidate_flags(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """The four smart-money candidate conditions, null-safe (null -> false).

    Bounds are strict: value exactly 10 ETH, gas exactly 100 gwei or calldata
    of exactly 10 characters do not qualify.
    """
    to = F.col("to_address")
    return {
        "is_large": F.coalesce(F.col("value") > F.lit(settings.large_value_eth), F.lit(False)),
        "is_high_gas": F.coalesce(F.col("gas_price") > F.lit(settings.high_gas_price_wei),
                                  F.lit(False)),
        "is_contract_call": F.coalesce(
            to.isNotNull() & (to != F.lit("")) & (F.length("input_data") > F.lit(10)), F.lit(False)),
        "has_token_transfers": F.coalesce(F.size("token_transfers") >= F.lit(1), F.lit(False)),
    }


def is_candidate(settings: Settings = DEFAULTS) -> Column:
    flags = candidate_flags(settings)
    return flags["is_large"] | flags["is_high_gas"] | flags["is_contract_call"] \
        | flags["has_token_transfers"]


def smart_money_candidates(txs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per candidate transaction with the four conditions."""
    return (txs.withColumns(candidate_flags(settings))
            .where(F.col("is_large") | F.col("is_high_gas") | F.col("is_contract_call")
                   | F.col("has_token_transfers"))
            .select("hash", "from_address", "block_number", *CANDIDATE_FLAGS))


def watchlist_match(txs: DataFrame, watch: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Transactions whose sender is watched or that are candidates, each once.

    No join hint: Spark broadcasts the watch list while it is below the
    session's broadcast threshold, and shuffles both sides beyond it.
    """
    watched = (normalized_watchlist(watch).select(F.col("address").alias("_watched"))
               .withColumn("is_watched", F.lit(True)))
    rated = txs.select("hash", "from_address", is_candidate(settings).alias("is_candidate"))
    joined = rated.join(watched, F.lower("from_address") == F.col("_watched"), "left")
    return (joined.select("hash", "from_address",
                          F.coalesce("is_watched", F.lit(False)).alias("is_watched"), "is_candidate")
            .where(F.col("is_watched") | F.col("is_candidate")))


def fee_eth(gas_used: Column, gas_price: Column) -> Column:
    """gas_used * gas_price / 1e18 in double precision (no long overflow)."""
    return gas_used.cast("double") * gas_price.cast("double") / F.lit(1e18)


def fee_wei(gas_used: Column, gas_price: Column) -> Column:
    """gas_used * gas_price in wei as an exact decimal(38,0) (no long overflow).
    Sums of it stay exact; convert a sum to ETH once with ``wei_to_eth_exact``."""
    return (gas_used.cast("decimal(20,0)") * gas_price.cast("decimal(20,0)")).cast("decimal(38,0)")


def enrich_transactions(txs: DataFrame, scores: DataFrame, balances: DataFrame,
                        settings: Settings = DEFAULTS) -> DataFrame:
    """Each transaction with its fee, the sender's batch score and selection,
    and whale (by current balance), large-value and unusual-gas flags.

    Scores and balances are first combined into one per-wallet table (both
    sides one row per wallet), so the lake is shuffled once, for a single
    join by sender. A hot sender is a skewed key on the lake side, which
    adaptive execution splits (``spark.sql.adaptive.skewJoin.enabled``)
    while replicating its one wallet row.
    """
    from walletscope.operators.wallets import selection_predicate
    bal = balances.select(F.col("address").alias("_addr"), F.col("balance").alias("_balance"))
    wallet = (scores.select("from_address", F.col("smart_money_score").alias("sender_score"),
                            selection_predicate(settings).alias("_selected"))
              .join(bal, F.lower(F.col("from_address")) == F.col("_addr"), "left")
              .drop("_addr"))
    out = txs.join(wallet, "from_address", "left")
    return out.select(
        "hash", "from_address", "value",
        fee_eth(F.col("gas_used"), F.col("gas_price")).alias("transaction_fee"),
        "sender_score",
        F.coalesce("_selected", F.lit(False)).alias("is_smart_money"),
        (F.coalesce("_balance", F.lit(0.0)) >= F.lit(settings.whale_balance_eth)).alias("is_whale"),
        F.coalesce(F.col("value") > F.lit(settings.enrich_large_value_eth), F.lit(False))
        .alias("is_large"),
        F.coalesce(F.col("gas_price") > F.lit(settings.unusual_gas_price_wei), F.lit(False))
        .alias("is_unusual_gas"))


def daily_wallet_performance(txs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per sender and UTC day: volume, count, success share, exact gas spent
    in ETH, and burst groups whose clock hour falls on that day. Gas is
    summed in wei as an exact decimal and turned into ETH once per group."""
    day = F.to_date("block_timestamp")
    daily = txs.groupBy("from_address", day.alias("date_recorded")).agg(
        F.sum("value").alias("daily_volume"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("status") == 1).alias("_ok"),
        F.sum(fee_wei(F.col("gas_used"), F.col("gas_price"))).alias("_gas_wei"))
    bursts = (txs.groupBy("from_address", F.date_trunc("hour", "block_timestamp").alias("_hour"),
                          "to_address")
              .agg(F.count(F.lit(1)).alias("_k"))
              .where(F.col("_k") > F.lit(settings.burst_min_transactions))
              .groupBy("from_address", F.to_date("_hour").alias("date_recorded"))
              .agg(F.count(F.lit(1)).alias("_bursts")))
    merged = (daily.withColumn("_has_day", F.lit(True))
              .unionByName(bursts, allowMissingColumns=True)
              .groupBy("from_address", "date_recorded")
              .agg(*[F.max(c).alias(c) for c in ["_has_day", "daily_volume", "_n", "_ok",
                                                  "_gas_wei", "_bursts"]])
              .where(F.col("_has_day")))
    return merged.select(
        F.col("from_address").alias("wallet_address"), "date_recorded", "daily_volume",
        F.col("_n").cast("int").alias("daily_transactions"),
        (F.col("_ok") / F.col("_n")).alias("daily_success_rate"),
        wei_to_eth_exact(F.col("_gas_wei").cast("string")).alias("daily_gas_spent"),
        F.coalesce("_bursts", F.lit(0)).cast("int").alias("daily_mev_opportunities"))


# ----------------------------------------------------------------- oracle SQL

SMART_MONEY_CANDIDATES_SQL = """
WITH t AS (SELECT DISTINCT ON (hash) * FROM chain_txs),
f AS (
  SELECT hash, from_address, block_number,
         coalesce(value > 10, false) AS is_large,
         coalesce(gas_price > 100000000000, false) AS is_high_gas,
         coalesce(to_address IS NOT NULL AND to_address <> '' AND length(input_data) > 10, false)
           AS is_contract_call,
         coalesce(len(token_transfers) >= 1, false) AS has_token_transfers
  FROM t)
SELECT * FROM f WHERE is_large OR is_high_gas OR is_contract_call OR has_token_transfers"""

WATCHLIST_MATCH_SQL = """
WITH t AS (SELECT DISTINCT ON (hash) * FROM chain_txs),
w AS (SELECT DISTINCT lower(trim(address, E' \\t\\n\\r')) AS address FROM watch_wallets),
f AS (
  SELECT hash, from_address,
         (lower(from_address) IN (SELECT address FROM w)) AS is_watched,
         coalesce(value > 10, false) OR coalesce(gas_price > 100000000000, false)
         OR coalesce(to_address IS NOT NULL AND to_address <> '' AND length(input_data) > 10, false)
         OR coalesce(len(token_transfers) >= 1, false) AS is_candidate
  FROM t)
SELECT * FROM f WHERE is_watched OR is_candidate"""

DAILY_WALLET_PERFORMANCE_SQL = """
WITH t AS (SELECT DISTINCT ON (hash) * FROM chain_txs),
d AS (
  SELECT from_address AS wallet_address, block_timestamp::DATE AS date_recorded,
         sum(value) AS daily_volume, count(*)::INTEGER AS daily_transactions,
         (count(*) FILTER (WHERE status = 1))::DOUBLE / count(*) AS daily_success_rate,
         sum(gas_used::HUGEINT * gas_price) AS wei
  FROM t GROUP BY ALL),
b AS (
  SELECT from_address AS wallet_address, h::DATE AS date_recorded, count(*) AS bursts FROM (
    SELECT from_address, date_trunc('hour', block_timestamp) AS h, to_address, count(*) AS n
    FROM t GROUP BY ALL) WHERE n > 5 GROUP BY ALL)
SELECT d.wallet_address, d.date_recorded, daily_volume, daily_transactions, daily_success_rate,
       ((wei // 1000000000000000000)::VARCHAR || '.'
        || lpad((wei % 1000000000000000000)::VARCHAR, 18, '0'))::DECIMAL(38,18) AS daily_gas_spent,
       coalesce(b.bursts, 0)::INTEGER AS daily_mev_opportunities
FROM d LEFT JOIN b USING (wallet_address, date_recorded)"""


def _enrich_sql() -> str:
    from walletscope.operators.profiles import LATEST_BALANCES_CTE
    from walletscope.operators.wallets import STATISTICS_CTE
    return f"""WITH {STATISTICS_CTE}, {LATEST_BALANCES_CTE}
SELECT d.hash, d.from_address, d.value,
       gas_used::DOUBLE * gas_price::DOUBLE / 1e18 AS transaction_fee,
       s.smart_money_score AS sender_score,
       coalesce(s.smart_money_score >= 0.8e0 AND s.total_volume >= 10000e0
                AND s.success_rate >= 0.75e0 AND s.transaction_count >= 10, false)
         AS is_smart_money,
       coalesce(l.balance, 0e0) >= 1000e0 AS is_whale,
       coalesce(d.value > 100e0, false) AS is_large,
       coalesce(d.gas_price > 500000000000, false) AS is_unusual_gas
FROM distinct_txs d
LEFT JOIN scores s USING (from_address)
LEFT JOIN latest l ON lower(d.from_address) = l.address"""


ENRICH_TRANSACTIONS_SQL = _enrich_sql()
