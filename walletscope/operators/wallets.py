"""Per-wallet batch analytics: statistics, bursts, features, scores, selection.

All functions take the de-duplicated transactions (see ``operators.dedup``)
and return one row per sender. Every per-sender aggregate is a hash
aggregate with a partial (map-side) step, so a wallet holding a large share
of all transactions is summed inside each task before anything is shuffled.
Distinct counts are planned by Catalyst as an expand over (sender, value)
keys, which spreads a hot sender across tasks as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.functions.scores import batch_score_components, batch_wallet_score, ratio
from walletscope.operators.percentiles import approx_percentile, exact_percentile
from walletscope.operators.ranking import global_row_number

STATISTICS_COLUMNS = [
    "from_address", "transaction_count", "total_volume", "avg_transaction_value",
    "avg_gas_price", "successful_transactions", "unique_recipients", "unique_contracts",
    "first_transaction", "last_transaction", "value_volatility", "gas_price_90th",
    "high_gas_transactions",
]

FEATURE_COLUMNS = STATISTICS_COLUMNS + [
    "potential_sandwich_attacks", "success_rate", "activity_days", "transactions_per_day",
    "gas_efficiency", "recipient_diversity", "contract_interaction_rate", "mev_score",
]

SCORE_COMPONENTS = ["volume_score", "success_score", "activity_score", "gas_efficiency_score",
                    "diversification_score", "mev_score_normalized"]


def wallet_statistics(txs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-sender counts, volume, means, distinct recipients and contracts,
    time range, volatility, exact 90th-percentile gas price and high-gas count.

    ``unique_recipients`` counts distinct non-null ``to_address`` (the empty
    string of a contract creation is one recipient); failed transactions count
    towards volume.
    """
    txs = with_sender(txs)
    base = _base_statistics(txs, settings)
    p90 = exact_percentile(txs, "from_address", "gas_price", 9, 10, "gas_price_90th")
    return merge_by_sender([base, p90]).select(*STATISTICS_COLUMNS)


def with_sender(txs: DataFrame) -> DataFrame:
    """Rows with a sender. Every per-wallet branch starts from this filter, so
    the filters Catalyst infers for joins on the sender add nothing new and
    all branches keep sharing one scan and one de-duplication."""
    return txs.where(F.col("from_address").isNotNull())


def _base_statistics(txs: DataFrame, settings: Settings) -> DataFrame:
    return txs.groupBy("from_address").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("value").alias("total_volume"),
        F.avg("value").alias("avg_transaction_value"),
        F.avg("gas_price").alias("avg_gas_price"),
        F.count_if(F.col("status") == 1).alias("successful_transactions"),
        F.count_distinct("to_address").alias("unique_recipients"),
        F.count_distinct("contract_address").alias("unique_contracts"),
        F.min("block_timestamp").alias("first_transaction"),
        F.max("block_timestamp").alias("last_transaction"),
        F.stddev_samp("value").alias("value_volatility"),
        F.count_if(F.col("gas_price") > F.lit(settings.high_gas_price_wei))
        .alias("high_gas_transactions"),
    )


def merge_by_sender(parts: list[DataFrame], summed: tuple[str, ...] = ()) -> DataFrame:
    """Combine per-sender frames that hold disjoint columns into one row per sender.

    A union followed by one aggregate replaces a chain of joins: a part is
    one row per sender, so the aggregate only moves those rows, and no
    join-inferred filter is pushed into the parts -- which keeps their common
    input subtree identical, so the lake is scanned and de-duplicated once.
    Only a part with ``summed`` columns may have several rows for a sender.
    """
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    columns = [c for c in merged.columns if c != "from_address"]
    return merged.groupBy("from_address").agg(
        *[(F.sum(c) if c in summed else F.max(c)).alias(c) for c in columns])


def hourly_bursts(txs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The sender of every (clock hour, recipient) group that holds more than
    ``burst_min_transactions`` of its transactions, once for each such group.
    A null recipient is a group of its own."""
    groups = (txs.groupBy("from_address",
                          F.date_trunc("hour", "block_timestamp").alias("hour"),
                          "to_address")
              .agg(F.count(F.lit(1)).alias("n")))
    return groups.where(F.col("n") > F.lit(settings.burst_min_transactions)).select("from_address")


def hourly_burst_counts(txs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per sender, its number of ``hourly_bursts``. Senders without a burst get no row."""
    return (hourly_bursts(txs, settings).groupBy("from_address")
            .agg(F.count(F.lit(1)).alias("potential_sandwich_attacks")))


def wallet_ratios() -> dict[str, Column]:
    """Columns that follow from a wallet's statistics and its burst count."""
    n = F.col("transaction_count")
    bursts = F.coalesce("potential_sandwich_attacks", F.lit(0))
    days = F.datediff(F.to_date("last_transaction"), F.to_date("first_transaction"))
    return {
        "potential_sandwich_attacks": bursts.cast("bigint"),
        "success_rate": ratio(F.col("successful_transactions"), n),
        "activity_days": days.cast("int"),
        "transactions_per_day": ratio(n, F.greatest(days, F.lit(1))),
        "gas_efficiency": ratio(F.col("avg_gas_price"), F.col("gas_price_90th")),
        "recipient_diversity": ratio(F.col("unique_recipients"), n),
        "contract_interaction_rate": ratio(F.col("unique_contracts"), n),
        "mev_score": ratio(F.col("high_gas_transactions") * F.lit(0.6) + bursts * F.lit(0.4), n),
    }


def _with_ratios(df: DataFrame) -> DataFrame:
    return df.select(*STATISTICS_COLUMNS, *[c.alias(name) for name, c in wallet_ratios().items()])


def wallet_features(txs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Statistics, bursts and ratios (incl. the MEV score) per sender.

    Statistics, percentile and bursts read the same de-duplicated input and are
    merged in a single aggregate. It also counts the bursts: if all three came
    counted, and so partitioned, by sender, Spark would merge them where they are,
    in a task for every shuffle partition, however few wallets there are.
    """
    txs = with_sender(txs)
    base = _base_statistics(txs, settings).withColumn("_has_stats", F.lit(True))
    p90 = exact_percentile(txs, "from_address", "gas_price", 9, 10, "gas_price_90th")
    bursts = hourly_bursts(txs, settings).withColumn("potential_sandwich_attacks", F.lit(1))
    merged = merge_by_sender([base, p90, bursts], summed=("potential_sandwich_attacks",))
    return _with_ratios(merged.where(F.col("_has_stats")))


def score_wallets(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Append the six score components and the batch smart-money score."""
    c = batch_score_components(
        F.col("total_volume"), F.col("success_rate"), F.col("transactions_per_day"),
        F.col("gas_efficiency"), F.col("unique_recipients"), F.col("unique_contracts"),
        F.col("mev_score"), settings)
    return (features.withColumns(c)
            .withColumn("smart_money_score", batch_wallet_score({k: F.col(k) for k in c})))


def wallet_scores(txs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    scored = score_wallets(wallet_features(txs, settings), settings)
    return scored.select(
        "from_address", *SCORE_COMPONENTS, "smart_money_score", "total_volume", "success_rate",
        "avg_gas_price", "transaction_count", "unique_recipients", "unique_contracts")


def selection_predicate(settings: Settings = DEFAULTS, threshold: float | None = None):
    t = settings.smart_money_threshold if threshold is None else threshold
    return ((F.col("smart_money_score") >= F.lit(t))
            & (F.col("total_volume") >= F.lit(settings.min_transaction_volume))
            & (F.col("success_rate") >= F.lit(settings.min_success_rate))
            & (F.col("transaction_count") >= F.lit(settings.min_transaction_count)))


def select_smart_wallets(scores: DataFrame, settings: Settings = DEFAULTS,
                         threshold: float | None = None) -> DataFrame:
    """Wallets at or above every threshold (all bounds inclusive)."""
    return scores.where(selection_predicate(settings, threshold))


def rank_wallets(selected: DataFrame) -> DataFrame:
    """rank = 1 for the highest score, ties by address ascending, gap-free."""
    return global_row_number(
        selected, [F.col("smart_money_score").desc(), F.col("from_address").asc()], "rank")


def run_summary(scores: DataFrame, settings: Settings = DEFAULTS,
                threshold: float | None = None) -> DataFrame:
    """Exactly one row: wallets scored, wallets selected and their ratio."""
    summary = scores.agg(
        F.count(F.lit(1)).alias("total_wallets"),
        F.count_if(selection_predicate(settings, threshold)).alias("smart_money_wallets"))
    return summary.withColumn(
        "smart_money_ratio",
        F.coalesce(ratio(F.col("smart_money_wallets"), F.col("total_wallets")), F.lit(0.0)))


def approx_wallet_gas_percentile(txs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 90th-percentile gas price per sender (rank error about
    n/accuracy), one of the sender's own gas prices."""
    return approx_percentile(txs, "from_address", "gas_price", 0.9,
                             "gas_price_90th_approx", accuracy)


def approx_unique_recipients(txs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct recipients per sender.

    The estimate is clamped to [1, number of non-null recipients] when a
    recipient exists, so it never exceeds the transaction count.
    """
    agg = txs.groupBy("from_address").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count("to_address").alias("_with_recipient"),
        F.approx_count_distinct("to_address", rsd).alias("_estimate"))
    est = F.when(F.col("_with_recipient") == 0, F.lit(0)).otherwise(
        F.least(F.greatest(F.col("_estimate"), F.lit(1)), F.col("_with_recipient")))
    return agg.select(
        "from_address", "transaction_count",
        est.cast("bigint").alias("unique_recipients_approx"),
        ratio(est, F.col("transaction_count")).alias("recipient_diversity_approx"))


# ----------------------------------------------------------------- oracle SQL
# DuckDB statements stating what the wallet queries return, over views named
# after the tables. Used by the test-suite to check the Spark plans.

DISTINCT_TXS = "distinct_txs AS (SELECT DISTINCT ON (hash) * FROM chain_txs)"

STATISTICS_CTE = f"""{DISTINCT_TXS},
gas_counts AS (
  SELECT from_address, gas_price, count(*) AS cnt FROM distinct_txs GROUP BY ALL),
gas_ranked AS (
  SELECT from_address, gas_price,
         sum(cnt) OVER (PARTITION BY from_address ORDER BY gas_price) AS cum,
         sum(cnt) OVER (PARTITION BY from_address) AS n
  FROM gas_counts),
gas_p90 AS (
  SELECT from_address, min(gas_price) AS gas_price_90th
  FROM gas_ranked WHERE cum * 10 >= n * 9 GROUP BY from_address),
stats AS (
  SELECT d.from_address,
         count(*) AS transaction_count,
         sum(value) AS total_volume,
         avg(value) AS avg_transaction_value,
         avg(gas_price) AS avg_gas_price,
         count(*) FILTER (WHERE status = 1) AS successful_transactions,
         count(DISTINCT to_address) AS unique_recipients,
         count(DISTINCT contract_address) AS unique_contracts,
         min(block_timestamp) AS first_transaction,
         max(block_timestamp) AS last_transaction,
         stddev_samp(value) AS value_volatility,
         any_value(g.gas_price_90th) AS gas_price_90th,
         count(*) FILTER (WHERE gas_price > 100000000000) AS high_gas_transactions
  FROM distinct_txs d LEFT JOIN gas_p90 g USING (from_address)
  GROUP BY d.from_address),
bursts AS (
  SELECT from_address, count(*) AS potential_sandwich_attacks FROM (
    SELECT from_address, date_trunc('hour', block_timestamp) AS h, to_address, count(*) AS n
    FROM distinct_txs GROUP BY ALL) WHERE n > 5 GROUP BY from_address),
features AS (
  SELECT s.*,
         coalesce(b.potential_sandwich_attacks, 0)::BIGINT AS potential_sandwich_attacks,
         successful_transactions::DOUBLE / transaction_count AS success_rate,
         (last_transaction::DATE - first_transaction::DATE)::INTEGER AS activity_days,
         transaction_count::DOUBLE
           / greatest(last_transaction::DATE - first_transaction::DATE, 1) AS transactions_per_day,
         avg_gas_price / nullif(gas_price_90th, 0)::DOUBLE AS gas_efficiency,
         unique_recipients::DOUBLE / transaction_count AS recipient_diversity,
         unique_contracts::DOUBLE / transaction_count AS contract_interaction_rate,
         (high_gas_transactions * 0.6e0 + coalesce(b.potential_sandwich_attacks, 0) * 0.4e0)
           / transaction_count AS mev_score
  FROM stats s LEFT JOIN bursts b USING (from_address)),
scored AS (
  SELECT *,
         least(total_volume / 10000e0, 1e0) AS volume_score,
         success_rate AS success_score,
         least(transactions_per_day / 10e0, 1e0) AS activity_score,
         coalesce(greatest(0e0, least(2e0 - gas_efficiency, 1e0)), 1e0) AS gas_efficiency_score,
         least((unique_recipients + unique_contracts) / 50e0, 1e0) AS diversification_score,
         least(mev_score * 5e0, 1e0) AS mev_score_normalized
  FROM features),
scores AS (
  SELECT *,
         0.25e0 * volume_score + 0.20e0 * success_score + 0.15e0 * activity_score
         + 0.15e0 * gas_efficiency_score + 0.10e0 * diversification_score
         + 0.15e0 * mev_score_normalized AS smart_money_score
  FROM scored),
selected AS (
  SELECT * FROM scores
  WHERE smart_money_score >= 0.8e0 AND total_volume >= 10000e0
    AND success_rate >= 0.75e0 AND transaction_count >= 10)"""

WALLET_STATISTICS_SQL = f"""WITH {STATISTICS_CTE}
SELECT from_address, transaction_count, total_volume, avg_transaction_value, avg_gas_price,
       successful_transactions, unique_recipients, unique_contracts, first_transaction,
       last_transaction, value_volatility, gas_price_90th, high_gas_transactions
FROM stats"""

HOURLY_BURST_COUNTS_SQL = f"""WITH {STATISTICS_CTE}
SELECT from_address, potential_sandwich_attacks FROM bursts"""

WALLET_FEATURES_SQL = f"""WITH {STATISTICS_CTE}
SELECT {", ".join(FEATURE_COLUMNS)} FROM features"""

WALLET_SCORES_SQL = f"""WITH {STATISTICS_CTE}
SELECT from_address, {", ".join(SCORE_COMPONENTS)}, smart_money_score, total_volume,
       success_rate, avg_gas_price, transaction_count, unique_recipients, unique_contracts
FROM scores"""

SMART_WALLET_SELECTION_SQL = f"""WITH {STATISTICS_CTE}
SELECT from_address, smart_money_score, total_volume, success_rate, transaction_count
FROM selected"""

WALLET_RANK_SQL = f"""WITH {STATISTICS_CTE}
SELECT from_address, smart_money_score,
       (row_number() OVER (ORDER BY smart_money_score DESC, from_address))::INTEGER AS rank
FROM selected"""

RUN_SUMMARY_SQL = f"""WITH {STATISTICS_CTE}
SELECT count(*) AS total_wallets,
       count(*) FILTER (WHERE smart_money_score >= 0.8e0 AND total_volume >= 10000e0
                         AND success_rate >= 0.75e0 AND transaction_count >= 10)
         AS smart_money_wallets,
       coalesce(smart_money_wallets::DOUBLE / nullif(count(*), 0), 0e0) AS smart_money_ratio
FROM scores"""
