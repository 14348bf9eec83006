"""Transaction-level reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscope.config import DEFAULTS, Settings
from walletscope.operators import activity, profiles, token_trades, transactions, wallets
from walletscope.operators.dedup import WALLET_COLUMNS, distinct_transactions
from walletscope.sources import tables


def smart_money_candidates(spark: SparkSession, folder: str,
                           settings: Settings = DEFAULTS) -> DataFrame:
    """Lake transactions meeting the candidate rule, with its four conditions.
    Copies are removed after the rule, so calldata is never shuffled."""
    return transactions.smart_money_candidates(tables.chain_txs(spark, folder), settings).distinct()


def watchlist_match(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Lake transactions from watched senders or meeting the candidate rule.
    Copies are removed after the rule, so calldata is never shuffled."""
    return transactions.watchlist_match(
        tables.chain_txs(spark, folder), tables.watch_wallets(spark, folder), settings).distinct()


def latest_wallet_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Current balance per lower-cased address."""
    return profiles.latest_wallet_balances(tables.wallet_balances(spark, folder))


def wallet_profiles(spark: SparkSession, folder: str, addresses: list[str] | None = None,
                    settings: Settings = DEFAULTS) -> DataFrame:
    """Profile and profile score of every sender (or of ``addresses``)."""
    txs = distinct_transactions(tables.chain_txs(spark, folder))
    return profiles.wallet_profiles(txs, latest_wallet_balances(spark, folder), addresses, settings)


def watchlist_wallet_profiles(spark: SparkSession, folder: str,
                              settings: Settings = DEFAULTS) -> DataFrame:
    """Profiles of the watched wallets that transacted."""
    return profiles.watchlist_wallet_profiles(
        wallet_profiles(spark, folder, settings=settings), tables.watch_wallets(spark, folder))


def enrich_transactions(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each lake transaction with fee, sender score and selection and risk flags."""
    txs = wallets.with_sender(distinct_transactions(tables.chain_txs(spark, folder), WALLET_COLUMNS))
    scores = wallets.score_wallets(wallets.wallet_features(txs, settings), settings)
    return transactions.enrich_transactions(
        txs, scores, latest_wallet_balances(spark, folder), settings)


def daily_wallet_performance(spark: SparkSession, folder: str,
                             settings: Settings = DEFAULTS) -> DataFrame:
    """Per wallet and day: volume, count, success share, gas spent, bursts."""
    txs = distinct_transactions(tables.chain_txs(spark, folder))
    return transactions.daily_wallet_performance(txs, settings)


def wallet_behaviour_change(spark: SparkSession, folder: str, factor: float = 5) -> DataFrame:
    """Wallet days that depart strongly from the wallet's own days before."""
    return activity.wallet_behaviour_change(daily_wallet_performance(spark, folder), factor)


def hourly_volume_spikes(spark: SparkSession, folder: str, factor: float = 3) -> DataFrame:
    """Clock hours against the trailing day of landed hours."""
    txs = distinct_transactions(tables.chain_txs(spark, folder), ("hash", "block_timestamp", "value"))
    return activity.hourly_volume_spikes(txs, factor)


def sandwich_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """Token purchases enclosed in one block by another sender's purchase and sale."""
    return token_trades.sandwich_attacks(tables.chain_txs(spark, folder))


def arbitrage_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Token trades that leave the sender with more of some token and less of none."""
    return token_trades.arbitrage_trades(tables.chain_txs(spark, folder))


def smart_money_token_flows(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Tokens that smart-money wallets take in and give away, per day."""
    return token_trades.smart_money_token_flows(
        tables.chain_txs(spark, folder), tables.wallet_registry(spark, folder), threshold)
