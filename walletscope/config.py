"""Settings of the wallet engine, in one frozen dataclass.

Every job takes a ``Settings`` (or uses ``DEFAULTS``); nothing reads a global.
"Now" is never taken from the clock inside a computation: jobs that need a run
time take it as an argument.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Topic 0 of an ERC-20 Transfer(address,address,uint256) event log.
TRANSFER_EVENT_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

WEI_PER_ETH = 10**18
WEI_PER_GWEI = 10**9


@dataclass(frozen=True)
class Settings:
    # Wallet selection (batch scoring).
    min_transaction_volume: float = 10000.0
    min_success_rate: float = 0.75
    min_transaction_count: int = 10
    smart_money_threshold: float = 0.8
    # Profile score: balance gate.
    min_wallet_balance: float = 100.0
    # Transaction indicator thresholds.
    large_value_eth: float = 10.0
    high_gas_price_wei: int = 100 * WEI_PER_GWEI
    # Burst (potential sandwich) detection: more than this many transactions
    # from one sender to one recipient in one clock hour.
    burst_min_transactions: int = 5
    # Batch window: days before the run date.
    lookback_days: int = 7
    # Alert rate limit per (kind, wallet).
    alert_cooldown_seconds: int = 3600
    # Alert routing.
    chat_enabled: bool = False
    email_recipients: tuple[str, ...] = field(default_factory=tuple)
    # Data-quality checks on landed blocks.
    max_gas_price_wei: int = 1000 * WEI_PER_GWEI
    dust_value_wei: int = 10**15
    max_block_gap_seconds: int = 300
    # Enrichment flags.
    whale_balance_eth: float = 1000.0
    enrich_large_value_eth: float = 100.0
    unusual_gas_price_wei: int = 500 * WEI_PER_GWEI
    # Clustering.
    cluster_count: int = 5
    cluster_seed: int = 42
    # Training.
    training_min_transactions: int = 10
    label_min_score: float = 0.7
    test_share: float = 0.2
    split_seed: int = 42
    selected_feature_count: int = 15
    cv_folds: int = 5
    prediction_threshold: float = 0.8
    low_positive_rate: float = 0.01


DEFAULTS = Settings()
