"""The engine's four scores and the indicator flags, as Column expressions.

All arithmetic is in double precision and terms are added in the order
written, so results are reproducible across engines. ``least`` and
``greatest`` skip nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings


def cap(x: Column) -> Column:
    """min(x, 1)."""
    return F.least(x, F.lit(1.0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


# ---------------------------------------------------------------- transactions

def transaction_flags(value: Column, gas_price: Column, input_data: Column,
                      token_transfers: Column, settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Indicator flags of one transaction message.

    Calldata counts as contract interaction when it is neither null nor ''
    ('0x' counts); a null transfer list counts as no transfers.
    """
    return {
        "is_large_transaction": F.coalesce(value > F.lit(settings.large_value_eth), F.lit(False)),
        "is_high_gas": F.coalesce(gas_price > F.lit(settings.high_gas_price_wei), F.lit(False)),
        "has_contract_interaction": input_data.isNotNull() & (input_data != F.lit("")),
        "has_token_transfers": F.coalesce(F.size(token_transfers) > 0, F.lit(False)),
    }


def transaction_score(is_large: Column, is_high_gas: Column, has_contract: Column,
                      has_tokens: Column) -> Column:
    """cap(0.3*large + 0.2*high_gas + 0.3*contract + 0.2*tokens)."""
    def one(flag: Column) -> Column:
        return F.when(flag, F.lit(1.0)).otherwise(F.lit(0.0))
    return cap(F.lit(0.3) * one(is_large) + F.lit(0.2) * one(is_high_gas)
               + F.lit(0.3) * one(has_contract) + F.lit(0.2) * one(has_tokens))


# ---------------------------------------------------------------- batch wallet

def batch_score_components(total_volume: Column, success_rate: Column,
                           transactions_per_day: Column, gas_efficiency: Column,
                           unique_recipients: Column, unique_contracts: Column,
                           mev_score: Column, settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Six components of the batch wallet score, each in [0, 1]."""
    return {
        "volume_score": cap(total_volume / F.lit(settings.min_transaction_volume)),
        "success_score": success_rate,
        "activity_score": cap(transactions_per_day / F.lit(10.0)),
        "gas_efficiency_score": F.coalesce(
            F.greatest(F.lit(0.0), cap(F.lit(2.0) - gas_efficiency)), F.lit(1.0)),
        "diversification_score": cap((unique_recipients + unique_contracts).cast("double") / F.lit(50.0)),
        "mev_score_normalized": cap(mev_score * F.lit(5.0)),
    }


def batch_wallet_score(c: dict[str, Column]) -> Column:
    """0.25 volume + 0.20 success + 0.15 activity + 0.15 gas + 0.10 diversity + 0.15 mev."""
    return (F.lit(0.25) * c["volume_score"] + F.lit(0.20) * c["success_score"]
            + F.lit(0.15) * c["activity_score"] + F.lit(0.15) * c["gas_efficiency_score"]
            + F.lit(0.10) * c["diversification_score"] + F.lit(0.15) * c["mev_score_normalized"])


# ---------------------------------------------------------------- profile

def profile_score(total_volume: Column, success_rate: Column, balance: Column,
                  transaction_count: Column, unique_contracts: Column,
                  settings: Settings = DEFAULTS) -> Column:
    """Profile score: three gated terms (volume, success, balance) and two
    ungated ones (activity, contracts), capped at 1."""
    a = F.when(total_volume > F.lit(settings.min_transaction_volume),
               F.lit(0.3) * cap(total_volume / F.lit(10000.0))).otherwise(F.lit(0.0))
    b = F.when(success_rate > F.lit(settings.min_success_rate),
               F.lit(0.25) * success_rate).otherwise(F.lit(0.0))
    c = F.when(balance > F.lit(settings.min_wallet_balance),
               F.lit(0.2) * cap(balance / F.lit(1000.0))).otherwise(F.lit(0.0))
    d = F.lit(0.15) * cap(transaction_count.cast("double") / F.lit(100.0))
    e = F.lit(0.1) * cap(unique_contracts.cast("double") / F.lit(50.0))
    return cap(a + b + c + d + e)


# ---------------------------------------------------------------- running wallet

def running_wallet_score(total_volume, successful, count, unique_recipients, high_gas, cap=cap):
    """0.3 cap(volume/1000) + 0.25 success + 0.2 cap(n/100) + 0.15 cap(recipients/50)
    + 0.1 cap(high_gas/n). Takes columns, or plain numbers with a ``cap`` for those."""
    return (0.3 * cap(total_volume / 1000.0) + 0.25 * (successful / count) + 0.2 * cap(count / 100.0)
            + 0.15 * cap(unique_recipients / 50.0) + 0.1 * cap(high_gas / count))


def confidence_band(score: Column) -> Column:
    """'Very High' at >= 0.9, 'High' at >= 0.8, 'Medium' at >= 0.7, else 'Low'."""
    return (F.when(score >= F.lit(0.9), F.lit("Very High"))
            .when(score >= F.lit(0.8), F.lit("High"))
            .when(score >= F.lit(0.7), F.lit("Medium"))
            .otherwise(F.lit("Low")))
