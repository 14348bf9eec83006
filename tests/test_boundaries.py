"""Golden cases on both sides of every threshold, with hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from walletscope.functions.severity import alert_severity
from walletscope.operators import transactions, wallets
from walletscope.operators.profiles import wallet_profiles
from walletscope.schemas import LAKE_TRANSACTION

T0 = dt.datetime(2025, 1, 1, 12, 0)


def _tx(h, value=1.0, gas=10, to="0xb", data="0x", transfers=None, sender="0xa", status=1):
    return (h, 1, T0, sender, to, value, gas, 21000, 21000, status, data, None,
            transfers if transfers is not None else [], 0, T0)


def test_candidate_bounds_are_strict(spark):
    rows = [_tx("v10", value=10.0), _tx("v10+", value=10.000001),
            _tx("g100", gas=100_000_000_000), _tx("g100+", gas=100_000_000_001),
            _tx("d10", data="0x12345678"), _tx("d11", data="0x123456789"),
            _tx("d11-noto", data="0x123456789", to=""),
            _tx("tt", transfers=[("c", "a", "b", "1")]), _tx("nulls", data=None, transfers=None)]
    df = spark.createDataFrame(rows, LAKE_TRANSACTION)
    got = {r.hash for r in transactions.smart_money_candidates(df).collect()}
    assert got == {"v10+", "g100+", "d11", "tt"}


def _scored(spark, rows):
    return {r.from_address: r for r in wallets.score_wallets(wallets.wallet_features(
        spark.createDataFrame(rows, LAKE_TRANSACTION))).collect()}


def test_selection_bounds_are_inclusive(spark):
    # "ok75": 12 transactions, 9 successful (exactly 0.75); "nine": 9 transactions.
    rows = []
    for i in range(12):
        rows.append(_tx(f"a{i}", value=1000.0, status=1 if i < 9 else 0, sender="ok75",
                        to=f"0xr{i}"))
    for i in range(9):
        rows.append(_tx(f"b{i}", value=2000.0, sender="nine", to=f"0xr{i}"))
    scores = _scored(spark, rows)
    assert scores["ok75"].success_rate == 0.75 and scores["nine"].transaction_count == 9
    df = spark.createDataFrame([(k, 0.8, 10000.0, v.success_rate, v.transaction_count)
                                for k, v in scores.items()],
                               "from_address string, smart_money_score double, "
                               "total_volume double, success_rate double, transaction_count long")
    kept = {r.from_address for r in wallets.select_smart_wallets(df).collect()}
    assert kept == {"ok75"}


def test_profile_gates_are_strict(spark):
    rows = [_tx(f"p{i}", value=2500.0, status=1 if i < 3 else 0, sender="w") for i in range(4)]
    txs = spark.createDataFrame(rows, LAKE_TRANSACTION)
    balances = spark.createDataFrame([("w", 100.0, 1)], "address string, balance double, "
                                                        "block_number long")
    p = wallet_profiles(txs, balances).first()
    # volume exactly 10000 and success exactly 0.75 and balance exactly 100 earn nothing
    assert p.total_volume == 10000.0 and p.success_rate == 0.75
    assert p.smart_money_score == pytest.approx(0.15 * 4 / 100 + 0.1 * 1 / 50)


@pytest.mark.parametrize("kind,value,score,volume,want", [
    ("smart_money_transaction", 1000.0, 0.95, None, "HIGH"),
    ("smart_money_transaction", 1000.01, 0.0, None, "CRITICAL"),
    ("smart_money_transaction", 0.0, 0.96, None, "CRITICAL"),
    ("smart_money_transaction", 100.0, 0.8, None, "MEDIUM"),
    ("smart_money_transaction", 10.0, 0.6, None, "LOW"),
    ("smart_money_transaction", None, None, None, "LOW"),
    ("smart_money_wallet_update", None, 0.95, 100.0, "MEDIUM"),
    ("smart_money_wallet_update", None, 0.95, 500.01, "CRITICAL"),
    ("smart_money_wallet_update", None, 0.85, 100.01, "HIGH"),
    ("something_else", 5000.0, 1.0, 1e9, "LOW"),
    (None, 5000.0, 1.0, 1e9, "LOW"),
])
def test_severity_rules(spark, kind, value, score, volume, want):
    df = spark.createDataFrame([(kind, value, score, volume)],
                               "k string, v double, s double, vol double")
    got = df.select(alert_severity(F.col("k"), F.col("v"), F.col("s"), F.col("vol"))).first()[0]
    assert got == want
