"""Transaction rules, profiles and daily reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, folder
from walletscope.operators import activity, profiles, transactions
from walletscope.plans import transaction_jobs as jobs

CASES = [
    ("smart_money_candidates", jobs.smart_money_candidates, transactions.SMART_MONEY_CANDIDATES_SQL),
    ("watchlist_match", jobs.watchlist_match, transactions.WATCHLIST_MATCH_SQL),
    ("latest_wallet_balances", jobs.latest_wallet_balances, profiles.LATEST_WALLET_BALANCES_SQL),
    ("wallet_profiles", jobs.wallet_profiles, profiles.WALLET_PROFILES_SQL),
    ("watchlist_wallet_profiles", jobs.watchlist_wallet_profiles,
     profiles.WATCHLIST_WALLET_PROFILES_SQL),
    ("enrich_transactions", jobs.enrich_transactions, transactions.ENRICH_TRANSACTIONS_SQL),
    ("daily_wallet_performance", jobs.daily_wallet_performance,
     transactions.DAILY_WALLET_PERFORMANCE_SQL),
    ("wallet_behaviour_change", jobs.wallet_behaviour_change, activity.WALLET_BEHAVIOUR_CHANGE_SQL),
    ("hourly_volume_spikes", jobs.hourly_volume_spikes, activity.HOURLY_VOLUME_SPIKES_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data, name, job, sql):
    assert_same_rows(job(spark, folder(data)), duck(folder(data)), sql)


def test_hour_at_the_limit_is_no_spike(spark):
    # Made-up hours of 10, 10 and then 30 or 31 ETH.
    for last, spike in ((30.0, False), (31.0, True)):
        txs = spark.createDataFrame([(f"2025-01-0{d} 05:10:00", v) for d, v in ((1, 10.0), (2, 10.0), (3, last))],
                                    "t string, value double").selectExpr("timestamp(t) AS block_timestamp", "value")
        rows = activity.hourly_volume_spikes(txs).orderBy("hour").collect()
        assert [r.volume_spike for r in rows] == [False, False, spike]
        assert [r.baseline_hours for r in rows] == [0, 1, 2] and rows[0].baseline_volume is None


def test_wallet_day_at_the_limit_is_no_change(spark):
    # A made-up wallet with these transactions on successive active days.
    daily = spark.createDataFrame([("0xw", d, 1.0 * n, n) for d, n in enumerate((2, 2, 2, 10, 11, 40))],
                                  "wallet_address string, d int, daily_volume double, daily_transactions int"
                                  ).selectExpr("*", "date_add(date'2025-01-01', d) AS date_recorded")
    rows = activity.wallet_behaviour_change(daily).orderBy("day").collect()
    assert [r.transactions_changed for r in rows] == [False] * 5 + [True]
    assert [r.baseline_transactions for r in rows][:4] == [None, None, None, 2.0]
