"""Batch wallet analytics against their DuckDB statements, plus hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, folder
from walletscope.config import Settings
from walletscope.operators import wallets
from walletscope.plans import wallet_jobs
from walletscope.schemas import LAKE_TRANSACTION

CASES = [
    ("wallet_statistics", wallet_jobs.wallet_statistics, wallets.WALLET_STATISTICS_SQL),
    ("hourly_burst_counts", wallet_jobs.hourly_burst_counts, wallets.HOURLY_BURST_COUNTS_SQL),
    ("wallet_features", wallet_jobs.wallet_features, wallets.WALLET_FEATURES_SQL),
    ("wallet_scores", wallet_jobs.wallet_scores, wallets.WALLET_SCORES_SQL),
    ("smart_wallet_selection", wallet_jobs.smart_wallet_selection, wallets.SMART_WALLET_SELECTION_SQL),
    ("wallet_rank", wallet_jobs.wallet_rank, wallets.WALLET_RANK_SQL),
    ("run_summary", wallet_jobs.run_summary, wallets.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data, name, job, sql):
    assert_same_rows(job(spark, folder(data)), duck(folder(data)), sql)


def _tx(h, sender, ts, to="0xb", value=1.0, gas=10, status=1, contract=None):
    return (h, 1, ts, sender, to, value, gas, 21000, 21000, status, "0x", contract, [], 0, ts)


def test_percentile_and_bursts_by_hand(spark):
    t0 = dt.datetime(2025, 1, 1, 10, 0)
    rows = [_tx(f"h{i}", "0xa", t0 + dt.timedelta(minutes=i), gas=(i + 1) * 10) for i in range(10)]
    rows.append(rows[0])  # a landed copy counts once
    # six to one recipient split 3 + 3 across an hour boundary: no burst
    t1 = dt.datetime(2025, 1, 1, 12, 58)
    rows += [_tx(f"s{i}", "0xs", t1 + dt.timedelta(minutes=i // 3 * 3), gas=5) for i in range(6)]
    # six in one hour: one burst; a null recipient group of six is another
    rows += [_tx(f"b{i}", "0xs", dt.datetime(2025, 1, 2, 9, i), gas=5) for i in range(6)]
    rows += [_tx(f"n{i}", "0xs", dt.datetime(2025, 1, 2, 9, i), to=None, gas=5) for i in range(6)]
    df = spark.createDataFrame(rows, LAKE_TRANSACTION)
    txs = df.dropDuplicates(["hash"])
    stats = {r.from_address: r for r in wallets.wallet_statistics(txs).collect()}
    assert stats["0xa"].transaction_count == 10
    assert stats["0xa"].gas_price_90th == 90  # 9 of 10 values are <= 90
    bursts = {r.from_address: r.potential_sandwich_attacks
              for r in wallets.hourly_burst_counts(txs).collect()}
    # ten to one recipient within one hour is also a burst
    assert bursts == {"0xs": 2, "0xa": 1}


def test_few_wallets_come_in_few_partitions(spark):
    """Not in one for every shuffle partition, even if statistics and bursts spread over them differently."""
    rows = [_tx(f"h{i}", f"0x{i % 60}", dt.datetime(2025, 1, 1 + i % 7, 9), to=f"0x{i % 2}") for i in range(1500)]
    txs = spark.createDataFrame(rows, LAKE_TRANSACTION).dropDuplicates(["hash"])
    settings = {"spark.sql.shuffle.partitions": 40, "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        features = wallets.wallet_features(txs, Settings(burst_min_transactions=1))
        assert {r.potential_sandwich_attacks for r in features.collect()} == {7}
        assert features.rdd.getNumPartitions() < 20
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_activity_days_across_midnight(spark):
    rows = [_tx("x1", "0xa", dt.datetime(2025, 1, 1, 23, 59)),
            _tx("x2", "0xa", dt.datetime(2025, 1, 2, 0, 1))]
    feats = wallets.wallet_features(spark.createDataFrame(rows, LAKE_TRANSACTION)).collect()
    assert feats[0].activity_days == 1


def test_rank_is_gap_free_and_tie_broken(spark):
    rows = [(f"0x{i:02d}", float(i % 3)) for i in range(40)]
    df = spark.createDataFrame(rows, "from_address string, smart_money_score double")
    ranked = wallets.rank_wallets(df).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 41))
    keys = [(-r.smart_money_score, r.from_address) for r in ranked]
    assert keys == sorted(keys)


def test_run_summary_on_empty_input(spark):
    empty = spark.createDataFrame([], LAKE_TRANSACTION)
    out = wallets.run_summary(wallets.wallet_scores(empty)).collect()
    assert len(out) == 1 and out[0].total_wallets == 0 and out[0].smart_money_ratio == 0.0


def test_scores_in_unit_interval(spark):
    scores = wallet_jobs.wallet_scores(spark, folder("odd"))
    bad = scores.where((F.col("smart_money_score") < 0) | (F.col("smart_money_score") > 1)).count()
    assert bad == 0


def test_approximations_within_bounds(spark):
    exact = {r.from_address: r for r in wallet_jobs.wallet_statistics(spark, folder("sf0.01")).collect()}
    approx = wallet_jobs.approx_unique_recipients(spark, folder("sf0.01")).collect()
    off = 0
    for r in approx:
        e = exact[r.from_address].unique_recipients
        assert r.unique_recipients_approx <= r.transaction_count
        if e > 0:
            assert r.unique_recipients_approx >= 1
        if not (abs(r.unique_recipients_approx - e) <= max(0.1 * e, 1 if e < 10 else 0)):
            off += 1
    assert off <= 0.01 * len(approx)
    gas = wallet_jobs.approx_wallet_gas_percentile(spark, folder("sf0.01")).collect()
    assert len(gas) == len(exact)


def test_time_range_scan_bounds(spark):
    day = dt.date(2025, 3, 10)
    df = wallet_jobs.time_range_scan(spark, folder("sf0.01"), end=day)
    mx = df.agg(F.max("block_timestamp")).collect()[0][0]
    assert mx is None or mx <= dt.datetime(2025, 3, 10)
    assert wallet_jobs.time_range_scan(spark, folder("sf0.01")).count() == \
        spark.read.parquet(folder("sf0.01") + "/chain_txs.parquet").count()


def test_missing_lake_is_empty_and_bad_schema_raises(spark, tmp_path):
    from walletscope.sources import lake
    empty = lake.load_transactions_or_empty(spark, str(tmp_path / "nothing-here"))
    assert empty.count() == 0 and empty.schema == LAKE_TRANSACTION
    bad = tmp_path / "bad"
    spark.createDataFrame([("h", "1")], "hash string, block_number string") \
        .write.parquet(str(bad))
    with pytest.raises(lake.LakeSchemaError):
        lake.load_transactions_or_empty(spark, str(bad))


@pytest.mark.parametrize("job", [wallet_jobs.time_range_scan, wallet_jobs.load_transactions_or_empty])
def test_whole_lake_matches_sql(spark, job):
    from walletscope.sources.lake import WHOLE_LAKE_SQL
    assert_same_rows(job(spark, folder("odd")), duck(folder("odd")), WHOLE_LAKE_SQL)


@pytest.mark.parametrize("accuracy", [20, 100, 2000])
def test_exact_percentile_of_any_bracket_width(spark, accuracy):
    import random

    from walletscope.operators.percentiles import exact_percentile
    rng = random.Random(11)
    rows = []
    # a hot key with near-unique values, keys with heavy ties, extremes and nulls
    rows += [("hot", rng.randrange(10**9, 10**12)) for _ in range(3000)]
    rows += [("ties", v) for v in [5] * 50 + [7] * 49 + [9]]
    rows += [("edge", v) for v in [0, -5, (1 << 63) - 1, -(1 << 63), 42]]
    rows += [("one", 17), ("nulls", None), ("nulls", 3)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.p for r in exact_percentile(df, "k", "v", 9, 10, "p", accuracy).collect()}
    for key in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == key and v is not None)
        need = -(-len(vals) * 9 // 10)
        assert got[key] == vals[need - 1], key


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1001])
def test_interpolated_percentile_matches_numpy(spark, n):
    import numpy as np

    from walletscope.operators.percentiles import interpolated_percentile
    rng = np.random.default_rng(n)
    vals = [float(x) for x in rng.integers(0, 50, size=n)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = interpolated_percentile(df, "x", 0.9, "p").first()["p"]
    if n == 0:
        assert got is None
    else:
        assert got == pytest.approx(float(np.percentile(vals, 90)), rel=1e-12)


def test_approx_gas_percentile_rank_error(spark):
    import math

    txs = spark.read.parquet(folder("sf0.1") + "/chain_txs.parquet").dropDuplicates(["hash"])
    prices = {}
    for r in txs.select("from_address", "gas_price").collect():
        prices.setdefault(r.from_address, []).append(r.gas_price)
    got = wallet_jobs.approx_wallet_gas_percentile(spark, folder("sf0.1")).collect()
    assert len(got) == len(prices)
    for r in got:
        vals = sorted(prices[r.from_address])
        n = len(vals)
        assert r.transaction_count == n and r.gas_price_90th_approx in vals
        rank = sum(1 for v in vals if v <= r.gas_price_90th_approx)
        assert abs(rank - math.ceil(0.9 * n)) <= 0.001 * n + 1


@pytest.mark.parametrize("partitions", [16, None])
def test_global_row_number_on_many_partitions(spark, partitions):
    from walletscope.operators.ranking import global_row_number
    df = spark.range(0, 200_000).select(
        (F.col("id") % 997).cast("double").alias("score"),
        F.format_string("w%06d", "id").alias("addr"))
    ranked = global_row_number(df, [F.col("score").desc(), F.col("addr")], "rank",
                               partitions=partitions)
    stats = ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert tuple(stats) == (1, 200_000, 200_000)
    top = ranked.where(F.col("rank") <= 3).orderBy("rank").collect()
    assert [r.addr for r in top] == ["w000996", "w001993", "w002990"]
