"""Physical plans: filters and column pruning reach the Parquet scan, the
per-wallet aggregates share one scan, and stateless paths stay in the JVM."""

from __future__ import annotations

import datetime as dt

from conftest import folder
from walletscope.operators.percentiles import exact_percentile
from walletscope.plans import stream_jobs, transaction_jobs, wallet_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_filters_are_pushed_to_the_scan(spark):
    df = wallet_jobs.time_range_scan(spark, folder("sf0.001"), start=dt.datetime(2025, 3, 10),
                                     end=dt.datetime(2025, 3, 12))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(block_timestamp), GreaterThanOrEqual(block_timestamp" in plan


def test_profile_address_filter_is_pushed_and_columns_pruned(spark):
    df = transaction_jobs.wallet_profiles(spark, folder("sf0.001"), addresses=["0xabc"])
    plan = _plan(df)
    assert "In(from_address, [0xabc])" in plan or "EqualTo(from_address,0xabc)" in plan
    scan = [line for line in plan.splitlines() if "chain_txs" in line][0]
    assert "input_data" not in scan and "token_transfers" not in scan


def test_wallet_aggregates_scan_the_lake_once(spark):
    df = wallet_jobs.wallet_features(spark, folder("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert plan.count("ReusedExchange") >= 2


def test_percentile_never_broadcasts_the_rows(spark):
    """There are many rows to a key, so they would all pass through the driver."""
    rows = spark.range(1000).selectExpr("id % 3 AS k", "id AS v").repartition(4)
    df = exact_percentile(rows, "k", "v", 9, 10, "p")
    assert {r.k: r.p for r in df.collect()} == {0: 900, 1: 898, 2: 899}
    assert "BroadcastExchange" not in _plan(df)


def test_stateless_paths_have_no_python(spark):
    for df in (wallet_jobs.wallet_scores(spark, folder("sf0.001")),
               stream_jobs.transaction_flags_score(spark, folder("sf0.001")),
               stream_jobs.running_wallet_state(spark, folder("sf0.001")),
               transaction_jobs.enrich_transactions(spark, folder("sf0.001"))):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_block_summary_runs_without_python(spark):
    from walletscope.plans import ingest_jobs
    plan = _plan(ingest_jobs.block_summary(spark, folder("sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_time_range_scan_prunes_lake_partitions(spark, tmp_path):
    import datetime as dt

    from walletscope.plans import ingest_jobs
    from walletscope.sources import lake
    path = str(tmp_path / "lake")
    ingest_jobs.ingest_landed_blocks(spark, folder("sf0.001"), path)
    scanned = lake.time_range_scan(spark.read.parquet(path), start=dt.datetime(2025, 3, 10),
                                   end=dt.date(2025, 3, 12))
    plan = _plan(scanned)
    assert "PartitionFilters: [isnotnull(block_date" in plan
    assert "block_date#" in plan and ">= 2025-03-10" in plan


def test_calldata_is_never_shuffled(spark):
    from walletscope.plans import transaction_jobs
    for job in (transaction_jobs.smart_money_candidates, transaction_jobs.watchlist_match):
        plan = job(spark, folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.splitlines() if "Exchange" in line]
        assert exchanges and not any("input_data" in line for line in exchanges)
