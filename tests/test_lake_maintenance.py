"""The compacted lake: every transaction once, unchanged, and no shuffle to drop copies."""

from __future__ import annotations

from conftest import assert_same_rows, duck, folder, rows_of_spark

from walletscope.operators import wallets
from walletscope.plans import lake_jobs, wallet_jobs
from walletscope.sources import tables


def test_report_and_rows(spark, tmp_path):
    txs, root = tables.chain_txs(spark, folder("sf0.01")), str(tmp_path)
    assert_same_rows(lake_jobs.compact_lake(txs, root), duck(folder("sf0.01")), lake_jobs.COMPACT_TRANSACTION_LAKE_SQL)
    compacted = lake_jobs.compacted_lake(spark, root)
    assert compacted.drop("block_date").exceptAll(txs).isEmpty()
    again = lake_jobs.compact_lake(compacted.drop("block_date"), root)
    assert again.where("copies_removed != 0").isEmpty()


def test_large_dates_get_several_files(spark):
    txs = tables.chain_txs(spark, folder("sf0.001"))
    split = lake_jobs.without_copies(txs, rows_per_file=5)
    assert split.count() == split.select("hash").distinct().count() == txs.select("hash").distinct().count()


def test_wallet_jobs_need_no_shuffle_before_their_sums(spark, tmp_path):
    txs, root = tables.chain_txs(spark, folder("sf0.001")), str(tmp_path)
    lake_jobs.compact_lake(txs, root)
    counts = wallets.hourly_burst_counts(lake_jobs.compacted_lake(spark, root))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hash#" not in plan
    want = wallet_jobs.hourly_burst_counts(spark, folder("sf0.001"))
    assert sorted(rows_of_spark(counts)) == sorted(rows_of_spark(want))


def test_rows_without_a_hash_stay(spark, tmp_path):
    rows = tables.chain_txs(spark, folder("sf0.001")).limit(3)
    unknown = rows.withColumn("hash", rows["hash"].substr(100, 1)).selectExpr("* except (hash)", "nullif(hash, '') hash")
    assert lake_jobs.without_copies(unknown).count() == 3
