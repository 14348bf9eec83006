"""Ingest of landed blocks and receipts: DuckDB statements, a brute-force
decoder for token transfers, the lake append and the block-ingest stream."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, folder
from walletscope.config import TRANSFER_EVENT_TOPIC
from walletscope.operators import ingest
from walletscope.plans import ingest_jobs as jobs
from walletscope.schemas import RAW_BLOCK, RECEIPT
from walletscope.streaming.block_ingest import start_block_ingest

CASES = [
    ("normalize_raw_transactions", jobs.normalize_raw_transactions,
     ingest.NORMALIZE_RAW_TRANSACTIONS_SQL),
    ("validate_chain_data", jobs.validate_chain_data, ingest.VALIDATE_CHAIN_DATA_SQL),
    ("block_summary", jobs.block_summary, ingest.BLOCK_SUMMARY_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data, name, job, sql):
    assert_same_rows(job(spark, folder(data)), duck(folder(data)), sql)


def _expected_transfers(data):
    """Decode the receipt logs with plain Python, one receipt copy each."""
    seen, out = set(), {}
    for r in pq.read_table(folder(data) + "/tx_receipts.parquet").to_pylist():
        key = (r["tx_hash"], r["block_number"])
        if key in seen:
            continue
        seen.add(key)
        for i, log in enumerate(r["logs"] or []):
            topics = log["topics"] or []
            body = (log["data"] or "")[2:] if (log["data"] or "").lower().startswith("0x") \
                else (log["data"] or "")
            if len(topics) < 3 or topics[0].lower() != TRANSFER_EVENT_TOPIC:
                continue
            try:
                amount = str(int(body, 16)) if body else None
            except ValueError:
                amount = None
            if amount is None:
                continue
            out[(r["tx_hash"], i)] = (log["address"].lower(), "0x" + topics[1][-40:].lower(),
                                      "0x" + topics[2][-40:].lower(), amount)
    return out


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_token_transfers_match_brute_force(spark, data):
    got = {(r.tx_hash, r.log_index): (r.token_address, r.from_address, r.to_address, r.amount)
           for r in jobs.token_transfer_events(spark, folder(data)).collect()}
    assert got == _expected_transfers(data)


def test_ingest_attaches_receipts(spark):
    rows = jobs.ingest_landed_blocks(spark, folder("sf0.001"))
    assert rows.count() == rows.select("hash").distinct().count()
    expected = _expected_transfers("sf0.001")
    by_hash = {}
    for (h, i), t in sorted(expected.items()):
        by_hash.setdefault(h, []).append(t)
    for r in rows.collect():
        got = [(t.contract_address, t.from_address, t.to_address, t.value)
               for t in r.token_transfers]
        if r.receipt_missing:
            assert (r.gas_used, r.status, r.contract_address, got) == (0, 1, None, [])
        else:
            assert got == by_hash.get(r.hash, [])


def test_append_is_idempotent(spark, tmp_path):
    lake = str(tmp_path / "lake")
    first = jobs.ingest_landed_blocks(spark, folder("sf0.001"), lake).count()
    second = jobs.ingest_landed_blocks(spark, folder("sf0.001"), lake).count()
    assert first == second == jobs.ingest_landed_blocks(spark, folder("sf0.001")).count()
    assert "block_date" in spark.read.parquet(lake).columns


def test_stream_ingest_survives_restart(spark, tmp_path):
    # Land the blocks as several files, ingest part, stop, then resume.
    landing = tmp_path / "landing"
    blocks = spark.read.parquet(folder("sf0.01") + "/chain_blocks.parquet")
    numbers = sorted(r[0] for r in blocks.select("number").distinct().collect())
    cut = numbers[len(numbers) // 2]
    blocks.where(F.col("number") <= cut).write.parquet(str(landing / "a"))
    receipts = spark.read.parquet(folder("sf0.01") + "/tx_receipts.parquet")
    lake, cp = str(tmp_path / "lake"), str(tmp_path / "cp")
    start_block_ingest(spark, str(landing / "*"), receipts, lake, cp,
                       max_files_per_trigger=1).awaitTermination()
    blocks.where(F.col("number") > cut).write.parquet(str(landing / "b"))
    blocks.write.parquet(str(landing / "c"))  # every block lands a second time
    start_block_ingest(spark, str(landing / "*"), receipts, lake, cp,
                       max_files_per_trigger=2).awaitTermination()
    got = spark.read.parquet(lake).select(*ingest.INGESTED_COLUMNS)
    want = jobs.ingest_landed_blocks(spark, folder("sf0.01"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_stream_ingest_respects_start_after(spark, tmp_path):
    blocks = spark.read.parquet(folder("sf0.001") + "/chain_blocks.parquet")
    numbers = sorted(r[0] for r in blocks.select("number").distinct().collect())
    start_after = numbers[len(numbers) // 2]
    receipts = spark.read.parquet(folder("sf0.001") + "/tx_receipts.parquet")
    blocks.write.parquet(str(tmp_path / "landing" / "a"))
    lake = str(tmp_path / "lake")
    start_block_ingest(spark, str(tmp_path / "landing" / "*"), receipts, lake,
                       str(tmp_path / "cp"), start_after=start_after).awaitTermination()
    got = spark.read.parquet(lake).select(*ingest.INGESTED_COLUMNS)
    want = jobs.ingest_landed_blocks(spark, folder("sf0.001")).where(
        F.col("block_number") > start_after)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    from walletscope.streaming.block_ingest import high_water_mark
    assert high_water_mark(spark, lake + "_progress") == numbers[-1]


def test_wallets_are_scored_from_an_ingested_lake(spark, tmp_path):
    from walletscope.operators.dedup import distinct_transactions
    from walletscope.operators.wallets import wallet_scores
    from walletscope.plans import ingest_jobs
    from walletscope.sources.lake import load_transactions_or_empty
    lake_path = str(tmp_path / "lake")
    for _ in range(2):  # the second run adds nothing
        ingest_jobs.ingest_landed_blocks(spark, folder("sf0.001"), lake_path)
    lake = load_transactions_or_empty(spark, lake_path)
    landed = ingest_jobs.ingest_landed_blocks(spark, folder("sf0.001"))
    assert lake.count() == landed.count() > 0
    assert wallet_scores(distinct_transactions(lake)).count() == landed.select("from_address").distinct().count()
    first_day = landed.selectExpr("min(to_date(block_timestamp))").first()[0]
    plan = load_transactions_or_empty(spark, lake_path, end=first_day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(block_date" in plan


def test_no_landed_blocks_give_an_empty_lake(spark, tmp_path):
    from walletscope.plans import ingest_jobs
    for name in ("chain_blocks", "tx_receipts"):
        spark.read.parquet(f"{folder('sf0.001')}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (ingest_jobs.ingest_landed_blocks, ingest_jobs.incremental_block_ingest):
        rows = job(spark, str(tmp_path))
        assert rows.count() == 0 and dict(rows.dtypes)["value"] == "decimal(36,18)"


def test_a_transaction_of_two_blocks_gives_one_row(spark):
    # Made-up blocks: 7b replaced 7a under the same number and holds the same transaction.
    def block(number, name, time, index):
        return (number, time, name, "0xp", "0xm", [("0xt", "0xA", None, "1", 1, 1, "0x", index)])
    blocks = spark.createDataFrame(
        [block(8, "8a", 100, 0), block(7, "7a", 90, 1), block(7, "7b", 91, 2), block(7, "7b", 91, 2)], RAW_BLOCK)
    receipts = spark.createDataFrame([("0xt", 8, 800, 1, None, []), ("0xt", 7, 700, 1, None, [])], RECEIPT)
    assert [(r.hash, r.block_number, r.tx_index) for r in ingest.normalize_raw_transactions(blocks).collect()] == [
        ("0xt", 7, 2)]
    assert [(r.block_number, r.tx_index, r.gas_used) for r in ingest.ingest_landed_blocks(blocks, receipts).collect()
            ] == [(7, 2, 700)]


def test_amounts_of_any_length(spark):
    logs = [("0xC", [TRANSFER_EVENT_TOPIC, "0x" + "1" * 64, "0x" + "2" * 64], "0x1" + "0" * 5000)]
    receipts = spark.createDataFrame([("0xt", 1, 1, 1, None, logs)], RECEIPT)
    row, = ingest.token_transfer_events(receipts).collect()
    assert len(row.amount) == 6021 and row.amount.isdigit()
    assert int(row.amount[-18:]) == pow(16, 5000, 10 ** 18)
