"""The score history against one batch run for each day, and what an update reads again."""

from __future__ import annotations

import datetime as dt
import math
import random

from conftest import folder
from pyspark.sql import functions as F

from walletscope.operators import wallets
from walletscope.operators.dedup import distinct_transactions
from walletscope.operators.percentiles import exact_percentile_of_counts
from walletscope.plans import history_jobs
from walletscope.sources import lake, tables

DAY = dt.timedelta(days=1)


def rows_of(df):
    return {(r["run_date"], r["from_address"]): tuple(r)[2:] for r in df.collect()}


def single_run(txs, run_date):
    """What the scheduled job scores at ``run_date``."""
    window = lake.time_range_scan(txs, *lake.default_window(dt.datetime(*run_date.timetuple()[:3]), 7))
    scores = wallets.wallet_scores(distinct_transactions(window)).withColumn(
        "chosen", wallets.selection_predicate())
    return {r["from_address"]: r for r in scores.collect()}


def assert_run(history, txs, run_date):
    want = single_run(txs, run_date)
    got = {wallet: row for (day, wallet), row in history.items() if day == run_date}
    assert got.keys() == want.keys()
    for wallet, (score, n, volume, selected, _) in got.items():
        w = want[wallet]
        assert math.isclose(score, w["smart_money_score"], rel_tol=1e-9)
        assert math.isclose(volume, w["total_volume"], rel_tol=1e-9)
        assert (n, selected) == (w["transaction_count"], bool(w["chosen"]))


def test_history_equals_single_runs_and_updates_only_what_changed(spark, tmp_path):
    txs, root = tables.chain_txs(spark, folder("sf0.001")), str(tmp_path / "history")
    first, last = txs.agg(F.min(F.to_date("block_timestamp")), F.max(F.to_date("block_timestamp"))).first()
    cut = last - 3 * DAY
    early = txs.where(F.to_date("block_timestamp") <= cut)
    assert history_jobs.update_score_history(early, root) == [
        first + DAY * (i + 1) for i in range((cut - first).days + 1)]
    before = rows_of(history_jobs.read_score_history(spark, root))

    # Made-up bursts around midnight: they belong to the run of that date and to later ones.
    row = txs.where(F.to_date("block_timestamp") == last).limit(1)
    midnight = (row.crossJoin(spark.range(14)).withColumns({
        "hash": F.concat(F.lit("0xmidnight"), "id"), "from_address": F.lit("0xnight"),
        "block_timestamp": F.lit(dt.datetime(last.year, last.month, last.day)) + F.make_dt_interval(
            secs=F.when(F.col("id") < 7, 0).otherwise(F.col("id")))}).drop("id"))
    midnight.write.parquet(str(tmp_path / "midnight"))
    whole = txs.unionByName(spark.read.parquet(str(tmp_path / "midnight")))
    assert history_jobs.update_score_history(whole, root) == [cut + DAY * i for i in (2, 3, 4)]
    assert history_jobs.update_score_history(whole, root) == []
    history = rows_of(history_jobs.read_score_history(spark, root))
    assert {k: v for k, v in history.items() if k[0] <= cut + DAY} == before
    for run_date in (first + DAY, cut, last, last + DAY):
        assert_run(history, whole, run_date)
    assert history[last, "0xnight"][1] == 7 and history[last + DAY, "0xnight"][1] == 14

    for (day, wallet), (*_, selected, series) in history.items():
        earlier = history.get((day - DAY, wallet), (0,))[-1]
        assert series == (earlier + 1 if selected else 0)


def test_late_rows_and_lost_days(spark, tmp_path):
    txs, root = tables.chain_txs(spark, folder("sf0.001")), str(tmp_path / "history")
    first = txs.agg(F.min(F.to_date("block_timestamp"))).first()[0]
    week = txs.where(F.to_date("block_timestamp") < first + 10 * DAY)
    without_one = week.where(F.to_date("block_timestamp") != first + 2 * DAY)
    history_jobs.update_score_history(without_one, root)
    again = history_jobs.update_score_history(week, root)
    assert again == [first + DAY * i for i in range(2, 10)]
    assert_run(rows_of(history_jobs.read_score_history(spark, root)), week, first + 5 * DAY)
    history_jobs.update_score_history(week.where("false"), root)
    assert history_jobs.read_score_history(spark, root).count() == 0


def test_percentile_of_counts(spark):
    draw = random.Random(3)
    rows = [(key, v, draw.randint(1, 5)) for key in range(12)
            for v in {draw.choice([0, 1, 7, 2**40, 10**11]) + draw.randint(0, 3 * 10**draw.randint(0, 11))
                      for _ in range(draw.randint(1, 300))}]
    got = exact_percentile_of_counts(spark.createDataFrame(rows, "k int, v long, n long"), ["k"], "v", "n", 9, 10, "p")
    want = {}
    for key in range(12):
        values = sorted(v for k, v, n in rows if k == key for _ in range(n))
        want[key] = values[-(-len(values) * 9 // 10) - 1]
    assert {r["k"]: r["p"] for r in got.collect()} == want


def test_percentile_of_counts_for_each_element(spark):
    """Rows that count for several days, of which each has its own percentile."""
    draw = random.Random(4)
    rows = [(key, draw.randint(0, 10**draw.randint(1, 9)), draw.randint(1, 5), draw.sample(range(6), draw.randint(1, 4)))
            for key in range(5) for _ in range(200)]
    got = exact_percentile_of_counts(spark.createDataFrame(rows, "k int, v long, n long, day array<int>"),
                                     ["k"], "v", "n", 9, 10, "p", "day")
    want = {}
    for key in range(5):
        for day in range(6):
            values = sorted(v for k, v, n, days in rows if k == key and day in days for _ in range(n))
            want[key, day] = values[-(-len(values) * 9 // 10) - 1]
    assert {(r["k"], r["day"]): r["p"] for r in got.collect()} == want
