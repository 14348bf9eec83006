"""The backfill of wallet scores: one scoring run for every day of the lake, kept up to date.

``update_score_history`` keeps three tables under one folder: the daily totals and
values of ``operators.score_history``, and the scores of every run. An update looks
at the lake's small columns to see which days have changed, sums only those days
again and scores only the runs whose window holds one of them.

Every update writes new folders and, last, one entry in the log of updates. Readers
take each date from the update that the log names for it, so they never see half of
an update, and one that was lost on the way leaves no trace.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.operators import score_history
from walletscope.operators.dedup import distinct_transactions
from walletscope.session import pin_utc, table_dir
from walletscope.sources import lake, tables

LOG = "name string, at timestamp, part string, date date, content long"
SCORES = ("run_date date, from_address string, smart_money_score double, transaction_count bigint, "
          "total_volume double, is_selected boolean, runs_selected int")


def day_contents(txs: DataFrame) -> dict[dt.date, int]:
    """A number for each UTC date of the lake that changes when rows land for it.

    It reads only short columns. One entry a date comes back, however large the lake is.
    """
    row = F.pmod(F.xxhash64("block_timestamp", "ingested_at", "tx_index", "value"), F.lit(2**31))
    days = txs.groupBy(F.to_date("block_timestamp").alias("day")).agg(F.sum(row).alias("content"))
    return {r["day"]: r["content"] for r in days.where("day is not null").toLocalIterator()}


def logged(spark: SparkSession, root: str, part: str) -> dict[dt.date, tuple[str, int]]:
    """For each date, the update that holds its rows, and what the date contained then."""
    log = tables.read_parquet_or_none(spark, f"{root}/log", LOG)
    if log is None:
        return {}
    latest = (log.where(F.col("part") == part).groupBy("date")
              .agg(F.max_by(F.struct("name", "content"), "at").alias("last")).where("last.content is not null"))
    return {r["date"]: tuple(r["last"]) for r in latest.toLocalIterator()}


def rows_of(spark: SparkSession, path: str, date: str, updates: dict[dt.date, str]) -> DataFrame:
    """The rows of the given dates, each from its update. Other folders aren't read."""
    wanted = [f"{name} {day}" for day, name in updates.items()]
    return spark.read.parquet(path).where(F.concat_ws(" ", "name", date).isin(wanted))


def update_score_history(txs: DataFrame, root: str, settings: Settings = DEFAULTS) -> list[dt.date]:
    """Bring the score history under ``root`` up to date with the lake ``txs``.

    Returns the dates of the runs that were scored. A folder belongs to one lake and
    one choice of settings. Days that left the lake leave the history too.
    """
    spark = txs.sparkSession
    pin_utc(spark)
    contents, known, scored = day_contents(txs), logged(spark, root, "day"), logged(spark, root, "run")
    changed = {d for d in contents.keys() | known.keys() if contents.get(d) != known.get(d, (None, None))[1]}
    one_day = dt.timedelta(days=1)
    n_runs = (max(contents) - min(contents)).days + 1 if contents else 0
    all_runs = {min(contents) + one_day * (i + 1) for i in range(n_runs)}
    touched = {d + one_day * i for d in changed for i in range(settings.lookback_days + 1)}
    runs = sorted(all_runs & (touched | (all_runs - scored.keys())))
    gone = scored.keys() - all_runs
    if not (changed or runs or gone):
        return []

    name = f"update-{uuid.uuid4().hex}"
    summed = sorted(changed & contents.keys())
    if summed:
        window = lake.time_range_scan(txs, summed[0], summed[-1] + one_day)
        rows = distinct_transactions(window.where(F.to_date("block_timestamp").isin(summed)))
        for table, daily in (("totals", score_history.daily_totals(rows, settings)),
                             ("values", score_history.daily_values(rows))):
            write_by_date(daily, f"{root}/{table}/name={name}", "day")
    if runs:
        updates = {d: name if d in changed else known[d][0] for d in contents
                   if runs[0] - one_day * settings.lookback_days <= d <= runs[-1]}
        totals, values = (rows_of(spark, f"{root}/{t}", "day", updates) for t in ("totals", "values"))
        write_by_date(score_history.run_scores(totals, values, runs, settings), f"{root}/scores/name={name}", "run_date")
    at = dt.datetime.now(dt.timezone.utc)
    entries = [(name, at, "day", d, contents.get(d)) for d in changed]
    entries += [(name, at, "run", d, 0) for d in runs] + [(name, at, "run", d, None) for d in gone]
    spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return runs


def write_by_date(rows: DataFrame, path: str, date: str) -> None:
    """One folder a date, in files of even size: large dates are split, small ones are one file."""
    rows.hint("rebalance", F.col(date)).write.partitionBy(date).parquet(path)


def read_score_history(spark: SparkSession, root: str) -> DataFrame:
    """The score of every run and wallet, and for how many successive runs it has been selected."""
    scored = logged(spark, root, "run")
    if not scored:
        return spark.createDataFrame([], SCORES)
    rows = rows_of(spark, f"{root}/scores", "run_date", {d: name for d, (name, _) in scored.items()})
    return score_history.with_selection_series(rows)


def wallet_score_history(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Update the kept score history from the lake of ``folder`` and return all of it."""
    root = table_dir(spark, "wallet_score_history")
    update_score_history(tables.chain_txs(spark, folder), root, settings)
    return read_score_history(spark, root)
