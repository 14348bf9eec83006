"""Wallet scores of many batch runs from daily sums, without reading a day twice.

The scheduled batch job scores a window of some days, and the windows of successive
runs overlap. So each day is summed once: totals per wallet, and how often each
recipient, contract and gas price occurs. A run then adds up the sums of its days.
Distinct counts and the gas percentile stay exact, since the values are kept.

A window ends at midnight, inclusive. Transactions at exactly midnight therefore
belong to one run more than the rest of their day, and are summed apart from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.operators.percentiles import exact_percentile_of_counts
from walletscope.operators.wallets import score_wallets, selection_predicate, wallet_ratios, with_sender

SLOT = ["from_address", "day", "at_midnight"]
RUN = ["run_date", "from_address"]
SCORE_COLUMNS = [*RUN, "smart_money_score", "transaction_count", "total_volume", "is_selected"]


def with_slot(txs: DataFrame) -> DataFrame:
    midnight = F.date_trunc("day", "block_timestamp")
    return with_sender(txs).withColumns({"day": F.to_date("block_timestamp"),
                                         "at_midnight": F.col("block_timestamp") == midnight})


def daily_totals(txs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per wallet and day, midnight apart: everything that adds up over days.

    An hour's burst can need the transactions at midnight as well as later ones. It
    counts for midnight if those alone make it, else for the rest of the day.
    """
    txs = with_slot(txs)
    sums = txs.groupBy(*SLOT).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("value").alias("volume"),
        F.sum(F.col("gas_price").cast("double")).alias("gas_prices"),
        F.count_if(F.col("status") == 1).alias("successful"),
        F.count_if(F.col("gas_price") > F.lit(settings.high_gas_price_wei)).alias("high_gas"),
        F.min("block_timestamp").alias("first"), F.max("block_timestamp").alias("last"))
    hours = txs.groupBy("from_address", "day", F.hour("block_timestamp"), "to_address").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("at_midnight").alias("n_midnight"))
    least = F.lit(settings.burst_min_transactions)
    at_midnight = F.col("n_midnight") > least
    bursts = (hours.where(F.col("n") > least)
              .groupBy("from_address", "day", at_midnight.alias("at_midnight")).agg(F.count(F.lit(1)).alias("bursts")))
    return sums.join(bursts, SLOT, "left").fillna(0, ["bursts"])


def daily_values(txs: DataFrame) -> DataFrame:
    """Per wallet and day, midnight apart: each recipient, contract and gas price, with its count."""
    def kind(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("kind"), value.cast("string").alias("value"))

    values = F.array(kind("recipient", F.col("to_address")), kind("contract", F.col("contract_address")),
                     kind("gas price", F.col("gas_price")))
    return (with_slot(txs).select(*SLOT, F.inline(values)).where("value is not null")
            .groupBy(*SLOT, "kind", "value").agg(F.count(F.lit(1)).alias("n")))


def with_runs(daily: DataFrame, runs: Iterable[dt.date], lookback_days: int) -> DataFrame:
    """Adds ``run_date``, the dates of ``runs`` whose window holds the daily row, in order;
    rows without one are left out."""
    first = F.when(F.col("at_midnight"), F.col("day")).otherwise(F.date_add("day", 1))
    dates = F.filter(F.sequence(first, F.date_add("day", lookback_days)), lambda d: d.isin(sorted(runs)))
    return daily.withColumn("run_date", dates).where(F.size("run_date") > 0)


def distinct_values(values: DataFrame) -> DataFrame:
    """Per run and wallet, the number of different recipients and contracts.

    The runs in which a value occurs are put together first, and values that occur in the
    same runs are counted together. So a value moves once, not once for every run.
    """
    occurs = F.array_sort(F.array_distinct(F.flatten(F.collect_set("run_date"))))
    seen = (values.where(F.col("kind").isin("recipient", "contract"))
            .groupBy("from_address", "kind", "value").agg(occurs.alias("run_date"))
            .groupBy("from_address", "run_date").agg(F.count_if(F.col("kind") == "recipient").alias("recipients"),
                                                     F.count_if(F.col("kind") == "contract").alias("contracts")))
    return (seen.repartition("from_address").withColumn("run_date", F.explode("run_date")).groupBy(*RUN)
            .agg(F.sum("recipients").alias("unique_recipients"), F.sum("contracts").alias("unique_contracts")))


def run_scores(totals: DataFrame, values: DataFrame, runs: Iterable[dt.date],
               settings: Settings = DEFAULTS) -> DataFrame:
    """One row per run and wallet scored in it, from the daily sums of its window.

    A day is in the windows of several runs. Its rows are dealt to the tasks first and
    then repeated for each run, so that the copies needn't be shuffled.
    """
    runs = list(runs)
    totals, values = (with_runs(t, runs, settings.lookback_days) for t in (totals, values))
    sums = totals.repartition("from_address").withColumn("run_date", F.explode("run_date")).groupBy(*RUN).agg(
        F.sum("transactions").alias("transaction_count"), F.sum("volume").alias("total_volume"),
        (F.sum("gas_prices") / F.sum("transactions")).alias("avg_gas_price"),
        F.sum("successful").alias("successful_transactions"), F.sum("high_gas").alias("high_gas_transactions"),
        F.min("first").alias("first_transaction"), F.max("last").alias("last_transaction"),
        F.sum("bursts").alias("potential_sandwich_attacks"))
    distinct = distinct_values(values)
    gas = values.where(F.col("kind") == "gas price").select(*RUN, F.col("value").cast("long").alias("gas_price"), "n")
    p90 = exact_percentile_of_counts(gas, ["from_address"], "gas_price", "n", 9, 10, "gas_price_90th", "run_date")
    features = (sums.join(distinct, RUN, "left").join(p90, RUN, "left")
                .fillna(0, ["unique_recipients", "unique_contracts"]).withColumns(wallet_ratios()))
    selected = F.coalesce(selection_predicate(settings), F.lit(False))
    return score_wallets(features, settings).withColumn("is_selected", selected).select(*SCORE_COLUMNS)


def with_selection_series(scores: DataFrame) -> DataFrame:
    """Adds ``runs_selected``: for how many successive runs, up to this one, the wallet was selected.

    Within an unbroken series, the date less the row's number stays the same.
    """
    wallet = ["from_address", "is_selected"]
    numbered = scores.withColumn("_n", F.row_number().over(Window.partitionBy(*wallet).orderBy("run_date")))
    series = Window.partitionBy(*wallet, "_start").orderBy("run_date")
    return (numbered.withColumn("_start", F.date_sub("run_date", F.col("_n")))
            .withColumn("runs_selected", F.when(F.col("is_selected"), F.row_number().over(series)).otherwise(0))
            .select(*SCORE_COLUMNS, "runs_selected"))
