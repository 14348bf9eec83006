"""The scheduled batch scoring job and the serving table it feeds.

``batch_smart_money_scoring`` scans the lake over a time window, builds the
per-wallet features once (checkpointed to the shared folder, since
clustering, scoring, selection, the features table and the summary all read
them), clusters the wallets,
scores, selects and ranks them, and publishes the features and ranked
tables. ``merge_serving_wallets`` upserts the run into the serving table and
``top_smart_wallets`` reports from it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.learning.clustering import categorize_wallets
from walletscope.operators import serving, wallets
from walletscope.operators.dedup import distinct_transactions
from walletscope.session import materialize, materialize_small, table_dir
from walletscope.sources import lake, tables

RANKED_COLUMNS = ["from_address", "smart_money_category", "smart_money_score", "total_volume",
                  "success_rate", "avg_gas_price", "transaction_count", "unique_recipients",
                  "unique_contracts", "rank"]


@dataclass
class ScoringRun:
    """Outputs of one run: the ranked wallets, the summary row and where the
    two tables were published (None when the window was empty)."""
    ranked: DataFrame
    summary: DataFrame
    features_path: str | None
    ranked_path: str | None


def score_window(txs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Scored wallet features (all feature and score columns) of a window,
    with cluster categories. The features are checkpointed once: k-means
    iterates over them and every later step reads them."""
    features = materialize_small(wallets.score_wallets(wallets.wallet_features(
        distinct_transactions(txs), settings), settings), "from_address")
    categories = categorize_wallets(features, settings)
    return features.join(categories.select("from_address", "smart_money_category"),
                         "from_address", "left")


def run_batch_scoring(txs: DataFrame, as_of: dt.datetime, output_dir: str | None,
                      settings: Settings = DEFAULTS, start=None, end=None) -> ScoringRun:
    """Score the window [start, end] (defaults: the ``lookback_days`` days
    before ``as_of``'s date) and publish the features and ranked tables
    under ``output_dir``. An empty window stops early and writes nothing."""
    default_start, default_end = lake.default_window(as_of, settings.lookback_days)
    window = lake.time_range_scan(txs, start if start is not None else default_start,
                                  end if end is not None else default_end)
    spark = txs.sparkSession
    if window.isEmpty():
        empty = spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in [("from_address", "string"), ("smart_money_category", "string"),
                                    ("smart_money_score", "double"), ("total_volume", "double"),
                                    ("success_rate", "double"), ("avg_gas_price", "double"),
                                    ("transaction_count", "bigint"), ("unique_recipients", "bigint"),
                                    ("unique_contracts", "bigint"), ("rank", "int")]))
        return ScoringRun(empty, wallets.run_summary(
            spark.createDataFrame([], "smart_money_score double, total_volume double, "
                                      "success_rate double, transaction_count bigint"), settings),
            None, None)
    scored = materialize(score_window(window, settings))
    selected = wallets.select_smart_wallets(scored, settings)
    ranked = wallets.rank_wallets(selected).select(*RANKED_COLUMNS)
    features_path = ranked_path = None
    if output_dir is not None:
        features_path = serving.publish_snapshot(scored, f"{output_dir}/wallet_features")
        ranked_path = serving.publish_snapshot(ranked, f"{output_dir}/smart_wallets_ranked")
        ranked = spark.read.parquet(ranked_path)
    return ScoringRun(ranked, wallets.run_summary(scored, settings), features_path, ranked_path)


def lake_as_of(txs: DataFrame) -> dt.datetime:
    """A run time just after the lake's last day: midnight after its latest
    block time, so the default window covers the lake's last seven days."""
    latest = txs.agg(F.max("block_timestamp")).first()[0]
    latest = latest or dt.datetime(1970, 1, 1)
    return dt.datetime(latest.year, latest.month, latest.day) + dt.timedelta(days=1)


def batch_smart_money_scoring(spark: SparkSession, folder: str,
                              settings: Settings = DEFAULTS, as_of: dt.datetime | None = None
                              ) -> DataFrame:
    """Run the batch job over the lake (as of the lake's last day unless
    given), replacing the last run's published tables; return the ranked
    smart-money wallets."""
    txs = tables.chain_txs(spark, folder)
    as_of = as_of or lake_as_of(txs)
    return run_batch_scoring(txs, as_of, table_dir(spark, "batch_smart_money_scoring"),
                             settings).ranked


def serving_snapshot(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """The serving table after upserting a scoring run into the registry."""
    txs = tables.chain_txs(spark, folder)
    as_of = as_of or lake_as_of(txs)
    start, end = lake.default_window(as_of, settings.lookback_days)
    run = score_window(lake.time_range_scan(txs, start, end), settings)
    return serving.merge_serving_wallets(tables.wallet_registry(spark, folder), run, as_of)


def merge_serving_wallets(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Upsert the run into the serving table and publish the merged snapshot
    atomically under the shared folder; return the published table."""
    merged = serving_snapshot(spark, folder, settings, as_of)
    path = serving.publish_snapshot(merged, table_dir(spark, "serving_wallets"))
    return spark.read.parquet(path)


def top_smart_wallets(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Serving wallets scoring at least 0.7, highest first, with their band."""
    return serving.top_smart_wallets(merge_serving_wallets(spark, folder, settings))
