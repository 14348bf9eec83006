"""Clustering features, k-means fixed point, categories, the batch job and the
serving table."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import folder
from walletscope.learning import clustering
from walletscope.operators import serving, wallets
from walletscope.plans import batch_scoring, learning_jobs, wallet_jobs


def test_scaled_features_are_divided_by_sample_deviation(spark):
    feats = wallet_jobs.wallet_features(spark, folder("sf0.001"))
    pdf = feats.select("from_address", *clustering.CLUSTER_FEATURES).toPandas().fillna(0.0)
    got = {r.from_address: r.features for r in clustering.cluster_features(feats).collect()}
    for i, c in enumerate(clustering.CLUSTER_FEATURES):
        s = pdf[c].astype(float).std(ddof=1)
        for _, row in pdf.iterrows():
            want = 0.0 if not s else float(row[c]) / s
            assert got[row.from_address][i] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_kmeans_reaches_a_fixed_point(spark):
    scaled = clustering.cluster_features(wallet_jobs.wallet_features(spark, folder("sf0.01")))
    clusters = clustering.wallet_clustering(scaled)
    joined = scaled.join(clusters, "from_address").toPandas()
    vectors = np.array(joined["features"].tolist())
    labels = joined["cluster"].to_numpy()
    assert set(labels) == set(range(5))
    centres = np.array([vectors[labels == k].mean(axis=0) for k in range(5)])
    d = ((vectors[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(labels)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)


def test_kmeans_ends_when_centres_only_move_by_rounding(spark):
    rng = np.random.default_rng(3)
    rows = [(f"w{i}", [float(v) for v in 1e-12 * rng.random(3)]) for i in range(2000)]
    model, _ = clustering.fit_kmeans(spark.createDataFrame(rows, "from_address string, features array<double>"))
    assert model.summary.numIter <= 2


def test_categories_follow_cluster_ids(spark):
    df = spark.createDataFrame([("a", i) for i in range(7)], "from_address string, cluster int")
    got = {r.cluster: r.smart_money_category for r in clustering.cluster_category(df).collect()}
    assert got == {0: "whale", 1: "mev_bot", 2: "active_trader", 3: "institutional",
                   4: "retail", 5: "retail", 6: "retail"}


def test_batch_job_publishes_and_stops_on_empty_window(spark, tmp_path):
    txs = spark.read.parquet(folder("sf0.01") + "/chain_txs.parquet")
    as_of = batch_scoring.lake_as_of(txs)
    run = batch_scoring.run_batch_scoring(txs, as_of, str(tmp_path / "out"))
    ranked = run.ranked.orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(r.smart_money_score >= 0.8 and r.total_volume >= 10000 for r in ranked)
    summary = run.summary.collect()[0]
    assert summary.smart_money_wallets == len(ranked)
    assert serving.read_snapshot(spark, str(tmp_path / "out/wallet_features")).count() \
        == summary.total_wallets
    empty = batch_scoring.run_batch_scoring(txs, dt.datetime(2001, 1, 1), str(tmp_path / "none"))
    assert empty.ranked.count() == 0 and empty.features_path is None
    assert not (tmp_path / "none").exists()


def test_serving_merge_keeps_first_detection(spark):
    as_of = dt.datetime(2025, 4, 1)
    registry = spark.read.parquet(folder("sf0.01") + "/wallet_registry.parquet")
    merged = batch_scoring.serving_snapshot(spark, folder("sf0.01"), as_of=as_of)
    again = batch_scoring.serving_snapshot(spark, folder("sf0.01"), as_of=as_of)
    cols = [c for c in merged.columns if c != "wallet_category"]
    assert merged.select(cols).exceptAll(again.select(cols)).count() == 0
    reg = {r.wallet_address: r for r in registry.collect()}
    for r in merged.collect():
        if r.wallet_address in reg and r.last_updated != as_of:
            assert r.first_detected == reg[r.wallet_address].first_detected
        if r.last_updated == as_of and r.wallet_address in reg:
            assert r.first_detected == reg[r.wallet_address].first_detected
        if r.wallet_address not in reg:
            assert r.first_detected == as_of
    assert merged.count() == merged.select("wallet_address").distinct().count()


def test_top_wallets_bands(spark):
    rows = [("a", "x", 0.9), ("b", "x", 0.8), ("c", "x", 0.7), ("d", "x", 0.6999)]
    df = spark.createDataFrame(rows, "wallet_address string, wallet_category string, "
                                     "smart_money_score double") \
        .withColumn("smart_money_score", F.col("smart_money_score").cast("decimal(5,4)")) \
        .withColumn("total_volume", F.lit(1)).withColumn("success_rate", F.lit(1)) \
        .withColumn("transaction_count", F.lit(1))
    got = [(r.wallet_address, r.confidence_band) for r in serving.top_smart_wallets(df).collect()]
    assert got == [("a", "Very High"), ("b", "High"), ("c", "Medium")]


def test_segments_are_named_by_what_wallets_do(spark):
    # Made-up wallets: two per cluster, with means at or just below a limit.
    rows = [("a", 4, 900.0, 0.9, 50.0, 5.0), ("b", 4, 1100.0, 0.9, 50.0, 5.0),
            ("c", 0, 1.0, 0.3, 12.0, 5.0), ("d", 0, 1.0, 0.3, 8.0, 5.0),
            ("e", 1, 1.0, 0.1, 1.0, 10000.0), ("f", 2, 1.0, 0.5, 1.0, 1.0), ("g", 3, 999.0, 0.1, 9.0, 9999.0)]
    features = spark.createDataFrame(rows, "from_address string, cluster int, avg_transaction_value double, "
                                           "mev_score double, transactions_per_day double, total_volume double")
    for renumbered in ("cluster", "4 - cluster"):
        clusters = features.selectExpr("from_address", f"{renumbered} AS cluster")
        named = {r[0]: r[2] for r in clustering.named_segments(clusters, features.drop("cluster")).collect()}
        assert named == {"a": "whale", "b": "whale", "c": "active_trader", "d": "active_trader",
                         "e": "institutional", "f": "mev_bot", "g": "retail"}


def test_clusters_are_fitted_on_kept_features(spark):
    clusters = learning_jobs.wallet_clustering(spark, folder("sf0.001"))
    assert clusters.count() > 0
    assert "parquet" not in clusters._jdf.queryExecution().toString().lower()


@pytest.fixture
def spread_features(monkeypatch):
    """Wallet features come in eight partitions, as after the shuffles of a large lake."""
    features = wallets.wallet_features
    monkeypatch.setattr(wallets, "wallet_features", lambda *a: features(*a).repartition(8, "from_address"))


def partitions_given_to(monkeypatch, name):
    """The partitions of every table that function ``name`` of the clustering module gets."""
    seen, function = [], getattr(clustering, name)
    monkeypatch.setattr(clustering, name, lambda df, *a: seen.append(df.rdd.getNumPartitions()) or function(df, *a))
    return seen


def test_scored_wallets_are_in_few_partitions(spark, spread_features):
    txs = spark.read.parquet(folder("sf0.001") + "/chain_txs.parquet")
    assert batch_scoring.score_window(txs).rdd.getNumPartitions() == 1


def test_training_reads_wallets_in_few_partitions(spark, spread_features, monkeypatch):
    seen = partitions_given_to(monkeypatch, "categorize_wallets")
    learning_jobs.training_scan(spark, folder("sf0.001"))
    assert seen == [1]


def test_clusters_are_fitted_in_few_partitions(spark, spread_features):
    assert learning_jobs.wallet_clustering(spark, folder("sf0.001")).rdd.getNumPartitions() == 1


def test_segments_are_fitted_in_few_partitions(spark, spread_features, monkeypatch):
    seen = partitions_given_to(monkeypatch, "wallet_clustering")
    learning_jobs.named_wallet_segments(spark, folder("sf0.001"))
    assert seen == [1]
