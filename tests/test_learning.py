"""Labels, split, folds, ANOVA selection, AUC, report and the training run."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, folder
from walletscope.learning import training
from walletscope.plans import learning_jobs


def _labels(spark, n0, n1):
    rows = [(f"0x{i:04x}", 0) for i in range(n0)] + [(f"0x{i + n0:04x}", 1) for i in range(n1)]
    return spark.createDataFrame(rows, "from_address string, is_smart_money int")


@pytest.mark.parametrize("n0,n1", [(10, 3), (7, 1), (23, 12), (5, 0)])
def test_split_sizes_and_determinism(spark, n0, n1):
    labels = _labels(spark, n0, n1)
    split = {r.from_address: (r.is_smart_money, r.split)
             for r in training.stratified_split(labels).collect()}
    for cls, c in ((0, n0), (1, n1)):
        tests = sum(1 for v in split.values() if v == (cls, "test"))
        assert tests == int(np.floor(0.2 * c + 0.5))
    again = {r.from_address: r.split for r in training.stratified_split(labels.repartition(3))
             .collect()}
    assert again == {k: v[1] for k, v in split.items()}


def test_folds_are_balanced_per_class(spark):
    labels = _labels(spark, 37, 11)
    folds = training.assign_folds(labels, 5, 42).join(labels, "from_address").collect()
    for cls in (0, 1):
        sizes = [sum(1 for r in folds if r.is_smart_money == cls and r.fold == k) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_anova_matches_numpy(spark):
    rng = np.random.default_rng(5)
    y = np.array([0] * 30 + [1] * 12)
    a = rng.normal(size=42) + y
    b = np.full(42, 3.0)  # a constant candidate has no defined score
    df = spark.createDataFrame([(int(t), float(u), float(v)) for t, u, v in zip(y, a, b)],
                               "is_smart_money int, a double, b double")
    got = {r.feature: r for r in training.anova_f_scores(df, ["a", "b"]).collect()}
    groups = [a[y == 0], a[y == 1]]
    grand = a.mean()
    ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    assert got["a"].f_score == pytest.approx(ssb / (ssw / (42 - 2)), rel=1e-9)
    assert got["b"].f_score is None and got["b"].rank == 2 and got["a"].rank == 1


def test_auc_counts_ties_as_half(spark):
    rows = [(1.0, 0.9), (1.0, 0.5), (0.0, 0.5), (0.0, 0.1), (1.0, 0.3), (0.0, 0.3), (0.0, 0.8)]
    pos = [p for lab, p in rows if lab == 1]
    neg = [p for lab, p in rows if lab == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0
               for a, b in itertools.product(pos, neg)) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "label double, p double")
    assert training.auc(df) == pytest.approx(want)
    assert training.auc(df.where("label = 1")) is None


def test_classification_report_by_hand(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)]
    df = spark.createDataFrame(rows, "is_smart_money int, prediction int")
    got = {r.label: r for r in training.classification_report(df).collect()}
    assert got["1"].precision == pytest.approx(0.5) and got["1"].recall == pytest.approx(0.5)
    assert got["0"].precision == pytest.approx(2 / 3) and got["0"].recall == pytest.approx(2 / 3)
    assert got["accuracy"].f1 == pytest.approx(0.6) and got["accuracy"].support == 5
    assert got["weighted avg"].support == 5


def test_single_class_training_refuses_to_fit(spark):
    scan = learning_jobs.training_scan(spark, folder("sf0.01"))
    negative = training.rule_labels(scan).where("is_smart_money = 0").select("from_address")
    scan = scan.join(negative, "from_address")
    balance = training.label_balance(training.rule_labels(scan)).first()
    assert balance.wallets > 10 and balance.positives == 0
    with pytest.raises(training.SingleClassError):
        training.train(scan)


@pytest.mark.parametrize("per_partition,partitions", [(100_000, 1), (20, 3)])
def test_boosted_trees_are_fitted_on_few_partitions(spark, monkeypatch, per_partition, partitions):
    """Partitions follow the number of wallets (here 50), not the steps before the fit."""
    seen = []

    class Recorded(training.Pipeline):
        def fit(self, rows):
            seen.append(rows.rdd.getNumPartitions())
            return super().fit(rows)

    kept = training.materialize
    monkeypatch.setattr(training, "materialize", lambda df: kept(df.repartition(8, "from_address")))
    monkeypatch.setattr(training, "Pipeline", Recorded)
    monkeypatch.setattr(training, "WALLETS_PER_PARTITION", per_partition, raising=False)
    monkeypatch.setattr(training, "estimator", lambda *a: training.GBTClassifier(maxIter=1, maxDepth=1))
    columns = [F.lit(1.0).alias(c) for c in training.SCAN_NUMERIC if c != "total_volume"]
    scan = spark.range(50).select(F.concat(F.lit("0x"), "id").alias("from_address"), *columns,
                                  (F.col("id") * 1000.0).alias("total_volume"),
                                  F.lit("whale").alias("smart_money_category"))
    training.train(scan, names=["gradient_boosting"], folds=False)
    assert seen == [partitions]


def test_clusters_are_numbered_by_their_centres(spark):
    """The same wallets in other partitions, so k-means starts elsewhere, keep their numbers."""
    from walletscope.learning.clustering import wallet_clustering
    rows = [(f"w{i}", [float(i % 5), *(100.0 * (i % 5 == k) for k in range(5))]) for i in range(100)]
    table = spark.createDataFrame(rows, "from_address string, features array<double>")
    for parts in (1, 7):
        got = {r.from_address: r.cluster for r in wallet_clustering(table.repartition(parts)).collect()}
        assert len(set(got.values())) == 5
        assert all(got[f"w{i}"] == 4 - i % 5 for i in range(100))


def test_clustering_reads_its_input_once(spark):
    """However many steps the fit takes."""
    from walletscope.learning.clustering import wallet_clustering
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def features(i):
        read.add(1)
        return [float(i % 5), float(i % 7)]

    wallets = spark.range(100).select(F.concat(F.lit("w"), "id").alias("from_address"), features("id").alias("features"))
    assert wallet_clustering(wallets).count() == 100
    assert read.value == 100


def test_split_is_ranked_once_for_all_model_rows(spark):
    """Folds, weights and rows share the split: only the folds' ranking is left to do."""
    columns = [F.lit(1.0).alias(c) for c in training.SCAN_NUMERIC]
    scan = spark.range(50).select(F.concat(F.lit("0x"), "id").alias("from_address"), *columns,
                                  F.lit("whale").alias("smart_money_category"))
    rows = training.model_rows(scan)
    assert rows.where("split = 'test'").count() == 10
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("row_number()") == 1


@pytest.fixture(scope="module")
def trained(spark):
    return learning_jobs.training_run(spark, folder("sf0.1"))


def test_training_run_quality_and_bundle(spark, trained, tmp_path):
    assert len(trained.selected) == 15
    for name in training.MODEL_NAMES:
        auc = trained.holdout[name]
        assert auc is None or 0.0 <= auc <= 1.0
        assert len(trained.cv[name]) == 5
    preds = training.test_predictions(trained)
    scored = preds.select(F.col("is_smart_money").cast("double").alias("label"),
                          F.col("probability").alias("p"))
    auc = training.auc(scored)
    bar = 0.75 if trained.chosen == "logistic_regression" else 0.85
    assert auc is None or auc >= bar
    importances = training.importance_table(trained).collect()
    if trained.chosen != "logistic_regression":
        assert sum(r.importance for r in importances) == pytest.approx(1.0, abs=1e-6)
        assert [r.rank for r in importances] == list(range(1, len(importances) + 1))
    path = str(tmp_path / "bundle")
    training.save_bundle(trained, path)
    model, meta = training.load_bundle(spark, path)
    assert meta["selected_features"] == trained.selected and meta["training_p90"] == trained.p90
    scan = learning_jobs.training_scan(spark, folder("sf0.1"))
    a = training.predict(trained.models[trained.chosen], scan).withColumnRenamed("probability", "a")
    b = training.predict(model, scan).withColumnRenamed("probability", "b")
    diff = a.join(b, "from_address").agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert diff <= 1e-9
    with pytest.raises(FileNotFoundError):
        training.load_bundle(spark, str(tmp_path / "missing"))


def test_standardized_training_rows(spark, trained):
    scaled = learning_jobs.standardize_features(spark, folder("sf0.1"))
    train = np.array([r.scaled for r in scaled.where("split = 'train'").collect()])
    assert np.allclose(train.mean(axis=0), 0.0, atol=1e-9)
    stds = train.std(axis=0)
    assert all(abs(s - 1.0) < 1e-9 or s == 0.0 for s in stds)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_engineered_features_match_sql(spark, data):
    got = learning_jobs.engineered_features(spark, folder(data))
    assert_same_rows(got, duck(folder(data)), training.ENGINEERED_FEATURES_SQL)
