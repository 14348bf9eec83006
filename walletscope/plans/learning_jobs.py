"""Clustering and classifier jobs over a folder of tables.

Every report reads the tables anew and fits only what it shows: one model for a
model's predictions, cross-validation only where models are compared. To share
the work of a whole run, call ``training_run`` and the functions of
``learning.training`` on its result, or save a bundle and score with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.learning import clustering, training
from walletscope.plans import wallet_jobs
from walletscope.operators import wallets
from walletscope.session import materialize, materialize_small, run_dir, shared_dir


def _scored(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    return wallets.score_wallets(wallet_jobs.wallet_features(spark, folder, settings), settings)


def cluster_features(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Scaled eleven-feature vector per wallet."""
    return clustering.cluster_features(wallet_jobs.wallet_features(spark, folder, settings))


def wallet_clustering(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """k-means cluster of every wallet. The features are kept, as the scaling, the fit and the
    clusters all read them."""
    features = wallet_jobs.wallet_features(spark, folder, settings).select("from_address", *clustering.CLUSTER_FEATURES)
    kept = materialize_small(features, "from_address")
    return clustering.wallet_clustering(clustering.cluster_features(kept), settings)


def cluster_category(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Behaviour category of every wallet's cluster."""
    return clustering.cluster_category(wallet_clustering(spark, folder, settings))


def named_wallet_segments(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Behaviour cluster of every wallet, named by what the cluster's wallets do."""
    features = materialize_small(wallet_jobs.wallet_features(spark, folder, settings), "from_address")
    clusters = clustering.wallet_clustering(clustering.cluster_features(features), settings)
    return clustering.named_segments(clusters, features)


def training_scan(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The sixteen wallet columns of every wallet with enough transactions."""
    scored = materialize_small(_scored(spark, folder, settings), "from_address")
    categories = clustering.categorize_wallets(scored, settings)
    return materialize(training.training_scan(scored, categories, settings))


def rule_labels(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return training.rule_labels(training_scan(spark, folder, settings), settings)


def label_balance(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return training.label_balance(rule_labels(spark, folder, settings), settings)


def engineered_features(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return training.engineered_features(training_scan(spark, folder, settings))


def stratified_split(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return training.stratified_split(rule_labels(spark, folder, settings), settings)


def training_run(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                 names: list[str] = training.MODEL_NAMES, folds: bool = True,
                 require_both_classes: bool = False) -> training.TrainingResult:
    """Fit the models ``names`` on this folder's wallets, with cross-validation if ``folds``."""
    return training.train(training_scan(spark, folder, settings), settings, names=names, folds=folds,
                          require_both_classes=require_both_classes)


def feature_selection(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The selected features with their ANOVA F score and rank."""
    scan = training_scan(spark, folder, settings)
    rows = materialize(training.model_rows(scan, settings))
    p90 = training.gas_price_p90(scan).first()["p90"] or 0.0
    featurized = training.featurizer(p90).transform(rows).join(
        rows.select("from_address", training.LABEL, "split"), "from_address")
    scores = training.anova_f_scores(featurized.where(F.col("split") == "train"))
    return scores.where(F.col("rank") <= settings.selected_feature_count)


def standardize_features(spark: SparkSession, folder: str,
                         settings: Settings = DEFAULTS) -> DataFrame:
    """The selected features of every wallet, centred and scaled with the
    training rows' mean and population deviation."""
    result = training_run(spark, folder, settings, names=[], folds=False)
    featurized = training.featurizer(result.p90).transform(result.rows).join(
        result.rows.select("from_address", "split"), "from_address")
    stage = training.standardizer(featurized.where(F.col("split") == "train"), result.selected)
    scaled = stage.transform(featurized)
    return scaled.select("from_address", "split",
                         F.array(*[F.col(f"z_{c}") for c in result.selected]).alias("scaled"))


def _model_predictions(spark, folder, settings, name) -> DataFrame:
    return training.test_predictions(
        training_run(spark, folder, settings, names=[name], folds=False), name).select(
        "from_address", training.LABEL, "probability")


def random_forest_model(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return _model_predictions(spark, folder, settings, "random_forest")


def boosted_trees_model(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return _model_predictions(spark, folder, settings, "gradient_boosting")


def logistic_model(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return _model_predictions(spark, folder, settings, "logistic_regression")


def holdout_auc(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return training.holdout_table(training_run(spark, folder, settings, folds=False))


def cross_validated_auc(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return training.cv_table(training_run(spark, folder, settings))


def model_choice(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return training.choice_table(training_run(spark, folder, settings))


def feature_importance(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return training.importance_table(training_run(spark, folder, settings))


def train_wallet_classifier(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                            bundle_path: str | None = None) -> DataFrame:
    """The training job: fit, choose, save the bundle (under the shared
    folder unless a path is given), log run metrics, and return the chosen
    model's test-wallet predictions."""
    result = training_run(spark, folder, settings, require_both_classes=True)
    training.save_bundle(result, bundle_path or run_dir(spark, "wallet_classifier"))
    append_run_metrics(spark, result)
    return training.test_predictions(result)


def train_classifier_without_score(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                                   bundle_path: str | None = None) -> DataFrame:
    """The training job without the wallet score among the features: the score also
    defines the label, so a model that sees it only learns the rule back. Categories
    are those of ``named_wallet_segments``. Saves and logs as ``train_wallet_classifier``."""
    scored = materialize_small(_scored(spark, folder, settings), "from_address")
    clusters = clustering.wallet_clustering(clustering.cluster_features(scored), settings)
    scan = materialize(training.training_scan(scored, clustering.named_segments(clusters, scored), settings))
    result = training.train(scan, settings, candidates=[c for c in training.CANDIDATES if c != "smart_money_score"])
    training.save_bundle(result, bundle_path or run_dir(spark, "wallet_classifier"))
    append_run_metrics(spark, result)
    return training.test_predictions(result)


def classification_report(spark: SparkSession, folder: str,
                          settings: Settings = DEFAULTS) -> DataFrame:
    return training.classification_report(
        training.test_predictions(training_run(spark, folder, settings)))


def append_run_metrics(spark: SparkSession, result: training.TrainingResult,
                       table: str | None = None) -> DataFrame:
    """Append one row per model (type, hold-out AUC, CV mean) under a new
    run id to the metrics table; earlier runs are never rewritten."""
    rows = [(uuid.uuid4().hex, n, result.holdout[n], result.cv_mean(n))
            for n in training.MODEL_NAMES]
    run_id = rows[0][0]
    rows = [(run_id, n, a, c) for _, n, a, c in rows]
    df = spark.createDataFrame(rows, "run_id string, model_type string, auc double, cv_mean double")
    df.write.mode("append").parquet(table or f"{shared_dir(spark)}/training_metrics")
    return df


def training_run_metrics(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """This run's rows of the training metrics table."""
    return append_run_metrics(spark, training_run(spark, folder, settings))


def model_persistence(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Save the bundle, load it back and score the training wallets with
    both; one row with the bundle's metadata and the largest difference
    between the two scorings (0 for a faithful round trip)."""
    scan = training_scan(spark, folder, settings)
    result = training.train(scan, settings)
    path = run_dir(spark, "wallet_classifier")
    training.save_bundle(result, path)
    model, meta = training.load_bundle(spark, path)
    before = training.predict(result.models[result.chosen], scan).select(
        "from_address", F.col("probability").alias("p0"))
    after = training.predict(model, scan).select("from_address", F.col("probability").alias("p1"))
    diff = before.join(after, "from_address").agg(
        F.max(F.abs(F.col("p0") - F.col("p1"))).alias("max_abs_difference"),
        F.count(F.lit(1)).alias("wallets_scored"))
    return diff.select(F.lit(path).alias("bundle_path"), F.lit(meta["model_type"]).alias("model_type"),
                       F.lit(",".join(meta["selected_features"])).alias("selected_features"),
                       F.lit(meta["training_p90"]).alias("training_p90"),
                       F.lit(meta["trained_at"]).alias("trained_at"),
                       "wallets_scored", "max_abs_difference")


def predict_smart_wallets(spark: SparkSession, folder: str, bundle_path: str,
                          settings: Settings = DEFAULTS) -> DataFrame:
    """Score the training-scan wallets with the classifier saved at ``bundle_path``;
    fails when there is none."""
    model, _ = training.load_bundle(spark, bundle_path)
    return training.predict(model, training_scan(spark, folder, settings),
                            settings.prediction_threshold)
