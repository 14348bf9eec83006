"""Wallet classifier training and scoring with MLlib.

Steps: training scan -> rule labels -> engineered features -> stratified
split -> ANOVA feature selection on training rows -> random forest, gradient
boosted trees and logistic regression -> hold-out and cross-validated AUC ->
model choice -> importances -> model bundle.

Everything that touches wallets is a DataFrame job: labels and features are
Column expressions; the global 90th percentile and the feature statistics are
one-row aggregates attached by broadcast; splits and folds come from a
seeded hash ranked within each class by a range-partitioned global row
number, so no class is gathered into one task. The model bundle is a
``PipelineModel`` whose first stage recomputes the engineered features with
the training percentile baked in, so scoring never recomputes it.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.operators.percentiles import interpolated_percentile
from walletscope.operators.ranking import global_row_number
from walletscope.session import materialize

log = logging.getLogger(__name__)

SCAN_NUMERIC = ["transaction_count", "unique_recipients", "unique_contracts",
                "high_gas_transactions", "potential_sandwich_attacks", "total_volume",
                "avg_transaction_value", "success_rate", "avg_gas_price", "transactions_per_day",
                "recipient_diversity", "contract_interaction_rate", "mev_score",
                "smart_money_score"]
SCAN_COLUMNS = ["from_address", "smart_money_category"] + SCAN_NUMERIC
ENGINEERED = ["relative_gas_price", "volume_per_transaction", "contracts_per_transaction",
              "high_gas_ratio", "sandwich_ratio", "activity_intensity", "sophistication_score",
              "risk_adjusted_volume", "diversification_index"]
CANDIDATES = SCAN_NUMERIC + ENGINEERED
MODEL_NAMES = ["random_forest", "gradient_boosting", "logistic_regression"]
LABEL = "is_smart_money"

# Boosted trees pass over their rows hundreds of times, with so little work each time that
# starting the tasks takes longest. So their partitions hold up to this many wallets.
WALLETS_PER_PARTITION = 100_000


# ------------------------------------------------------------------ inputs

def training_scan(features: DataFrame, categories: DataFrame,
                  settings: Settings = DEFAULTS) -> DataFrame:
    """Scored wallet features with at least ``training_min_transactions``
    transactions, with their cluster category."""
    return (features.where(F.col("transaction_count") >= settings.training_min_transactions)
            .join(categories.select("from_address", "smart_money_category"), "from_address",
                  "left")
            .select(*SCAN_COLUMNS))


def label_expression(settings: Settings = DEFAULTS) -> Column:
    """1 when volume, success and score pass their bounds and at least one
    behaviour signal holds (category, MEV score, gas price, contract rate)."""
    signal = (F.col("smart_money_category").isin("whale", "mev_bot", "institutional")
              | (F.col("mev_score") > 0.3) | (F.col("avg_gas_price") > 5e10)
              | (F.col("contract_interaction_rate") > 0.5))
    rule = ((F.col("total_volume") >= settings.min_transaction_volume)
            & (F.col("success_rate") >= settings.min_success_rate)
            & (F.col("smart_money_score") >= settings.label_min_score)
            & F.coalesce(signal, F.lit(False)))
    return F.coalesce(rule, F.lit(False)).cast("int")


def rule_labels(scan: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return scan.select("from_address", "smart_money_category",
                       label_expression(settings).alias(LABEL))


def label_balance(labels: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row: wallets, positives, their share and a low-share warning."""
    agg = labels.agg(F.count(F.lit(1)).alias("wallets"),
                     F.coalesce(F.sum(LABEL), F.lit(0)).cast("bigint").alias("positives"))
    rate = F.coalesce(F.try_divide(F.col("positives").cast("double"),
                                   F.col("wallets").cast("double")), F.lit(0.0))
    return agg.select("wallets", "positives", rate.alias("positive_rate"),
                      (rate < F.lit(settings.low_positive_rate)).alias("low_positive_warning"))


def gas_price_p90(scan: DataFrame) -> DataFrame:
    """One row: the linearly interpolated 90th percentile of avg_gas_price
    over all training wallets (see ``interpolated_percentile``)."""
    return interpolated_percentile(scan, "avg_gas_price", 0.9, "p90")


def engineered_sql(p90: float | None = None) -> dict[str, str]:
    """SQL expressions of the nine engineered features (``p90`` column when
    no literal is given)."""
    p = "p90" if p90 is None else repr(float(p90))
    n = "CAST(transaction_count AS DOUBLE)"
    return {
        "relative_gas_price": f"avg_gas_price / ({p} + 1e-6)",
        "volume_per_transaction": f"total_volume / {n}",
        "contracts_per_transaction": f"unique_contracts / {n}",
        "high_gas_ratio": f"high_gas_transactions / {n}",
        "sandwich_ratio": f"potential_sandwich_attacks / {n}",
        "activity_intensity": "ln(1 + transactions_per_day) * success_rate",
        "sophistication_score": (f"0.4D * contract_interaction_rate + 0.3D * mev_score"
                                 f" + 0.3D * (high_gas_transactions / {n})"),
        "risk_adjusted_volume": "total_volume * success_rate",
        "diversification_index": f"(unique_recipients + unique_contracts) / ({n} + 1)",
    }


def engineered_features(scan: DataFrame) -> DataFrame:
    """The nine engineered features and the training p90 on every row."""
    with_p90 = scan.crossJoin(F.broadcast(gas_price_p90(scan)))
    exprs = engineered_sql()
    return with_p90.select("from_address", *[F.expr(e).alias(k) for k, e in exprs.items()],
                           "p90")


def featurizer(p90: float) -> SQLTransformer:
    """Pipeline stage: engineered features with the training percentile as a
    literal, and every candidate's null as 0."""
    exprs = engineered_sql(p90)
    cols = [f"coalesce(CAST({c} AS DOUBLE), 0D) AS {c}" for c in SCAN_NUMERIC]
    cols += [f"coalesce(CAST({e} AS DOUBLE), 0D) AS {k}" for k, e in exprs.items()]
    return SQLTransformer(statement=f"SELECT from_address, {', '.join(cols)} FROM __THIS__")


# ------------------------------------------------------------------ split

def _seeded_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("from_address"))


def stratified_split(labels: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """'test' for the first round(share * c) wallets of each class (halves
    up) in seeded-hash order, 'train' for the rest."""
    ranked = global_row_number(
        labels.select("from_address", LABEL, _seeded_hash(settings.split_seed).alias("_h")),
        [F.col(LABEL), F.col("_h"), F.col("from_address")], "_r")
    sizes = labels.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_c"))
    # Two rows (one per class): the window over them is bounded.
    starts = sizes.select(LABEL, "_c", F.coalesce(F.sum("_c").over(
        Window.orderBy(LABEL).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_start"))
    share = F.lit(str(settings.test_share)).cast("decimal(10,6)")
    n_test = F.floor(share * F.col("_c") + F.lit(0.5))
    joined = ranked.join(F.broadcast(starts), LABEL)
    in_class = F.col("_r") - F.col("_start")
    return joined.select("from_address", LABEL,
                         F.when(in_class <= n_test, F.lit("test")).otherwise(F.lit("train"))
                         .alias("split"))


def assign_folds(train: DataFrame, folds: int, seed: int) -> DataFrame:
    """``fold`` 0..folds-1: each class dealt round-robin in seeded-hash order,
    so per-class fold sizes differ by at most one."""
    ranked = global_row_number(
        train.select("from_address", LABEL, _seeded_hash(seed + 1).alias("_h")),
        [F.col(LABEL), F.col("_h"), F.col("from_address")], "_r")
    return ranked.select("from_address", ((F.col("_r") - 1) % folds).cast("int").alias("fold"))


# ------------------------------------------------------------------ selection

def anova_f_scores(rows: DataFrame, candidates: list[str] = CANDIDATES) -> DataFrame:
    """feature, f_score (one-way ANOVA F between label classes) and rank
    (descending score, ties by name, undefined scores last).

    Rows are melted to (feature, label, value) and aggregated per feature and
    class; class moments use Spark's numerically stable variance."""
    melted = rows.select(LABEL, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                 .alias("value")) for c in candidates])).alias("m"))
    per_class = melted.groupBy("m.feature", LABEL).agg(
        F.count(F.lit(1)).alias("n"), F.avg("m.value").alias("mean"),
        F.var_pop("m.value").alias("var"))
    per_feature = per_class.groupBy("feature").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
        F.collect_list(F.struct("n", "mean", "var")).alias("classes"))
    ssb = F.aggregate("classes", F.lit(0.0), lambda acc, c: acc + c["n"] * F.pow(
        c["mean"] - F.col("grand"), 2))
    ssw = F.aggregate("classes", F.lit(0.0), lambda acc, c: acc + c["n"] * c["var"])
    f = F.try_divide(ssb / (F.col("k") - 1), ssw / (F.col("n") - F.col("k")))
    f = F.when(F.col("k") < 2, F.lit(None)).when(
        (ssw == 0) & (ssb > 0), F.lit(float("inf"))).otherwise(f)
    scored = per_feature.select("feature", f.cast("double").alias("f_score"))
    order = F.row_number().over(Window.orderBy(F.col("f_score").desc_nulls_last(),
                                               F.col("feature")))
    # One row per candidate feature (23): a single-partition window is bounded.
    return scored.withColumn("rank", order.cast("int"))


# ------------------------------------------------------------------ models

def class_weights(train: DataFrame) -> DataFrame:
    """One row per class: weight n / (2 * class size)."""
    sizes = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_c"))
    total = train.agg(F.count(F.lit(1)).alias("_n"))
    return sizes.crossJoin(total).select(
        LABEL, (F.col("_n") / (F.lit(2.0) * F.col("_c"))).alias("weight"))


def estimator(name: str, settings: Settings, n_train: int, features_col: str = "features"):
    if name == "random_forest":
        return RandomForestClassifier(
            featuresCol=features_col, labelCol="label", weightCol="weight", numTrees=200,
            maxDepth=10, minInstancesPerNode=2, featureSubsetStrategy="sqrt",
            seed=settings.split_seed)
    if name == "gradient_boosting":
        return GBTClassifier(featuresCol=features_col, labelCol="label", maxIter=150,
                             maxDepth=8, stepSize=0.1, seed=settings.split_seed)
    if name == "logistic_regression":
        return LogisticRegression(featuresCol=features_col, labelCol="label", weightCol="weight",
                                  regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                                  standardization=False, maxIter=1000, tol=1e-9)
    raise ValueError(name)


def standardizer(train: DataFrame, selected: list[str]) -> SQLTransformer:
    """Stage adding ``z_<feature>``: each selected feature centred and scaled
    with the training mean and population deviation (0 when the deviation
    is 0). The statistics come from one aggregate row."""
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in selected],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in selected]).first()
    exprs = []
    for c in selected:
        m, s = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        exprs.append(f"0D AS z_{c}" if s == 0 else f"({c} - ({m!r}D)) / ({s!r}D) AS z_{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def fit_pipeline(name: str, selected: list[str], fit_rows: DataFrame,
                 settings: Settings) -> Pipeline:
    """Assembler (after standardisation for the linear model) and estimator."""
    stages, inputs = [], selected
    if name == "logistic_regression":
        stages.append(standardizer(fit_rows, selected))
        inputs = [f"z_{c}" for c in selected]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(estimator(name, settings, fit_rows.count()))
    return Pipeline(stages=stages)


def in_few_partitions(rows: DataFrame, wallets: int) -> DataFrame:
    """``rows`` in as many partitions as that number of wallets fills, or fewer."""
    return rows.coalesce(1 + wallets // WALLETS_PER_PARTITION)


def probability_one() -> Column:
    """Probability of class 1 from the model's probability vector."""
    return vector_to_array(F.col("probability"))[1]


def auc(scored: DataFrame) -> float | None:
    """ROC AUC of ``p`` against ``label`` (ties count one half); None when a
    class is missing."""
    counts = scored.agg(F.count_if(F.col("label") == 1).alias("pos"),
                        F.count_if(F.col("label") == 0).alias("neg")).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label",
                                         metricName="areaUnderROC", numBins=0).evaluate(scored)


@dataclass
class TrainingResult:
    selected: list[str]
    p90: float
    models: dict[str, PipelineModel]
    holdout: dict[str, float | None]
    cv: dict[str, list[float | None]]
    chosen: str
    rows: DataFrame              # one row per wallet: features, label, split, weight
    f_scores: DataFrame
    settings: dict = field(default_factory=dict)
    trained_at: str = ""

    def cv_mean(self, name: str) -> float | None:
        vals = [v for v in self.cv[name] if v is not None]
        return sum(vals) / len(vals) if vals else None

    def cv_std(self, name: str) -> float | None:
        vals = [v for v in self.cv[name] if v is not None]
        if not vals:
            return None
        m = sum(vals) / len(vals)
        return (sum((v - m) ** 2 for v in vals) / len(vals)) ** 0.5


def model_rows(scan: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per training wallet: the scan columns, label, split, fold
    (training rows) and class weight. The split rows are kept, as folds, weights
    and the result all read them."""
    labels = rule_labels(scan, settings)
    split = stratified_split(labels, settings)
    rows = materialize(scan.join(split, "from_address"))
    folds = assign_folds(rows.where(F.col("split") == "train"), settings.cv_folds,
                         settings.split_seed)
    rows = rows.join(folds, "from_address", "left")
    weights = class_weights(rows.where(F.col("split") == "train"))
    # The label is declared binary, so models know both classes even when a
    # sample holds only one.
    binary = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    return rows.join(F.broadcast(weights), LABEL, "left").withColumn(
        "label", F.col(LABEL).cast("double").alias("label", metadata=binary))


class SingleClassError(ValueError):
    """The training rows do not hold both label classes."""


def training_classes(rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.where(F.col("split") == "train").select(LABEL).distinct().collect()}


def train(scan: DataFrame, settings: Settings = DEFAULTS, parallelism: int = 6,
          require_both_classes: bool = True, names: list[str] = MODEL_NAMES,
          folds: bool = True, candidates: list[str] = CANDIDATES) -> TrainingResult:
    """Label, engineer, split, select, fit the models ``names`` with five-fold
    cross-validation, and choose the best by mean CV AUC. Without ``folds``
    the models are only fitted, and none is compared. Features are selected
    from ``candidates``.

    With ``require_both_classes`` (the training job), training rows of a
    single class raise ``SingleClassError`` before anything is fitted.
    Otherwise the models are still fitted -- the label is declared binary,
    so each predicts the one class it saw -- and AUCs are null.
    """
    rows = materialize(model_rows(scan, settings))
    classes = training_classes(rows)
    if require_both_classes and classes != {0, 1}:
        raise SingleClassError("training rows must hold both label classes; found "
                               f"{sorted(classes)} -- no model was fitted")
    balance = label_balance(rows.select(LABEL), settings).first()
    if balance["low_positive_warning"]:
        log.warning("positive labels are rare: %.4f of %d wallets",
                    balance["positive_rate"], balance["wallets"])
    p90 = gas_price_p90(scan).first()["p90"] or 0.0
    featurized = featurizer(p90).transform(rows).join(
        rows.select("from_address", LABEL, "label", "split", "fold", "weight"), "from_address")
    featurized = materialize(featurized)
    f_scores = anova_f_scores(featurized.where(F.col("split") == "train"), candidates).persist()
    selected = [r.feature for r in f_scores.where(F.col("rank") <= settings.selected_feature_count)
                .orderBy("rank").collect()]

    train_f = featurized.where(F.col("split") == "train")
    test_f = featurized.where(F.col("split") == "test")
    tasks = [(name, None) for name in names] + \
        [(name, k) for name in names for k in range(settings.cv_folds if folds else 0)]
    tasks.sort(key=lambda task: task[0] != "gradient_boosting")  # the longest fits start first

    def run(task):
        name, k = task
        if k is None:
            fit_rows, eval_rows = train_f, test_f
        else:
            fit_rows = train_f.where(F.col("fold") != k)
            eval_rows = train_f.where(F.col("fold") == k)
        if name == "gradient_boosting":
            fit_rows = in_few_partitions(fit_rows, balance["wallets"])
        model = fit_pipeline(name, selected, fit_rows, settings).fit(fit_rows)
        scored = model.transform(eval_rows).select("label", probability_one().alias("p"))
        return task, model, auc(scored)

    # Fits are independent Spark jobs; running them from a few threads lets
    # their small stages share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, tasks))
    fitted, holdout, cv = {}, {}, {name: [] for name in names}
    for (name, k), model, score in results:
        if k is None:
            fitted[name] = PipelineModel(stages=[featurizer(p90)] + model.stages)
            holdout[name] = score
        else:
            cv[name].append(score)
    result = TrainingResult(selected, p90, fitted, holdout, cv, "", rows, f_scores,
                            asdict(settings), dt.datetime.now(dt.timezone.utc).isoformat())
    if folds:
        result.chosen = max(names, key=lambda n: (result.cv_mean(n) if result.cv_mean(n) is not None
                                                  else float("-inf"), -names.index(n)))
    return result


# ------------------------------------------------------------------ reports

def test_predictions(result: TrainingResult, name: str | None = None) -> DataFrame:
    """from_address, is_smart_money, probability and prediction (p >= 0.5) of
    a model (the chosen one by default) on the test wallets."""
    model = result.models[name or result.chosen]
    test = result.rows.where(F.col("split") == "test")
    scored = model.transform(test).select("from_address", probability_one().alias("probability"))
    return (test.select("from_address", LABEL).join(scored, "from_address")
            .withColumn("prediction", (F.col("probability") >= 0.5).cast("int")))


def holdout_table(result: TrainingResult) -> DataFrame:
    spark = result.rows.sparkSession
    return spark.createDataFrame([(n, result.holdout[n]) for n in MODEL_NAMES],
                                 "model string, auc double")


def cv_table(result: TrainingResult) -> DataFrame:
    spark = result.rows.sparkSession
    return spark.createDataFrame(
        [(n, result.cv_mean(n), result.cv_std(n), sum(v is not None for v in result.cv[n]))
         for n in MODEL_NAMES],
        "model string, cv_mean double, cv_std double, folds int")


def choice_table(result: TrainingResult) -> DataFrame:
    spark = result.rows.sparkSession
    n = result.chosen
    return spark.createDataFrame([(n, result.cv_mean(n), result.holdout[n])],
                                 "model string, cv_mean double, auc double")


def importance_table(result: TrainingResult, top: int = 15) -> DataFrame:
    spark = result.rows.sparkSession
    schema = "feature string, importance double, rank int"
    if result.chosen == "logistic_regression":
        return spark.createDataFrame([], schema)
    weights = result.models[result.chosen].stages[-1].featureImportances.toArray().tolist()
    pairs = sorted(zip(result.selected, weights), key=lambda p: (-p[1], p[0]))[:top]
    return spark.createDataFrame([(f, float(w), i + 1) for i, (f, w) in enumerate(pairs)], schema)


def classification_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted
    averages, and accuracy, from (is_smart_money, prediction) rows."""
    y, p = F.col(LABEL), F.col("prediction")
    c = predictions.agg(
        *[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)])

    def div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    rows = []
    for k in (0, 1):
        tp = F.col(f"c{k}{k}")
        pred = F.col(f"c0{k}") + F.col(f"c1{k}")
        support = F.col(f"c{k}0") + F.col(f"c{k}1")
        prec, rec = div(tp, pred), div(tp, support)
        f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
        rows.append(F.struct(F.lit(str(k)).alias("label"), prec.alias("precision"),
                             rec.alias("recall"), f1.alias("f1"),
                             support.cast("bigint").alias("support")))
    per_class = c.select(F.array(*rows).alias("r")).select(F.explode("r").alias("r")).select("r.*")
    totals = per_class.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
        F.sum("support").cast("bigint").alias("n"))
    acc = c.select(div(F.col("c00") + F.col("c11"),
                       F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")).alias("a"))
    def row(label: str, p: str, r: str, f: str) -> Column:
        return F.struct(F.lit(label).alias("label"), F.col(p).cast("double").alias("precision"),
                        F.col(r).cast("double").alias("recall"), F.col(f).cast("double").alias("f1"),
                        F.col("n").alias("support"))

    summary = totals.crossJoin(acc).select(F.explode(F.array(
        row("macro avg", "mp", "mr", "mf"), row("weighted avg", "wp", "wr", "wf"),
        row("accuracy", "a", "a", "a"))).alias("r")).select("r.*")
    return per_class.unionByName(summary)


# ------------------------------------------------------------------ bundle

def save_bundle(result: TrainingResult, path: str) -> None:
    """Save the chosen model as a PipelineModel with its metadata: selected
    features, the training percentile, settings, time and importances.
    ``path`` must not exist yet; an existing bundle is never replaced."""
    result.models[result.chosen].write().save(f"{path}/model")
    spark = result.rows.sparkSession
    meta = {"model_type": result.chosen, "selected_features": result.selected,
            "training_p90": result.p90, "settings": result.settings,
            "trained_at": result.trained_at}
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").write \
        .mode("errorifexists").parquet(f"{path}/metadata")
    importance_table(result).write.mode("errorifexists").parquet(f"{path}/feature_importance")


def load_bundle(spark, path: str) -> tuple[PipelineModel, dict]:
    """Load a saved bundle; raises FileNotFoundError when none was saved."""
    from walletscope.sources.tables import read_parquet_or_none
    saved = read_parquet_or_none(spark, f"{path}/metadata")
    if saved is None:
        raise FileNotFoundError(f"no saved wallet classifier at {path}")
    meta = json.loads(saved.first()["metadata"])
    return PipelineModel.load(f"{path}/model"), meta


def predict(model: PipelineModel, scan: DataFrame, threshold: float = 0.8) -> DataFrame:
    """from_address, probability of class 1 and is_smart_money (p >= threshold)."""
    scored = model.transform(scan).select("from_address", probability_one().alias("probability"))
    return scored.withColumn("is_smart_money", F.col("probability") >= F.lit(threshold))


# ------------------------------------------------------------------ oracle SQL

def _engineered_sql() -> str:
    from walletscope.operators.wallets import STATISTICS_CTE
    return f"""WITH {STATISTICS_CTE},
scan AS (SELECT * FROM scores WHERE transaction_count >= 10),
pct AS (SELECT quantile_cont(avg_gas_price, 0.9) AS p90 FROM scan)
SELECT from_address,
       avg_gas_price / (p90 + 1e-6) AS relative_gas_price,
       total_volume / transaction_count AS volume_per_transaction,
       unique_contracts / transaction_count::DOUBLE AS contracts_per_transaction,
       high_gas_transactions / transaction_count::DOUBLE AS high_gas_ratio,
       potential_sandwich_attacks / transaction_count::DOUBLE AS sandwich_ratio,
       ln(1 + transactions_per_day) * success_rate AS activity_intensity,
       0.4e0 * contract_interaction_rate + 0.3e0 * mev_score
         + 0.3e0 * (high_gas_transactions / transaction_count::DOUBLE) AS sophistication_score,
       total_volume * success_rate AS risk_adjusted_volume,
       (unique_recipients + unique_contracts) / (transaction_count + 1)::DOUBLE
         AS diversification_index,
       p90
FROM scan, pct"""


ENGINEERED_FEATURES_SQL = _engineered_sql()
