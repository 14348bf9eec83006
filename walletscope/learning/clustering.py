"""Behaviour clusters of wallets: scaled features, k-means and category names.

Scaling divides each feature by its sample standard deviation over all
wallets without centring. The eleven deviations come from one global
aggregate -- a single row, so attaching it to every wallet is a broadcast of
a proven one-row table. k-means is MLlib's distributed Lloyd iteration, run
until no centre moves any more, so that every centre is the mean of its members.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.session import materialize

CLUSTER_FEATURES = ["total_volume", "avg_transaction_value", "transaction_count", "success_rate",
                    "avg_gas_price", "unique_recipients", "unique_contracts",
                    "transactions_per_day", "recipient_diversity", "contract_interaction_rate",
                    "mev_score"]

# Category names of cluster ids 0-3; any other id is retail.
CATEGORY_BY_CLUSTER = {0: "whale", 1: "mev_bot", 2: "active_trader", 3: "institutional"}
DEFAULT_CATEGORY = "retail"

# A centre that moves less than this, in standard deviations, stands still. Executors'
# sums arrive in any order and round differently each time, so a distance of exactly 0
# is reached only by chance.
CENTRE_AT_REST = 1e-9


def cluster_features(features: DataFrame, columns: list[str] = CLUSTER_FEATURES) -> DataFrame:
    """from_address and ``features``: each value (null as 0) divided by the
    feature's sample standard deviation over all wallets; 0 where that
    deviation is 0 or undefined."""
    filled = features.select("from_address", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                                               .alias(c) for c in columns])
    deviations = filled.agg(*[F.stddev_samp(c).alias(f"_s_{c}") for c in columns])
    joined = filled.crossJoin(F.broadcast(deviations))

    def scaled(c: str) -> Column:
        s = F.col(f"_s_{c}")
        return F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise(F.col(c) / s)

    return joined.select("from_address", F.array(*[scaled(c) for c in columns]).alias("features"))


def fit_kmeans(scaled: DataFrame, settings: Settings = DEFAULTS, max_iter: int = 300):
    """A converged model and its input; a run that hits ``max_iter`` is repeated
    with ten times as many iterations, and fails if those don't suffice."""
    data = scaled.select("from_address", array_to_vector("features").alias("v"))
    for limit in (max_iter, 10 * max_iter):
        model = KMeans(k=settings.cluster_count, seed=settings.cluster_seed, featuresCol="v",
                       predictionCol="cluster", maxIter=limit, tol=CENTRE_AT_REST).fit(data)
        if model.summary.numIter < limit:
            return model, data
    raise RuntimeError(f"k-means did not converge within {10 * max_iter} iterations")


def numbered_by_centre(model) -> Column:
    """Cluster numbers by descending centre, the total volume first: k-means
    numbers its clusters by chance, and their categories hang on the number."""
    centres = [tuple(c) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i], reverse=True)
    return F.array(*(F.lit(order.index(i)) for i in range(len(centres))))[F.col("cluster")]


def wallet_clustering(scaled: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """from_address and cluster (0 .. k-1) by k-means on the scaled features, which are
    kept, so that their deviations aren't computed again by every step.
    No wallets give no rows (there is nothing to fit)."""
    scaled = materialize(scaled)
    if scaled.isEmpty():
        return scaled.select("from_address", F.lit(None).cast("int").alias("cluster"))
    model, data = fit_kmeans(scaled, settings)
    return model.transform(data).select("from_address", numbered_by_centre(model).cast("int").alias("cluster"))


def category_of(cluster: Column) -> Column:
    expr = None
    for cid, name in CATEGORY_BY_CLUSTER.items():
        expr = (F.when(cluster == cid, F.lit(name)) if expr is None
                else expr.when(cluster == cid, F.lit(name)))
    return expr.otherwise(F.lit(DEFAULT_CATEGORY))


def cluster_category(clusters: DataFrame) -> DataFrame:
    return clusters.select("from_address", "cluster",
                           category_of(F.col("cluster")).alias("smart_money_category"))


def named_segments(clusters: DataFrame, features: DataFrame) -> DataFrame:
    """Each wallet's cluster, named by what the cluster's wallets do on average.

    The first name whose limit the means reach counts. So a name keeps its
    meaning however k-means numbers the clusters, and clusters may share one.
    """
    wallets = clusters.join(features.select(
        "from_address", "avg_transaction_value", "mev_score", "transactions_per_day", "total_volume"), "from_address")
    name = (F.when(F.avg("avg_transaction_value") >= 1000, "whale")
            .when(F.avg("mev_score") > 0.3, "mev_bot")
            .when(F.avg("transactions_per_day") >= 10, "active_trader")
            .when(F.avg("total_volume") >= 10000, "institutional")
            .otherwise(DEFAULT_CATEGORY))
    names = wallets.groupBy("cluster").agg(name.alias("smart_money_category"))
    return clusters.join(names, "cluster").select("from_address", "cluster", "smart_money_category")


def categorize_wallets(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """from_address, cluster and smart_money_category for every wallet."""
    return cluster_category(wallet_clustering(cluster_features(features), settings))
