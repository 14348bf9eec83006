"""Session helpers: build a session with the engine's settings and find the
shared folder for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC dates and hours, adaptive execution with
# skew-join splitting and partition coalescing, and no web UI.
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "walletscope",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in ENGINE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Dates, hours and ISO text are UTC throughout the engine."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, from ``spark.checkpoint.dir``.

    Jobs write state, stream checkpoints and intermediate tables there so that
    a lost executor or a restarted job finds them again. On a cluster the
    setting must be present: the engine never falls back to a machine-local
    folder there. Only a local-mode session, where the one machine is the
    whole cluster, gets a fresh temporary folder when the setting is unset.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="walletscope-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, name: str) -> str:
    """The lasting place of a published table: each run replaces its snapshot."""
    return f"{shared_dir(spark)}/tables/{name}"


def set_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder, when not already set."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame
    reading it back, with a short plan.

    Long pipelines (features, clustering, model rows) are reused by many
    later steps; cutting their lineage keeps every later plan small and
    makes a lost executor recompute from the checkpoint, not from the lake.
    """
    set_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_small(df, key: str):
    """``materialize`` for a table much smaller than what it is made from.

    Such a table comes in as many partitions as the large shuffles before it, and every
    later pass, such as a step of a model fit, would run a task for each. Dealt anew, it
    gets the few partitions that its own size needs. The deal is by a hash of ``key``, as
    Spark leaves out a repartition by a column that already partitions the rows. Each
    partition is sorted by ``key``, since seeded fits draw rows by their position.
    """
    return materialize(df.repartition(F.xxhash64(key)).sortWithinPartitions(key))
