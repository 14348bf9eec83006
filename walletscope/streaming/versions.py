"""Tables that a streaming job writes batch by batch.

Each micro-batch writes its output to ``<table>/batch_id=<n>/attempt=<id>``. A
batch that is replayed after a failure keeps an output that was finished and
otherwise writes a new attempt; readers take finished attempts only. So nothing
is lost, doubled or deleted, wherever the first attempt stopped.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def finished_outputs(spark: SparkSession, table: str, batch_id: int | None = None) -> dict[int, str]:
    """The folder of each batch's finished output, or of one batch's."""
    batch = "*" if batch_id is None else batch_id
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/batch_id={batch}/attempt=*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    folders = sorted(status.getPath().getParent().toString() for status in found or [])
    return {int(re.search(r"/batch_id=(\d+)/attempt=[^/]*$", f)[1]): f for f in folders}


def write_batch_output(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write one batch's rows, unless an earlier attempt finished that; return what was written.

    The rows are worked out in either case: a stateful stream has to reach its next state."""
    spark = df.sparkSession
    if finished_outputs(spark, table, batch_id):
        df.write.format("noop").mode("overwrite").save()
    else:
        df.write.parquet(f"{table}/batch_id={batch_id}/attempt={uuid.uuid4()}")
    return spark.read.schema(df.schema).parquet(finished_outputs(spark, table, batch_id)[batch_id])


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of all finished batches with their batch_id; None without a batch."""
    folders = list(finished_outputs(spark, table).values())
    return spark.read.option("basePath", table).parquet(*folders).drop("attempt") if folders else None
