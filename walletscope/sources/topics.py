"""Topic sources and sinks.

The jobs consume topic messages as rows of (topic, partition, offset,
received_at, message). Landed topic files already have that shape; a broker
stream is mapped to it here, so the decoding and scoring code never depends
on where messages come from. The Kafka connector must be on the classpath
(``spark-sql-kafka``); it is not bundled with the engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                   starting_offsets: str = "latest", options: dict[str, str] | None = None
                   ) -> DataFrame:
    """A streaming DataFrame of topic messages in the engine's row shape."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic", F.col("partition").cast("int").alias("partition"), "offset",
        F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("message"))


def kafka_publisher(bootstrap_servers: str, options: dict[str, str] | None = None):
    """A ``publish(df, topic)`` callback for the streaming jobs: writes the
    ``key`` and ``value`` string columns of a micro-batch to a topic."""

    def publish(df: DataFrame, topic: str) -> None:
        writer = (df.select(F.col("key").cast("string"), F.col("value").cast("string"))
                  .write.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", topic))
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()

    return publish


def folder_publisher(root: str):
    """A ``publish(df, topic)`` callback appending messages to
    ``<root>/<topic>`` as Parquet (for tests and file-based deployments)."""

    def publish(df: DataFrame, topic: str) -> None:
        df.select("key", "value").write.mode("append").parquet(f"{root}/{topic}")

    return publish
