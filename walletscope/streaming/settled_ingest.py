"""Streaming ingest into a lake that corrects itself.

Blocks and receipts are two streams of landed files in one query. A batch only tells which
block numbers changed; the landed files themselves stay the record. The lake is partitioned
by ranges of block numbers (``block_range``), and a batch writes anew the ranges that

* got a block or a receipt, early or late, or
* hold other blocks than those that survive now (see ``operators.settled_chain``).

Each range is replaced whole, by Spark's dynamic partition overwrite, with what follows from
the landed files. So a batch that is replayed after a failure gives the same lake, as does
any order of landing.

Beside its transactions a range holds a row without a ``hash`` for each surviving block, and
one for the range. They tell the next batch what the lake holds, and let a range be replaced
that has lost its last transaction. ``read_settled_lake`` leaves them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletscope.operators.ingest import INGESTED_COLUMNS, attach_receipts, first_of_each, flattened_blocks
from walletscope.operators.settled_chain import HEADER, span_to_settle, surviving_blocks
from walletscope.schemas import RAW_BLOCK, RECEIPT
from walletscope.session import materialize, pin_utc
from walletscope.sources.tables import read_parquet_or_none

SETTLED_COLUMNS = ["hash", "block_hash", *INGESTED_COLUMNS[1:]]


def _range_of(number: Column, range_size: int) -> Column:
    return F.floor(number / F.lit(range_size)).cast("long")


def block_transactions(blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per block number and transaction, with its block's hash and its receipt of that
    number. ``blocks`` holds one block per number, which may come in copies."""
    rows = attach_receipts(flattened_blocks(blocks, F.col("hash").alias("block_hash")), receipts,
                           on=("hash", "block_number"), keep=("block_hash",))
    return first_of_each(rows, ["hash", "block_number"], F.struct("tx_index")).select(*SETTLED_COLUMNS)


def _held_blocks(spark: SparkSession, lake_path: str) -> DataFrame | None:
    lake = read_parquet_or_none(spark, lake_path)
    return None if lake is None else lake.where("hash is null and block_hash is not null").select(
        F.col("block_range").cast("long").alias("block_range"), F.col("block_number").alias("number"),
        F.col("block_hash").alias("hash"))


def refresh_lake(blocks: DataFrame, receipts: DataFrame, changed: DataFrame, lake_path: str,
                 range_size: int = 1000) -> None:
    """Bring the lake up to date after blocks or receipts of the numbers ``changed`` have landed.

    ``blocks`` and ``receipts`` are all landed ones; only those around the changed numbers are read."""
    spark = blocks.sparkSession
    low, high = changed.agg(F.min("number"), F.max("number")).first()
    if low is None:
        return
    touched = changed.where("number is not null").select(_range_of(F.col("number"), range_size).alias("block_range"))
    top = (high // range_size + 1) * range_size - 1
    headers = blocks.select(*HEADER)
    below, above = span_to_settle(headers, low, top)
    bottom = below // range_size * range_size
    surviving = materialize(
        surviving_blocks(headers.where(F.col("number").between(bottom, above))).where(F.col("number") <= top)
        .select(_range_of(F.col("number"), range_size).alias("block_range"), "number", "hash"))
    held = _held_blocks(spark, lake_path)
    if held is not None:
        both = surviving.unionByName(held.where(
            F.col("block_range").between(bottom // range_size, top // range_size)))
        differing = both.groupBy(*both.columns).count().where("count = 1")
        touched = touched.unionByName(differing.select("block_range"))
    touched = materialize(touched.distinct())

    standing = surviving.join(touched, "block_range", "left_semi")
    landed = (blocks.where(F.col("number").between(bottom, top))
              .join(standing.select("number", "hash"), ["number", "hash"], "left_semi"))
    own = (receipts.where(F.col("block_number").between(bottom, top))
           .withColumn("block_range", _range_of(F.col("block_number"), range_size))
           .join(touched, "block_range", "left_semi").drop("block_range"))
    rows = block_transactions(landed, own)
    marks = touched.unionByName(standing, allowMissingColumns=True).select(
        "block_range", F.col("number").alias("block_number"), F.col("hash").alias("block_hash"))
    (rows.withColumn("block_range", _range_of(F.col("block_number"), range_size))
     .unionByName(marks, allowMissingColumns=True)
     .repartition("block_range", F.pmod(F.xxhash64("hash"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("block_range").parquet(lake_path))


def start_settled_ingest(spark: SparkSession, blocks_path: str, receipts_path: str, lake_path: str,
                         checkpoint_path: str, range_size: int = 1000, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest over the folders (or globs) where block and receipt files land.

    A restart with the same ``checkpoint_path`` goes on after the last finished batch. Keep
    ``range_size``, the block numbers of a partition, for the life of a lake."""
    pin_utc(spark)

    def landing(schema, path: str, number: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path).select(F.col(number).alias("number"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_lake(spark.read.schema(RAW_BLOCK).parquet(blocks_path),
                     spark.read.schema(RECEIPT).parquet(receipts_path), batch, lake_path, range_size)

    changed = landing(RAW_BLOCK, blocks_path, "number").unionByName(landing(RECEIPT, receipts_path, "block_number"))
    writer = changed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def read_settled_lake(spark: SparkSession, lake_path: str) -> DataFrame | None:
    """One row per transaction of the surviving blocks, None before the first batch.

    A transaction that several surviving blocks hold is taken from the lowest one."""
    lake = read_parquet_or_none(spark, lake_path)
    return None if lake is None else first_of_each(
        lake.where("hash is not null"), ["hash"], F.struct("block_number", "tx_index")).select(*SETTLED_COLUMNS)
