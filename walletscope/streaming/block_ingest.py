"""Streaming ingest of landed block files into the transaction lake.

Block files are read as a file stream; receipts are a static side table. Each
micro-batch is turned into typed transaction rows and appended to the lake
through ``foreachBatch``. The append skips hashes the lake already holds, so
a micro-batch replayed after a failure (the checkpoint records a batch only
once its sink write has finished) adds nothing twice, and a block landed
twice is emitted once.

Progress is kept in the stream checkpoint; the high-water mark -- the largest
block number processed so far -- is recorded per micro-batch in a small
progress table beside the lake. Rows are selected by the ``start_after``
bound and de-duplicated by hash rather than dropped for being below the
high-water mark, so a block file that lands late is still ingested and the
final lake does not depend on how files were split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletscope.operators.ingest import ingest_landed_blocks
from walletscope.schemas import RAW_BLOCK
from walletscope.session import pin_utc
from walletscope.sources.lake import append_to_lake
from walletscope.sources.tables import read_parquet_or_none


def high_water_mark(spark: SparkSession, progress_path: str) -> int | None:
    """Largest block number processed so far, or None before the first batch."""
    progress = read_parquet_or_none(spark, progress_path)
    if progress is None:
        return None
    return progress.agg(F.max("high_water_mark")).first()[0]


def start_block_ingest(spark: SparkSession, blocks_path: str, receipts: DataFrame,
                       lake_path: str, checkpoint_path: str, start_after: int | None = None,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream; returns the running query.

    ``blocks_path`` is a folder (or glob) where block files land. With
    ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling. Restarting with the same ``checkpoint_path``
    resumes after the last committed micro-batch.
    """
    pin_utc(spark)
    reader = spark.readStream.schema(RAW_BLOCK)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    blocks = reader.parquet(blocks_path)
    if start_after is not None:
        blocks = blocks.where(F.col("number") > F.lit(start_after))
    progress_path = lake_path.rstrip("/") + "_progress"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        low, top = batch.agg(F.min("number"), F.max("number")).first()
        # The bounds reach the scan, so a batch reads the receipts of its own blocks only.
        own = receipts.where(F.col("block_number").between(low, top)) if top is not None else receipts.limit(0)
        append_to_lake(ingest_landed_blocks(batch, own), lake_path)
        if top is not None:
            previous = high_water_mark(batch.sparkSession, progress_path)
            mark = top if previous is None else max(previous, top)
            batch.sparkSession.createDataFrame(
                [(batch_id, mark)], "batch_id long, high_water_mark long") \
                .write.mode("append").parquet(progress_path)

    writer = blocks.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="2 seconds")
    return writer.start()
