"""The transaction lake: typed open, time-range scan and idempotent append.

The lake is a Parquet table partitioned by ``block_date`` (UTC date of
``block_timestamp``). A time-range scan filters on ``block_timestamp`` and,
when the table carries ``block_date``, on the partition column too, so the
scan prunes whole partitions as well as row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.schemas import LAKE_TRANSACTION
from walletscope.session import pin_utc
from walletscope.sources.tables import read_parquet_or_none


class LakeSchemaError(ValueError):
    """The lake's columns or types differ from the fixed transaction schema."""


def _schema_mismatch(actual, expected) -> list[str]:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name}: {found[field.name].simpleString()} != {field.dataType.simpleString()}")
    return problems


def load_transactions_or_empty(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Open the lake at ``path`` with the fixed transaction schema, restricted to
    the block times from ``start`` to ``end`` where they are given.

    A location that does not exist gives an empty DataFrame with the schema,
    so a scheduled job can stop early. Every other failure (unreadable files,
    a column of another type) is raised, never turned into an empty result.
    """
    pin_utc(spark)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if (exc.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LAKE_TRANSACTION)
        raise
    problems = _schema_mismatch(df.schema, LAKE_TRANSACTION)
    if problems:
        raise LakeSchemaError(f"transaction lake at {path}: " + "; ".join(problems))
    # The range comes before the projection: it also filters the partition column.
    return time_range_scan(df, start, end).select(*[F.col(f.name) for f in LAKE_TRANSACTION.fields])


def _as_bound(value) -> F.Column | None:
    """A bound given as a date means midnight (00:00 UTC) of that date."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    if isinstance(value, dt.date):
        return F.lit(dt.datetime(value.year, value.month, value.day)).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def time_range_scan(txs: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= block_timestamp <= end``; each bound is optional.

    Bounds are inclusive. A date-only bound is midnight at the start of that
    day, so an end date excludes almost all of the day it names. Repeated rows
    are kept. When the input has the ``block_date`` partition column, the
    same bounds are applied to it so that partitions outside are never read.
    """
    lo, hi = _as_bound(start), _as_bound(end)
    has_partition = "block_date" in txs.columns
    if lo is not None:
        txs = txs.where(F.col("block_timestamp") >= lo)
        if has_partition:
            txs = txs.where(F.col("block_date") >= F.to_date(lo))
    if hi is not None:
        txs = txs.where(F.col("block_timestamp") <= hi)
        if has_partition:
            txs = txs.where(F.col("block_date") <= F.to_date(hi))
    return txs


def default_window(as_of: dt.datetime, lookback_days: int) -> tuple[dt.datetime, dt.datetime]:
    """Batch window for a run at ``as_of``: 00:00 UTC ``lookback_days`` before
    the run date, to 00:00 UTC of the run date."""
    day = dt.datetime(as_of.year, as_of.month, as_of.day)
    return day - dt.timedelta(days=lookback_days), day


def append_to_lake(rows: DataFrame, path: str) -> None:
    """Append transactions to the lake at ``path``, partitioned by UTC block date.

    Hashes the lake already holds are skipped (left anti join on ``hash``),
    and copies within ``rows`` count once, so re-running over the same blocks
    -- or replaying a micro-batch -- adds nothing twice. Only the lake's
    partitions from the first to the last date of ``rows`` are read for that.

    The lake keeps its fixed schema: ``value`` is a double. The exact amount of
    ingested rows stays beside it in ``exact_value``.
    """
    spark = rows.sparkSession
    pin_utc(spark)
    new = (rows.dropDuplicates(["hash"])
           .withColumns({"exact_value": F.col("value").cast("decimal(38,18)"),
                         "value": F.col("value").cast("double"),
                         "ingested_at": F.current_timestamp(),
                         "block_date": F.to_date("block_timestamp")}))
    existing = read_parquet_or_none(spark, path, "hash string, block_date date")
    if existing is not None:
        dates = rows.agg(F.min(F.to_date("block_timestamp")), F.max(F.to_date("block_timestamp"))).first()
        landed = existing.where(F.col("block_date").between(*map(F.lit, dates)) | F.col("block_date").isNull())
        new = new.join(landed.select("hash"), "hash", "left_anti")
    (new
     .write.mode("append").partitionBy("block_date").parquet(path))


# DuckDB statement of the whole lake, as returned by an unbounded scan or a
# typed open of an existing location (the view is named after the table).
WHOLE_LAKE_SQL = """SELECT hash, block_number, block_timestamp, from_address, to_address, value,
       gas_price, gas_used, gas_limit, status, input_data, contract_address, token_transfers,
       tx_index, ingested_at
FROM chain_txs"""
