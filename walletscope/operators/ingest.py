"""From landed blocks and receipts to typed transaction rows.

Blocks arrive as one row per block file with a nested transaction list, and
receipts as one row per transaction with a nested log list. Flattening is an
``explode`` (no shuffle). A transaction may come several times: with copies of its
block, or with a block that replaced another one. One shuffle by its hash both brings
its receipt and leaves one row of it. Token transfers are decoded from the
receipt's own log list with higher-order functions, so the receipt is never
exploded and regrouped; only the uint256 base conversion runs in Python, on
Arrow batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from walletscope.config import DEFAULTS, TRANSFER_EVENT_TOPIC, Settings
from walletscope.functions.hexcodec import (
    HEX_DIGITS, _hex_text_to_decimal, address_from_topic, has_hex_digits, hex_body,
    hex_to_decimal_text, wei_to_eth_exact)
from walletscope.schemas import TOKEN_TRANSFERS

NORMALIZED_COLUMNS = ["hash", "block_number", "block_timestamp", "from_address", "to_address",
                      "value", "gas_price", "gas_limit", "input_data", "tx_index"]

INGESTED_COLUMNS = ["hash", "block_number", "block_timestamp", "from_address", "to_address",
                    "value", "gas_price", "gas_used", "gas_limit", "status", "input_data",
                    "contract_address", "token_transfers", "tx_index", "receipt_missing"]


def first_of_each(rows: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """For each value of ``keys`` the row that comes first by ``order``."""
    return (rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
            .agg(F.min_by(F.struct(*rows.columns), order).alias("_row")).select("_row.*"))


def one_row_each(txs: DataFrame, *then: Column) -> DataFrame:
    """One row per transaction hash. A transaction that several blocks hold is taken from the
    lowest number, and there from the latest block, ``then`` by further columns."""
    return first_of_each(txs, ["hash"], F.struct(
        "block_number", (-F.unix_micros("block_timestamp")).alias("age"), "tx_index", *then))


def normalize_raw_transactions(blocks: DataFrame) -> DataFrame:
    """One normalised row per distinct transaction hash of the landed blocks."""
    return one_row_each(flattened_blocks(blocks))


def flattened_blocks(blocks: DataFrame, *keep: Column) -> DataFrame:
    """One normalised row per transaction of each landed block, copies included,
    with the block's columns ``keep``.

    Addresses are lower-cased, a missing recipient becomes '', wei text
    becomes exact ETH (decimal(36,18)), and the block's epoch seconds become a
    UTC timestamp. A block with an empty list gives no rows.
    """
    flat = blocks.select(
        F.col("number").alias("block_number"),
        F.timestamp_seconds("timestamp").alias("block_timestamp"),
        *keep, F.explode("transactions").alias("tx"))
    return flat.select(
        F.col("tx.hash").alias("hash"), *[c for c in flat.columns if c != "tx"],
        F.lower("tx.from").alias("from_address"),
        F.coalesce(F.lower("tx.to"), F.lit("")).alias("to_address"),
        wei_to_eth_exact(F.col("tx.value"), 36).alias("value"),
        F.col("tx.gasPrice").alias("gas_price"),
        F.col("tx.gas").alias("gas_limit"),
        F.col("tx.input").alias("input_data"),
        F.col("tx.transactionIndex").alias("tx_index"))


def is_transfer_log(log: Column) -> Column:
    """A Transfer event: at least three topics, the Transfer signature as
    topic 0 (any hex case) and data holding hex digits."""
    return ((F.size(log["topics"]) >= 3)
            & (F.lower(log["topics"][0]) == F.lit(TRANSFER_EVENT_TOPIC))
            & F.coalesce(has_hex_digits(log["data"]), F.lit(False)))


def token_transfer_events(receipts: DataFrame) -> DataFrame:
    """One row per Transfer log: tx_hash, log_index (0-based position in the
    receipt's logs), token_address, from_address, to_address and the amount
    as base-10 text. Repeated receipts count once."""
    logs = (receipts.distinct()
            .select("tx_hash", F.posexplode("logs").alias("log_index", "log")))
    transfers = logs.where(is_transfer_log(F.col("log")))
    return transfers.select(
        "tx_hash", F.col("log_index").cast("int").alias("log_index"),
        F.lower("log.address").alias("token_address"),
        address_from_topic(F.col("log.topics")[1]).alias("from_address"),
        address_from_topic(F.col("log.topics")[2]).alias("to_address"),
        hex_to_decimal_text(F.col("log.data")).alias("amount"))


@pandas_udf(T.ArrayType(T.StringType()))
def _hex_list_to_decimal(lists: pd.Series) -> pd.Series:
    return lists.map(lambda xs: None if xs is None else [_hex_text_to_decimal(x) for x in xs])


def receipt_transfers(logs: Column, decode_amounts: bool = True) -> Column:
    """The Transfer events of one receipt's log list, in log order, as
    token_transfers structs (all addresses lower case, value base-10 text).
    Without ``decode_amounts`` the values stay null and no Python runs --
    enough for jobs that only count transfers."""
    transfers = F.filter(logs, is_transfer_log)
    if decode_amounts:
        amounts = _hex_list_to_decimal(
            F.transform(transfers, lambda log: F.when(hex_body(log["data"]).rlike(HEX_DIGITS),
                                                      hex_body(log["data"]))))
    else:
        amounts = F.transform(transfers, lambda log: F.lit(None).cast("string"))
    return F.zip_with(transfers, amounts, lambda log, amount: F.struct(
        F.lower(log["address"]).alias("contract_address"),
        address_from_topic(log["topics"][1]).alias("from_address"),
        address_from_topic(log["topics"][2]).alias("to_address"),
        amount.alias("value")))


def attach_receipts(txs: DataFrame, receipts: DataFrame, decode_amounts: bool = True,
                    on: tuple[str, ...] = ("hash",), keep: tuple[str, ...] = ()) -> DataFrame:
    """Left-join receipts by hash, or by ``on``, which may add the block number. Without a
    receipt: gas used 0, status 1, no created contract, no transfers and ``receipt_missing``
    true. The columns ``keep`` of ``txs``, or ``receipt_block``, stay."""
    rec = (receipts.distinct()
           .select(F.col("tx_hash").alias("hash"), *[c for c in on if c != "hash"],
                   F.col("gas_used").alias("_gas_used"), F.col("status").alias("_status"),
                   F.lower("contract_address").alias("_contract"),
                   receipt_transfers(F.col("logs"), decode_amounts).alias("_transfers"),
                   F.col("block_number").alias("receipt_block"), F.lit(True).alias("_has_receipt")))
    joined = txs.join(rec, list(on), "left")
    empty = F.array().cast(TOKEN_TRANSFERS)
    return joined.select(
        "hash", "block_number", "block_timestamp", "from_address", "to_address", "value",
        "gas_price",
        F.coalesce("_gas_used", F.lit(0).cast("long")).alias("gas_used"),
        "gas_limit",
        F.coalesce("_status", F.lit(1)).alias("status"),
        "input_data",
        F.col("_contract").alias("contract_address"),
        F.when(F.col("_has_receipt").isNull(), empty)
        .otherwise(F.coalesce(F.col("_transfers"), empty)).alias("token_transfers"),
        "tx_index",
        F.col("_has_receipt").isNull().alias("receipt_missing"), *keep)


def ingest_landed_blocks(blocks: DataFrame, receipts: DataFrame,
                         decode_amounts: bool = True) -> DataFrame:
    """Typed transaction rows, receipts attached, one per distinct hash. Of several receipts,
    the one from the transaction's own block counts."""
    rows = attach_receipts(flattened_blocks(blocks), receipts, decode_amounts, keep=("receipt_block",))
    elsewhere = F.col("receipt_block") != F.col("block_number")
    return one_row_each(rows, elsewhere.alias("elsewhere")).drop("receipt_block")


def block_summary(blocks: DataFrame, ingested: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per distinct landed block number: transactions, candidates and the
    hashes of up to three candidates with the lowest tx_index.

    Per-block groups are bounded by the block gas limit, so collecting one
    block's candidate keys is a bounded operation.
    """
    from walletscope.operators.transactions import is_candidate
    per_block = ingested.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(is_candidate(settings)).alias("candidate_count"),
        F.slice(F.array_sort(F.collect_list(
            F.when(is_candidate(settings), F.struct("tx_index", "hash")))), 1, 3).alias("_first"))
    numbers = blocks.select(F.col("number").alias("block_number")).distinct()
    joined = numbers.join(per_block, "block_number", "left")
    return joined.select(
        "block_number",
        F.coalesce("transaction_count", F.lit(0)).cast("long").alias("transaction_count"),
        F.coalesce("candidate_count", F.lit(0)).cast("long").alias("candidate_count"),
        F.coalesce(F.transform("_first", lambda s: s["hash"]), F.array().cast("array<string>"))
        .alias("first_candidates"))


def validate_chain_data(blocks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Data-quality findings on landed blocks: (check, subject, observed).

    * ``high_gas_price``: gasPrice above ``max_gas_price_wei``; observed in gwei.
    * ``low_value``: value below ``dust_value_wei`` (zero included); observed in ETH.
    * ``block_gap``: block n whose block n-1 is present and more than
      ``max_block_gap_seconds`` older; observed in seconds.

    The gap check is an equi-join of one row per block with itself on
    ``number - 1``, not a sequential scan.
    """
    txs = (blocks.select(F.explode("transactions").alias("tx"))
           .select("tx.hash", "tx.gasPrice", "tx.value").distinct())
    wei = F.col("value").cast("decimal(38,0)")
    high_gas = txs.where(F.col("gasPrice") > F.lit(settings.max_gas_price_wei)).select(
        F.lit("high_gas_price").alias("check"), F.col("hash").alias("subject"),
        (F.col("gasPrice") / F.lit(1e9)).alias("observed"))
    low_value = txs.where(wei < F.lit(settings.dust_value_wei)).select(
        F.lit("low_value").alias("check"), F.col("hash").alias("subject"),
        wei_to_eth_exact(F.col("value"), 38).cast("double").alias("observed"))
    heads = blocks.select("number", "timestamp").distinct()
    prev = heads.select((F.col("number") + 1).alias("number"), F.col("timestamp").alias("_prev_ts"))
    gaps = (heads.join(prev, "number")
            .where(F.col("timestamp") - F.col("_prev_ts") > F.lit(settings.max_block_gap_seconds))
            .select(F.lit("block_gap").alias("check"), F.col("number").cast("string").alias("subject"),
                    (F.col("timestamp") - F.col("_prev_ts")).cast("double").alias("observed")))
    return high_gas.unionByName(low_value).unionByName(gaps)


# ----------------------------------------------------------------- oracle SQL

def _wei_text_to_eth(expr: str, precision: int) -> str:
    return (f"((CASE WHEN length({expr}) > 18 THEN left({expr}, length({expr}) - 18) ELSE '0' END)"
            f" || '.' || lpad(right({expr}, 18), 18, '0'))::DECIMAL({precision},18)")


NORMALIZED_CTE = f"""blocks_once AS (SELECT DISTINCT ON (hash) * FROM chain_blocks),
flat AS (SELECT number, timestamp, unnest(transactions) AS tx FROM blocks_once),
normalized AS (
  SELECT DISTINCT ON (tx.hash)
         tx.hash AS hash, number AS block_number, to_timestamp(timestamp) AS block_timestamp,
         lower(tx."from") AS from_address, coalesce(lower(tx."to"), '') AS to_address,
         {_wei_text_to_eth('tx.value', 36)} AS value,
         tx.gasPrice AS gas_price, tx.gas AS gas_limit, tx.input AS input_data,
         tx.transactionIndex AS tx_index
  FROM flat)"""

NORMALIZE_RAW_TRANSACTIONS_SQL = f"WITH {NORMALIZED_CTE} SELECT * FROM normalized"

VALIDATE_CHAIN_DATA_SQL = f"""WITH blocks_once AS (SELECT DISTINCT ON (hash) * FROM chain_blocks),
flat AS (SELECT DISTINCT ON (tx.hash) tx.hash AS hash, tx.gasPrice AS gas_price, tx.value AS value
         FROM (SELECT unnest(transactions) AS tx FROM blocks_once)),
heads AS (SELECT DISTINCT number, timestamp FROM blocks_once)
SELECT 'high_gas_price' AS "check", hash AS subject, gas_price / 1e9 AS observed
FROM flat WHERE gas_price > 1000000000000
UNION ALL
SELECT 'low_value', hash, {_wei_text_to_eth('value', 38)}::DOUBLE
FROM flat WHERE value::HUGEINT < 1000000000000000
UNION ALL
SELECT 'block_gap', b.number::VARCHAR, (b.timestamp - a.timestamp)::DOUBLE
FROM heads b JOIN heads a ON a.number = b.number - 1
WHERE b.timestamp - a.timestamp > 300"""

BLOCK_SUMMARY_SQL = f"""WITH {NORMALIZED_CTE},
receipts_once AS (SELECT DISTINCT ON (tx_hash, block_number) * FROM tx_receipts),
r AS (
  SELECT tx_hash,
         len(list_filter(logs, lambda l: len(l.topics) >= 3
             AND lower(l.topics[1]) = '{TRANSFER_EVENT_TOPIC}'
             AND regexp_matches(coalesce(l.data, ''), '^(0[xX])?[0-9a-fA-F]+$'))) AS transfers
  FROM receipts_once),
tx AS (
  SELECT n.*, coalesce(r.transfers, 0) AS transfers FROM normalized n
  LEFT JOIN r ON r.tx_hash = n.hash),
flagged AS (
  SELECT block_number, tx_index, hash,
         (value > 10 OR gas_price > 100000000000
          OR (to_address IS NOT NULL AND to_address <> '' AND coalesce(length(input_data), 0) > 10)
          OR transfers >= 1) AS cand
  FROM tx),
agg AS (
  SELECT block_number, count(*) AS transaction_count,
         count(*) FILTER (WHERE cand) AS candidate_count,
         list(hash ORDER BY tx_index, hash) FILTER (WHERE cand) AS cands
  FROM flagged GROUP BY block_number)
SELECT b.number AS block_number, coalesce(a.transaction_count, 0) AS transaction_count,
       coalesce(a.candidate_count, 0) AS candidate_count,
       coalesce(a.cands[1:3], []::VARCHAR[]) AS first_candidates
FROM (SELECT DISTINCT number FROM chain_blocks) b LEFT JOIN agg a ON a.block_number = b.number"""
