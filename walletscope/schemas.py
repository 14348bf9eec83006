"""Explicit schemas of the engine's tables and messages."""

from __future__ import annotations

from pyspark.sql import types as T

TOKEN_TRANSFER = T.StructType([
    T.StructField("contract_address", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.StringType()),
])
TOKEN_TRANSFERS = T.ArrayType(TOKEN_TRANSFER)

# The transaction lake, one row per landed transaction.
LAKE_TRANSACTION = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("gas_limit", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("input_data", T.StringType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("token_transfers", TOKEN_TRANSFERS),
    T.StructField("tx_index", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_BLOCK_TRANSACTION = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("gasPrice", T.LongType()),
    T.StructField("gas", T.LongType()),
    T.StructField("input", T.StringType()),
    T.StructField("transactionIndex", T.LongType()),
])

# A block as a node returns it, landed as one row per block file.
RAW_BLOCK = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("parent_hash", T.StringType()),
    T.StructField("miner", T.StringType()),
    T.StructField("transactions", T.ArrayType(RAW_BLOCK_TRANSACTION)),
])

LOG = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("data", T.StringType()),
])

RECEIPT = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("logs", T.ArrayType(LOG)),
])

# Transaction message body on the transaction topic (all fields optional).
TRANSACTION_MESSAGE = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("gas_limit", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("input_data", T.StringType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("token_transfers", TOKEN_TRANSFERS),
    T.StructField("tx_index", T.LongType()),
])

CHARACTERISTICS = T.StructType([
    T.StructField("is_large_transaction", T.BooleanType()),
    T.StructField("is_high_gas", T.BooleanType()),
    T.StructField("has_contract_interaction", T.BooleanType()),
    T.StructField("has_token_transfers", T.BooleanType()),
])

# Union of the two alert message shapes (transaction alerts, wallet updates).
ALERT_MESSAGE = T.StructType([
    T.StructField("alert_type", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("trigger_transaction", T.StringType()),
    T.StructField("wallet_address", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("smart_money_score", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("success_rate", T.DoubleType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("characteristics", CHARACTERISTICS),
])
