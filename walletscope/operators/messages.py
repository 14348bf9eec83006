"""Transaction messages: decoding with a fixed schema, defaults, rejects,
indicator flags, the per-transaction score and transaction alerts.

Everything here is a stateless Column pipeline, shared by the batch jobs and
the streaming job, so a message decodes and scores the same either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.functions.scores import transaction_flags, transaction_score
from walletscope.functions.strict_json import with_typed_object
from walletscope.schemas import TOKEN_TRANSFERS, TRANSACTION_MESSAGE

PARSED_COLUMNS = ["partition", "offset", "hash", "block_number", "block_timestamp", "from_address",
                  "to_address", "value", "gas_price", "gas_used", "gas_limit", "status",
                  "input_data", "contract_address", "token_transfers", "tx_index"]

FLAG_COLUMNS = ["is_large_transaction", "is_high_gas", "has_contract_interaction",
                "has_token_transfers"]

ALERT_COLUMNS = ["partition", "offset", "alert_type", "transaction_hash", "from_address",
                 "to_address", "value", "gas_price", "smart_money_score", "block_number",
                 "alert_time", "characteristics"]

TRANSACTION_ALERT = "smart_money_transaction"

# The two amount fields whose type decides whether a message is accepted.
_AMOUNTS = "value: double, gas_price: double"


def iso_to_timestamp(text: Column) -> Column:
    """ISO-8601 text (with or without fractional seconds or a zone) read as UTC."""
    return F.coalesce(F.try_to_timestamp(text), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode ``message`` text; adds ``_keys`` (null unless a JSON object),
    ``_body`` (typed fields) and ``reject_reason`` (null when accepted)."""
    read = with_typed_object(messages, "message", TRANSACTION_MESSAGE, _AMOUNTS)
    keys, amounts = F.col("_keys"), F.col("_amounts")

    def bad(name: str) -> Column:
        return F.array_contains(keys, name) & amounts[name].isNull()

    reason = (F.when(F.col("message").isNull(), F.lit("null message"))
              .when(keys.isNull(), F.lit("not a JSON object"))
              .when(bad("value"), F.lit("value is null or not a number"))
              .when(bad("gas_price"), F.lit("gas_price is null or not a number"))
              .when(amounts["gas_price"].isNotNull() & amounts["gas_price"].try_cast("long").isNull(),
                    F.lit("gas_price is out of range")))
    return read.withColumn("reject_reason", reason)


def _field(name: str, default: Column | None = None) -> Column:
    value = F.col(f"_body.{name}")
    if default is None:
        return value
    return F.when(F.array_contains(F.col("_keys"), name), value).otherwise(default)


def accepted_messages(decoded: DataFrame) -> DataFrame:
    """Typed rows of accepted messages with defaults for absent keys:
    value, gas_price and gas_used 0, input_data '0x', token_transfers [],
    everything else null. Explicit nulls stay null."""
    gas_price = F.coalesce(F.col("_body.gas_price"), F.col("_amounts.gas_price").try_cast("long"))
    return decoded.where(F.col("reject_reason").isNull()).select(
        F.col("partition").cast("int").alias("partition"), "offset",
        _field("hash").alias("hash"),
        _field("block_number").alias("block_number"),
        iso_to_timestamp(F.col("_body.block_timestamp")).alias("block_timestamp"),
        _field("from_address").alias("from_address"),
        _field("to_address").alias("to_address"),
        _field("value", F.lit(0.0)).alias("value"),
        F.when(F.array_contains(F.col("_keys"), "gas_price"), gas_price)
        .otherwise(F.lit(0).cast("long")).alias("gas_price"),
        _field("gas_used", F.lit(0).cast("long")).alias("gas_used"),
        _field("gas_limit").alias("gas_limit"),
        _field("status").alias("status"),
        _field("input_data", F.lit("0x")).alias("input_data"),
        _field("contract_address").alias("contract_address"),
        _field("token_transfers", F.array().cast(TOKEN_TRANSFERS)).alias("token_transfers"),
        _field("tx_index").alias("tx_index"))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: partition, offset, the message text and the reason."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", F.col("message").alias("text"), F.col("reject_reason").alias("reason"))


def parse_transaction_messages(messages: DataFrame) -> DataFrame:
    return accepted_messages(decode_messages(messages))


def with_flags_and_score(parsed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the four indicator flags and the per-transaction score."""
    flags = transaction_flags(F.col("value"), F.col("gas_price"), F.col("input_data"),
                              F.col("token_transfers"), settings)
    scored = parsed.withColumns(flags)
    return scored.withColumn("smart_money_score", transaction_score(
        *[F.col(c) for c in FLAG_COLUMNS]))


def transaction_alerts(scored: DataFrame, settings: Settings = DEFAULTS,
                       threshold: float | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One alert per scored message at or above the threshold; it keeps the columns ``keep``."""
    t = settings.smart_money_threshold if threshold is None else threshold
    return scored.where(F.col("smart_money_score") >= F.lit(t)).select(
        "partition", "offset", F.lit(TRANSACTION_ALERT).alias("alert_type"),
        F.col("hash").alias("transaction_hash"), "from_address", "to_address", "value",
        "gas_price", "smart_money_score", "block_number",
        F.col("block_timestamp").alias("alert_time"),
        F.struct(*FLAG_COLUMNS).alias("characteristics"), *keep)


def alert_json(alerts: DataFrame) -> DataFrame:
    """Alerts as topic messages: key = sender, value = JSON (nulls kept)."""
    payload = F.struct(
        "alert_type", "transaction_hash", "from_address", "to_address", "value", "gas_price",
        "smart_money_score", "block_number",
        F.date_format("alert_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        "characteristics")
    return alerts.select(
        "partition", "offset", F.col("from_address").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


# ----------------------------------------------------------------- oracle SQL
# DuckDB statements over the ``tx_messages`` view.

PARSED_CTE = """decoded AS (
  SELECT partition, "offset", message,
         CASE WHEN message IS NULL OR NOT json_valid(message) THEN NULL
              WHEN json_type(message) <> 'OBJECT' THEN NULL
              ELSE json_keys(message) END AS keys
  FROM tx_messages),
accepted AS (
  SELECT * FROM decoded
  WHERE keys IS NOT NULL
    AND (NOT list_contains(keys, 'value')
         OR json_type(message, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
    AND (NOT list_contains(keys, 'gas_price')
         OR json_type(message, '$.gas_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))),
parsed AS (
  SELECT partition::INTEGER AS partition, "offset",
         message->>'$.hash' AS hash,
         TRY_CAST(message->>'$.block_number' AS BIGINT) AS block_number,
         TRY_CAST(message->>'$.block_timestamp' AS TIMESTAMP) AS block_timestamp,
         message->>'$.from_address' AS from_address,
         message->>'$.to_address' AS to_address,
         CASE WHEN list_contains(keys, 'value') THEN (message->>'$.value')::DOUBLE ELSE 0e0 END
           AS value,
         CASE WHEN list_contains(keys, 'gas_price')
              THEN coalesce(TRY_CAST(message->>'$.gas_price' AS BIGINT),
                            (message->>'$.gas_price')::DOUBLE::BIGINT)
              ELSE 0 END AS gas_price,
         CASE WHEN list_contains(keys, 'gas_used')
              THEN TRY_CAST(message->>'$.gas_used' AS BIGINT) ELSE 0 END AS gas_used,
         TRY_CAST(message->>'$.gas_limit' AS BIGINT) AS gas_limit,
         TRY_CAST(message->>'$.status' AS INTEGER) AS status,
         CASE WHEN list_contains(keys, 'input_data') THEN message->>'$.input_data' ELSE '0x' END
           AS input_data,
         message->>'$.contract_address' AS contract_address,
         CASE WHEN list_contains(keys, 'token_transfers')
              THEN from_json(message->'$.token_transfers',
                   '[{"contract_address":"VARCHAR","from_address":"VARCHAR","to_address":"VARCHAR","value":"VARCHAR"}]')
              ELSE [] END AS token_transfers,
         TRY_CAST(message->>'$.tx_index' AS BIGINT) AS tx_index
  FROM accepted),
scored AS (
  SELECT *,
         coalesce(value > 10, false) AS is_large_transaction,
         coalesce(gas_price > 100000000000, false) AS is_high_gas,
         (input_data IS NOT NULL AND input_data <> '') AS has_contract_interaction,
         coalesce(len(token_transfers) >= 1, false) AS has_token_transfers
  FROM parsed),
flagged AS (
  SELECT *,
         least(0.3e0 * is_large_transaction::INTEGER + 0.2e0 * is_high_gas::INTEGER
               + 0.3e0 * has_contract_interaction::INTEGER + 0.2e0 * has_token_transfers::INTEGER,
               1e0) AS smart_money_score
  FROM scored),
alerts AS (
  SELECT partition, "offset", 'smart_money_transaction' AS alert_type,
         hash AS transaction_hash, from_address, to_address, value, gas_price,
         smart_money_score, block_number, block_timestamp AS alert_time,
         {'is_large_transaction': is_large_transaction, 'is_high_gas': is_high_gas,
          'has_contract_interaction': has_contract_interaction,
          'has_token_transfers': has_token_transfers} AS characteristics
  FROM flagged WHERE smart_money_score >= 0.8e0)"""

PARSE_TRANSACTION_MESSAGES_SQL = f"""WITH {PARSED_CTE}
SELECT {", ".join('"offset"' if c == "offset" else c for c in PARSED_COLUMNS)} FROM parsed"""

TRANSACTION_FLAGS_SCORE_SQL = f"""WITH {PARSED_CTE}
SELECT partition, "offset", hash, is_large_transaction, is_high_gas, has_contract_interaction,
       has_token_transfers, smart_money_score FROM flagged"""

STREAM_TRANSACTION_ALERTS_SQL = f"WITH {PARSED_CTE} SELECT * FROM alerts"
