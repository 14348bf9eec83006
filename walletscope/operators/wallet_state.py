"""Running per-wallet state over transaction messages, in batch form.

A wallet's state after a message is an aggregate over its messages up to and
including that one, in the order (block_number, tx_index, partition, offset),
nulls first. A plain running window would move each wallet's whole history
into one task, and one automated wallet can hold a large share of all
messages. Instead the running aggregate is a two-level prefix sum:

1. Messages are cut into chunks of ``chunk_blocks`` consecutive block
   numbers. Per (wallet, chunk) totals are partial aggregates.
2. A window over each wallet's chunk totals (one row per chunk the wallet
   touched) gives the totals of all earlier chunks.
3. A running window inside each (wallet, chunk) adds the rows of the chunk
   itself. Its task holds one chunk of one wallet -- bounded by the block
   range -- never a wallet's whole history.

Distinct recipients are counted by marking each (wallet, recipient) pair's
first message: a partial ``min`` over (wallet, recipient) keys finds it, and
a join on the message's unique (partition, offset) marks it. Volumes are
summed as decimal(38,18), whose addition is exact and associative, so the
state does not depend on how rows are chunked or partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.functions.scores import running_wallet_score

ORDER = ["block_number", "tx_index", "partition", "offset"]

STATE_COLUMNS = ["wallet_address", "partition", "offset", "transaction_count", "total_volume",
                 "successful_transactions", "total_gas_used", "unique_recipients",
                 "high_gas_transactions", "large_transactions", "first_seen", "last_seen",
                 "smart_money_score"]

FINAL_COLUMNS = [c for c in STATE_COLUMNS if c not in ("partition", "offset")]

UPDATE_COLUMNS = ["alert_type", "wallet_address", "smart_money_score", "transaction_count",
                  "total_volume", "success_rate", "trigger_transaction", "alert_time"]

WALLET_UPDATE = "smart_money_wallet_update"

# Amounts below this many ETH, several times all that exists, are summed exactly;
# larger ones, such as amounts sent in wei, are summed apart as doubles.
EXACT_BELOW = 1e9

_SUMS = ["_n", "_vol", "_huge", "_ok", "_gas", "_new", "_high", "_large"]


def with_sender(parsed: DataFrame) -> DataFrame:
    """Messages whose sender is neither null nor ''."""
    return parsed.where(F.col("from_address").isNotNull() & (F.col("from_address") != F.lit("")))


def recipient_pairs(parsed: DataFrame) -> DataFrame:
    """Distinct (from_address, to_address) pairs with a non-empty recipient."""
    valid_to = F.col("to_address").isNotNull() & (F.col("to_address") != F.lit(""))
    return with_sender(parsed).where(valid_to).select("from_address", "to_address").distinct()


def _deltas(parsed: DataFrame, settings: Settings,
            known_pairs: DataFrame | None = None) -> DataFrame:
    """Per-message contributions, for messages with a non-empty sender.
    Pairs in ``known_pairs`` were seen before these messages and add no
    recipient."""
    rows = with_sender(parsed)
    valid_to = F.col("to_address").isNotNull() & (F.col("to_address") != F.lit(""))
    firsts = (rows.where(valid_to)
              .groupBy("from_address", "to_address")
              .agg(F.min(F.struct(*ORDER)).alias("_k")))
    if known_pairs is not None:
        firsts = firsts.join(known_pairs, ["from_address", "to_address"], "left_anti")
    first_pairs = firsts.select(F.col("_k.partition").alias("partition"),
                                F.col("_k.offset").alias("offset"), F.lit(1).alias("_new"))
    marked = rows.join(first_pairs, ["partition", "offset"], "left")
    return marked.select(
        F.col("from_address").alias("wallet_address"), *ORDER, "hash", "block_timestamp",
        F.lit(1).alias("_n"),
        F.when(F.abs("value") < EXACT_BELOW, F.col("value")).otherwise(F.when(F.col("value").isNotNull(), 0.0))
        .cast("decimal(38,18)").alias("_vol"),
        F.when(F.abs("value") >= EXACT_BELOW, F.col("value")).otherwise(0.0).alias("_huge"),
        F.when(F.col("status") == 1, 1).otherwise(0).alias("_ok"),
        F.coalesce("gas_used", F.lit(0)).cast("long").alias("_gas"),
        F.coalesce("_new", F.lit(0)).alias("_new"),
        F.when(F.col("gas_price") > F.lit(settings.high_gas_price_wei), 1).otherwise(0)
        .alias("_high"),
        F.when(F.col("value") > F.lit(settings.large_value_eth), 1).otherwise(0).alias("_large"))


def _add(name: str, a: F.Column, b: F.Column) -> F.Column:
    """a + b; volumes stay decimal(38,18) (operands narrowed to 37 digits so
    the sum keeps all 18 fractional digits)."""
    if name == "_vol":
        return (a.cast("decimal(37,18)") + b.cast("decimal(37,18)")).cast("decimal(38,18)")
    return a + b


def _finish(df: DataFrame, totals: dict[str, F.Column]) -> DataFrame:
    """Name the state columns from running totals and add the score. The raw
    totals stay available as ``t_<name>`` for resuming later."""
    out = df.select(
        "*", *[totals[c].alias(f"t{c}") for c in _SUMS],
        totals["_n"].cast("long").alias("transaction_count"),
        (totals["_vol"].cast("double") + totals["_huge"]).alias("total_volume"),
        totals["_ok"].cast("long").alias("successful_transactions"),
        totals["_gas"].cast("long").alias("total_gas_used"),
        totals["_new"].cast("long").alias("unique_recipients"),
        totals["_high"].cast("long").alias("high_gas_transactions"),
        totals["_large"].cast("long").alias("large_transactions"))
    return out.withColumn("smart_money_score", running_wallet_score(
        F.col("total_volume"), F.col("successful_transactions"), F.col("transaction_count"),
        F.col("unique_recipients"), F.col("high_gas_transactions")))


def running_wallet_state(parsed: DataFrame, settings: Settings = DEFAULTS,
                         chunk_blocks: int = 1000, base: DataFrame | None = None,
                         known_pairs: DataFrame | None = None,
                         keep_totals: bool = False) -> DataFrame:
    """State after every message of a non-empty sender (see module doc).

    ``base`` (rows of ``resume_points``) resumes wallets from a stored state
    that precedes every message given: its totals are added and its
    first_seen kept. ``known_pairs`` lists (wallet, recipient) pairs seen
    before. Output: the state columns plus ``hash``, ``block_timestamp``,
    ``block_number`` and ``tx_index`` of the message the state follows, and
    with ``keep_totals`` the exact running totals (``t_*``).
    """
    d = _deltas(parsed, settings, known_pairs).withColumn(
        "_chunk", F.coalesce(F.floor(F.col("block_number") / F.lit(chunk_blocks)), F.lit(-1)))
    chunk_totals = d.groupBy("wallet_address", "_chunk").agg(
        *[F.sum(c).alias(c) for c in _SUMS],
        F.min_by("block_timestamp", F.struct(*ORDER)).alias("_chunk_first_ts"))
    earlier = Window.partitionBy("wallet_address").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    from_start = Window.partitionBy("wallet_address").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = chunk_totals.select(
        "wallet_address", "_chunk",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in _SUMS],
        F.first("_chunk_first_ts").over(from_start).alias("first_seen"))
    if base is not None:
        # One row per resumed wallet: its stored totals join the chunk table
        # (one row per wallet and chunk), never the message rows.
        offsets = (offsets.join(base.select("wallet_address", F.lit(True).alias("_resumed"),
                                            *[F.col(f"t{c}").alias(f"{c}_base") for c in _SUMS],
                                            F.col("first_seen").alias("_base_first")),
                                "wallet_address", "left")
                   .select("wallet_address", "_chunk",
                           *[_add(c, F.col(f"{c}_before"), F.coalesce(f"{c}_base", F.lit(0)))
                             .alias(f"{c}_before") for c in _SUMS],
                           F.when(F.col("_resumed").isNotNull(), F.col("_base_first"))
                           .otherwise(F.col("first_seen")).alias("first_seen")))
    within = Window.partitionBy("wallet_address", "_chunk").orderBy(*ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = d.select(
        "wallet_address", "_chunk", *ORDER, "hash", "block_timestamp",
        *[F.sum(c).over(within).alias(f"{c}_run") for c in _SUMS])
    joined = running.join(offsets, ["wallet_address", "_chunk"])
    totals = {c: _add(c, F.col(f"{c}_before"), F.col(f"{c}_run")) for c in _SUMS}
    state = _finish(joined, totals).withColumn("last_seen", F.col("block_timestamp"))
    extra = [f"t{c}" for c in _SUMS] if keep_totals else []
    return state.select(*STATE_COLUMNS, "hash", "block_timestamp", "block_number", "tx_index",
                        *extra)


def resume_points(state: DataFrame) -> DataFrame:
    """Per wallet, the stored state after its last message in order (from
    ``running_wallet_state(..., keep_totals=True)`` rows): exact totals,
    first_seen and the order key of that message."""
    key = F.struct(*ORDER)
    last = state.groupBy("wallet_address").agg(F.max_by(F.struct(
        key.alias("last_key"), "first_seen", *[f"t{c}" for c in _SUMS]), key).alias("s"))
    return last.select("wallet_address", "s.*")


def final_wallet_state(parsed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each wallet's state after all of its messages: plain per-wallet
    aggregates (counts, exact sums, first-occurrence marks), with first and
    last seen taken from the first and last message in order."""
    d = _deltas(parsed, settings)
    key = F.struct(*ORDER)
    agg = d.groupBy("wallet_address").agg(
        *[F.sum(c).alias(c) for c in _SUMS],
        F.min_by("block_timestamp", key).alias("first_seen"),
        F.max_by("block_timestamp", key).alias("last_seen"))
    return _finish(agg, {c: F.col(c) for c in _SUMS}).select(*FINAL_COLUMNS)


def wallet_updates(state: DataFrame, settings: Settings = DEFAULTS,
                   threshold: float | None = None) -> DataFrame:
    """A wallet update for every state whose score exceeds the threshold
    (strictly), not only on crossing it."""
    t = settings.smart_money_threshold if threshold is None else threshold
    return state.where(F.col("smart_money_score") > F.lit(t)).select(
        F.lit(WALLET_UPDATE).alias("alert_type"), "wallet_address", "smart_money_score",
        "transaction_count", "total_volume",
        (F.col("successful_transactions") / F.col("transaction_count")).alias("success_rate"),
        F.col("hash").alias("trigger_transaction"), F.col("block_timestamp").alias("alert_time"))


def first_updates(updates: DataFrame) -> DataFrame:
    """Each wallet's first update, that with the least transaction count."""
    first = updates.groupBy("wallet_address").agg(F.min_by(F.struct("*"), "transaction_count").alias("first"))
    return first.select("first.*")


# ----------------------------------------------------------------- oracle SQL

def _state_sql() -> str:
    from walletscope.operators.messages import PARSED_CTE
    return f"""{PARSED_CTE},
rows AS (
  SELECT p.*, (to_address IS NOT NULL AND to_address <> ''
               AND row_number() OVER (PARTITION BY from_address, to_address
                   ORDER BY block_number NULLS FIRST, tx_index NULLS FIRST, partition, "offset") = 1
              )::INTEGER AS is_new
  FROM parsed p WHERE from_address IS NOT NULL AND from_address <> ''),
state AS (
  SELECT from_address AS wallet_address, partition, "offset", hash, block_timestamp,
         count(*) OVER w AS transaction_count,
         (sum(value::DECIMAL(38,18)) OVER w)::DOUBLE AS total_volume,
         sum(coalesce(status = 1, false)::INTEGER) OVER w AS successful_transactions,
         sum(coalesce(gas_used, 0)) OVER w AS total_gas_used,
         sum(is_new) OVER w AS unique_recipients,
         sum(coalesce(gas_price > 100000000000, false)::INTEGER) OVER w AS high_gas_transactions,
         sum(coalesce(value > 10, false)::INTEGER) OVER w AS large_transactions,
         first_value(block_timestamp) OVER w AS first_seen,
         block_timestamp AS last_seen
  FROM rows
  WINDOW w AS (PARTITION BY from_address
               ORDER BY block_number NULLS FIRST, tx_index NULLS FIRST, partition, "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
scored_state AS (
  SELECT wallet_address, partition, "offset", transaction_count, total_volume,
         successful_transactions::BIGINT AS successful_transactions,
         total_gas_used::BIGINT AS total_gas_used,
         unique_recipients::BIGINT AS unique_recipients,
         high_gas_transactions::BIGINT AS high_gas_transactions,
         large_transactions::BIGINT AS large_transactions, first_seen, last_seen,
         0.3e0 * least(total_volume / 1000e0, 1e0)
         + 0.25e0 * (successful_transactions::DOUBLE / transaction_count)
         + 0.2e0 * least(transaction_count / 100e0, 1e0)
         + 0.15e0 * least(unique_recipients / 50e0, 1e0)
         + 0.1e0 * least(high_gas_transactions::DOUBLE / transaction_count, 1e0)
           AS smart_money_score,
         hash, block_timestamp
  FROM state)"""


STATE_CTE = _state_sql()

RUNNING_WALLET_STATE_SQL = f"""WITH {STATE_CTE}
SELECT wallet_address, partition, "offset", transaction_count, total_volume,
       successful_transactions, total_gas_used, unique_recipients, high_gas_transactions,
       large_transactions, first_seen, last_seen, smart_money_score
FROM scored_state"""

FINAL_WALLET_STATE_SQL = f"""WITH {STATE_CTE}
SELECT wallet_address, transaction_count, total_volume, successful_transactions, total_gas_used,
       unique_recipients, high_gas_transactions, large_transactions, first_seen, last_seen,
       smart_money_score
FROM scored_state
QUALIFY row_number() OVER (PARTITION BY wallet_address ORDER BY transaction_count DESC) = 1"""

STREAM_WALLET_UPDATES_SQL = f"""WITH {STATE_CTE}
SELECT 'smart_money_wallet_update' AS alert_type, wallet_address, smart_money_score,
       transaction_count, total_volume,
       successful_transactions::DOUBLE / transaction_count AS success_rate,
       hash AS trigger_transaction, block_timestamp AS alert_time
FROM scored_state WHERE smart_money_score > 0.8e0"""

WALLET_UPDATE_CROSSINGS_SQL = f"""SELECT * FROM ({STREAM_WALLET_UPDATES_SQL})
QUALIFY row_number() OVER (PARTITION BY wallet_address ORDER BY transaction_count) = 1"""
