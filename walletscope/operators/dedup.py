"""Removing landed copies of the same transaction.

Copies of a transaction share its hash and are otherwise identical, so after
projecting the columns a job needs, a row-level ``distinct`` keeps one row per
hash. It plans as a hash aggregate keyed by every projected column: copies in
the same input split collapse before the shuffle, and the shuffle key
(dominated by the hash) is uniform, so no sender's volume can skew it.

Because a ``distinct`` cannot lose columns to pruning, every branch of a plan
that starts from the same projection shares one scan and one shuffle
(Spark reuses the identical exchange), instead of re-reading the lake per
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Columns the wallet aggregates read from the lake. Selecting them before the
# de-duplication keeps the shuffle narrow and the Parquet scan pruned.
WALLET_COLUMNS = ("hash", "from_address", "to_address", "value", "gas_price", "gas_used",
                  "status", "contract_address", "block_timestamp")


def distinct_transactions(txs: DataFrame, columns=WALLET_COLUMNS) -> DataFrame:
    """One row per hash, restricted to ``columns`` (which must include hash)."""
    return txs.select(*columns).distinct()
