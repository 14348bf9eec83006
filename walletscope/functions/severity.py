"""Alert severity as a Column expression.

The first matching rule wins and every comparison is strict. Absent value,
score or volume count as 0. Alert kinds compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRANSACTION_ALERT = "smart_money_transaction"
WALLET_UPDATE = "smart_money_wallet_update"


def transaction_severity(value: Column, score: Column) -> Column:
    v, s = F.coalesce(value, F.lit(0.0)), F.coalesce(score, F.lit(0.0))
    return (F.when((v > F.lit(1000.0)) | (s > F.lit(0.95)), F.lit("CRITICAL"))
            .when((v > F.lit(100.0)) | (s > F.lit(0.8)), F.lit("HIGH"))
            .when((v > F.lit(10.0)) | (s > F.lit(0.6)), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def wallet_update_severity(score: Column, volume: Column) -> Column:
    s, vol = F.coalesce(score, F.lit(0.0)), F.coalesce(volume, F.lit(0.0))
    return (F.when((s > F.lit(0.9)) & (vol > F.lit(500.0)), F.lit("CRITICAL"))
            .when((s > F.lit(0.8)) & (vol > F.lit(100.0)), F.lit("HIGH"))
            .otherwise(F.lit("MEDIUM")))


def alert_severity(alert_type: Column, value: Column, score: Column, volume: Column) -> Column:
    """CRITICAL, HIGH, MEDIUM or LOW by alert kind; other or null kinds are LOW."""
    return (F.when(alert_type == F.lit(TRANSACTION_ALERT), transaction_severity(value, score))
            .when(alert_type == F.lit(WALLET_UPDATE), wallet_update_severity(score, volume))
            .otherwise(F.lit("LOW")))
