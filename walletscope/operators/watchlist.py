"""The watch list of tracked wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_watchlist(watch: DataFrame) -> DataFrame:
    """Watch-list entries trimmed of surrounding white space (tabs included)
    and lower-cased; equal entries are one, labelled by their smallest label."""
    address = F.lower(F.regexp_replace("address", r"^\s+|\s+$", ""))
    return (watch.select(address.alias("address"), "label")
            .groupBy("address").agg(F.min("label").alias("label")))
