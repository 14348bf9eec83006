"""Hex and wei codecs as Column expressions.

Wei amounts are integers that can exceed 64 bits, so they travel as base-10
text. Conversions to ETH are exact decimal casts. Token amounts are uint256
(up to 78 decimal digits), beyond any Spark decimal; their base-16 to base-10
conversion is a small Arrow-batched pandas function.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from walletscope.functions.whole_numbers import digits_of

HEX_DIGITS = r"^[0-9a-fA-F]+$"


def wei_to_eth_exact(wei_text: Column, precision: int = 38) -> Column:
    """Base-10 wei text -> ETH as decimal(precision, 18), without rounding."""
    return F.concat(wei_text, F.lit("E-18")).cast(f"decimal({precision},18)")


def hex_body(text: Column) -> Column:
    """The digits after an optional 0x/0X prefix."""
    return F.regexp_replace(text, r"^0[xX]", "")


def has_hex_digits(text: Column) -> Column:
    """True when the text after 0x is one or more hex digits."""
    return hex_body(text).rlike(HEX_DIGITS)


def address_from_topic(topic: Column) -> Column:
    """An indexed address topic (a 32-byte word) -> 0x + its last 40 hex digits."""
    return F.concat(F.lit("0x"), F.lower(F.substring(topic, -40, 40)))


def _hex_text_to_decimal(h):
    return digits_of(int(h, 16)) if h else None


@pandas_udf(T.StringType())
def _hex_to_decimal_text(digits: pd.Series) -> pd.Series:
    return digits.map(_hex_text_to_decimal)


def hex_to_decimal_text(text: Column) -> Column:
    """Unsigned base-16 text (with or without 0x) -> base-10 text, no leading
    zeros; null unless the text holds hex digits only."""
    body = F.when(hex_body(text).rlike(HEX_DIGITS), hex_body(text))
    return _hex_to_decimal_text(body)
