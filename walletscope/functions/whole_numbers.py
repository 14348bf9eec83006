"""Sums of whole numbers of any length, such as token amounts of up to 78 digits.

A number is cut into limbs of ``LIMB_DIGITS`` digits. Spark adds the limbs of each
place as decimals, with its usual partial sums, and only the few limbs of a finished
sum are joined to one number.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIMB_DIGITS = 18


def digits_of(number: int) -> str:
    """Base-10 text of a number of any length; ``str`` refuses more than 4300 digits."""
    return format(Decimal(number), "f")


def number_of(digits: str) -> int:
    """The number that base-10 digits of any length give."""
    return int(Decimal(digits))


def is_whole(text: Column) -> Column:
    """True for text of one or more digits 0-9."""
    return F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))


def limbs(digits: Column) -> Column:
    """The limbs of a number given as digits, as (limb, part); limb 0 is the last one."""
    def limb(i: Column) -> Column:
        end = F.length(digits) - i * LIMB_DIGITS
        start = F.greatest(end - LIMB_DIGITS, F.lit(0))
        return F.struct(i.alias("limb"), F.substr(digits, start + 1, end - start).cast("decimal(18,0)").alias("part"))

    last = F.floor((F.length(digits) - 1) / LIMB_DIGITS).cast("int")
    return F.transform(F.sequence(F.lit(0), last), limb)


@F.pandas_udf(T.StringType())
def joined_limbs(sums: pd.Series) -> pd.Series:
    """Base-10 text of a number from the summed limbs (limb, part) of its places."""
    return sums.map(lambda found: digits_of(
        sum(int(x["part"]) * 10 ** (LIMB_DIGITS * x["limb"]) for x in found)))
