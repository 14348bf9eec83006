"""Reading JSON text strictly: one object, and nothing besides it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's parser accepts single quotes and the text "NaN" as a number by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_typed_object(df: DataFrame, text: str, fields: T.StructType, amounts: str = "") -> DataFrame:
    """``df`` with the ``_keys`` of the JSON object that the column ``text`` is (null for
    anything else), its typed fields as ``_body``, and as ``_amounts`` those that are
    also read as another type.

    The parser ignores what follows a value. Put into a list and into an object, the
    text has to be followed by the closing bracket of each, and no trailing text fits
    both. These two readings also read the fields. They pass through a generator, which
    Spark runs once a row; as plain columns they would be worked out anew by every
    filter and projection above them.
    """
    typed = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in fields)
    element = f"struct<{amounts}>" if amounts else "string"
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{element}>", STRICT)
    nested = F.from_json(F.concat(F.lit('{"it":'), text, F.lit("}")), f"it struct<{typed}>", STRICT)
    once = F.struct(listed.alias("_listed"), nested.alias("_nested"), F.json_object_keys(text).alias("_names"))
    whole = (F.size("_listed") == 1) & F.col("_nested.it").isNotNull()
    return df.select("*", F.inline(F.array(once))).select(
        *df.columns, F.when(whole, F.col("_names")).alias("_keys"), F.col("_nested.it").alias("_body"),
        F.get("_listed", F.lit(0)).alias("_amounts"))
