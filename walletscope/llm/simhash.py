"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A text's fingerprint has 64 bits. Each shingle of ``SHINGLE_WORDS`` words has a
64-bit hash, and a fingerprint bit is set if it is set in over half of them.
Two fingerprints are linked if at most ``MAX_BITS`` = 2 bits differ, and linked
documents, directly or through others, form one group.

Fingerprints are looked up in segments. For each segment, all codes within one
bit of it are enumerated (a small Hamming ball) while the other segments stay as
they are, and the whole code reached is the key of the lookup table. Two
fingerprints that differ in two bits meet in the code halfway between them; with
one bit, in either of the two. Since a key is a whole code, at most 65
fingerprints share one, however many near copies a corpus holds: no table slot
grows with the input, and no group's pairs are listed. Each slot links its
members to the least of them, after checking the complete distance.

Exact copies share a fingerprint and enter the table once. Null texts and texts
without words have fingerprint 0 and are linked like any other. Rows that repeat
a doc_id are rows of their own; a group without any doc_id has a null id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.llm.components import components
from walletscope.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
HASH_SEED = 42


def fingerprint(text: str | None) -> int:
    """The fingerprint of one text as an unsigned number."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    ends = found[SHINGLE_WORDS - 1:] or [None]
    shingles = [b" ".join(found[i:i + SHINGLE_WORDS]) for i in range(len(ends))]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):  # 64 bytes a shingle at a time
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64))


def ball(code: Column, segment: int) -> Column:
    """All codes that differ from ``code`` in one bit of ``segment``."""
    first = segment * SEGMENT_BITS
    return F.array(*(code.bitwiseXOR(F.lit(np.uint64(1 << b).view(np.int64).item()))
                     for b in range(first, first + SEGMENT_BITS)))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct`` within MAX_BITS."""
    codes = F.concat(F.array("fingerprint"), *(ball(F.col("fingerprint"), s) for s in range(SEGMENTS)))
    table = distinct.select("fingerprint", F.explode(codes).alias("code"))
    slots = table.select(F.col("fingerprint").alias("a"),
                         F.min("fingerprint").over(Window.partitionBy("code")).alias("b"))
    return slots.where((F.col("a") != F.col("b"))
                       & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, text_key, fingerprint, group_key (the group's least fingerprint) and
    component_id (its least doc_id) of every document row."""
    print_of = F.pandas_udf(fingerprints, "long")
    printed = materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
        print_of(F.col("text").cast("string")).alias("fingerprint")))
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = components(fingerprint_links(distinct.select("fingerprint")))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(named, "root").select(
        F.col("fingerprint").alias("of"), F.col("root").alias("group_key"), "component_id")
    return (printed.join(groups, F.col("fingerprint") == F.col("of"))
            .select("doc_id", "text_key", "fingerprint", "group_key", "component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """One document row of each group, that with the least doc_id, with all its
    columns. Of a group without any doc_id, one row stays too."""
    kept = (near_duplicates(documents).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("group_key", "doc_id").agg(F.min("text_key").alias("text_key"))
            .select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")))
    rows = documents.select(F.struct("*").alias("document"),
                            F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    joined = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")))
    # Rows that repeat both doc_id and text are one document.
    copy = F.row_number().over(Window.partitionBy("id", "key").orderBy("key"))
    return joined.withColumn("copy", copy).where("copy = 1").select("document.*")
