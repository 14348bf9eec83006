"""The rate limit: an alert is admitted once a cool-down has passed since the last admitted
alert of its key. Suppressed alerts never extend the wait.

A key's alerts fall into sessions, with at least the cool-down between two of them. A
session's first alert is always admitted, so sessions don't depend on each other. Within one,
each decision depends on the one before. So that a session without end isn't one task, it is
cut into chunks of time:

1. For each alert that may be the first admitted one of a chunk, find the last admitted one.
   Only the alerts of about one cool-down come into question. All chunks at once.
2. Follow these answers from chunk to chunk. This reads a few rows a chunk.
3. Decide the alerts of each chunk from the last one admitted before it. All chunks at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.config import DEFAULTS, Settings
from walletscope.session import materialize

KEY = ["_kt", "_kw"]
SESSION = [*KEY, "_session"]
CHUNK = [*SESSION, "_chunk"]
ROW_ORDER = ["_t", "topic", "partition", "offset"]


def rate_keys(alerts: DataFrame) -> list[Column]:
    """The rate key as two non-null strings (a null kind or wallet is a value)."""
    return [F.coalesce(F.concat(F.lit("k:"), "alert_type"), F.lit("null")).alias("_kt"),
            F.coalesce(F.concat(F.lit("w:"), "wallet_address"), F.lit("null")).alias("_kw")]


def _previous_time(keyed: DataFrame, bucket_us: int) -> DataFrame:
    """Add ``_prev``: the time of the key's previous alert in processing order.

    A lag over a whole key would move a hot key into one task. Instead the
    lag runs inside (key, time bucket) partitions, and a bucket's first row
    takes the latest time of the key's previous non-empty bucket from a small
    per-bucket table (one row per key and bucket)."""
    keyed = keyed.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)))
    in_bucket = Window.partitionBy(*KEY, "_b").orderBy(*ROW_ORDER)
    before = keyed.groupBy(*KEY, "_b").agg(F.max("_t").alias("_bmax")).select(
        *KEY, "_b", F.lag("_bmax").over(Window.partitionBy(*KEY).orderBy("_b")).alias("_carry"))
    lagged = keyed.withColumn("_lag", F.lag("_t").over(in_bucket))
    return (lagged.join(before, [*KEY, "_b"])
            .withColumn("_prev", F.coalesce("_lag", "_carry")).drop("_lag", "_carry"))


def _with_sessions(with_prev: DataFrame, cooldown_us: int) -> DataFrame:
    """Add ``_session``: the time of the session's first alert.

    The latest start at or before each row is found like the previous time:
    a running max inside (key, bucket), carried across buckets by a small
    per-bucket table."""
    is_start = F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") >= cooldown_us)
    df = with_prev.withColumn("_start", F.when(is_start, F.col("_t")))
    in_bucket = Window.partitionBy(*KEY, "_b").orderBy(*ROW_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = df.groupBy(*KEY, "_b").agg(F.max("_start").alias("_bstart")).select(
        *KEY, "_b", F.max("_bstart").over(
            Window.partitionBy(*KEY).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    return (df.withColumn("_run", F.max("_start").over(in_bucket)).join(carried, [*KEY, "_b"])
            .withColumn("_session", F.coalesce("_run", "_carry")))


def _chunk_exits(batches: Iterator[pd.DataFrame], cooldown_us: int, chunk_us: int) -> Iterator[pd.DataFrame]:
    """For rows sorted by chunk and time: from ``entry``, the first admitted time of a chunk, to
    ``exit``, the last one. Entries with one exit follow each other; the latest stands for them."""
    def answer(chunk, entries, exits):
        latest = np.append(exits[1:] != exits[:-1], True)
        rows = pd.DataFrame({"entry": entries[latest], "exit": exits[latest]})
        return rows.assign(**dict(zip(CHUNK, chunk)))

    current, entries, exits = None, None, None
    for pdf in batches:
        for chunk, times in pdf.groupby(CHUNK, sort=False)["_t"]:
            if chunk != current:
                if current is not None:
                    yield answer(current, entries, exits)
                current, entries, exits = chunk, np.empty(0, np.int64), np.empty(0, np.int64)
            times = np.unique(times.to_numpy(np.int64))
            # The first alert one cool-down into the chunk is the last that may be its first admitted one.
            limit = chunk[2] + chunk[3] * chunk_us + cooldown_us if chunk[3] else chunk[2]
            if not len(entries) or entries[-1] < limit:
                new = times[:np.searchsorted(times, limit) + 1]
                new = new[new > entries[-1]] if len(entries) else new
                entries, exits = np.append(entries, new), np.append(exits, new)
            while True:
                following = np.searchsorted(times, exits + cooldown_us)
                moves = following < len(times)
                if not moves.any():
                    break
                exits[moves] = times[following[moves]]
    if current is not None:
        yield answer(current, entries, exits)


def _follow_chunks(batches: Iterator[pd.DataFrame], cooldown_us: int) -> Iterator[pd.DataFrame]:
    """From the sorted answers of a session's chunks: the last admitted time before each chunk."""
    session, chunk, last = None, None, None
    for pdf in batches:
        found = []
        for *this, at, entry, leaves in pdf[[*CHUNK, "entry", "exit"]].itertuples(index=False):
            if this != session:
                session, chunk, last = this, None, None
            if at != chunk and (last is None or entry >= last + cooldown_us):
                chunk, last = at, leaves
                found.append((*this, at + 1, last))
        yield pd.DataFrame(found, columns=[*CHUNK, "_before"])


def _admit(batches: Iterator[pd.DataFrame], cooldown_us: int) -> Iterator[pd.DataFrame]:
    """Sequential scan of sorted chunks, carrying the last admitted time."""
    current, last = None, None
    for pdf in batches:
        admitted = np.zeros(len(pdf), dtype=bool)
        chunks = zip(*[pdf[c].tolist() for c in CHUNK])
        for i, (chunk, time, before) in enumerate(zip(chunks, pdf["_t"].tolist(), pdf["_before"].tolist())):
            if chunk != current:
                current, last = chunk, before
            if time - last >= cooldown_us:
                last, admitted[i] = time, True
        yield pdf[["topic", "partition", "offset", *KEY, "_t", "_session"]].assign(admitted=admitted)


def rate_limit_decisions(alerts: DataFrame, settings: Settings = DEFAULTS,
                         bucket_seconds: int = 86400) -> DataFrame:
    """Admission of every alert with its rate key, time (``_t``, epoch
    microseconds) and session; see ``rate_limit``."""
    cooldown_us = settings.alert_cooldown_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    chunk_us = max(bucket_us, 2 * cooldown_us)  # so that each chunk but a session's last one admits an alert
    keyed = alerts.select("topic", "partition", "offset", *rate_keys(alerts),
                          F.unix_micros("alert_time").alias("_t"))
    rows = materialize(
        _with_sessions(_previous_time(keyed, bucket_us), cooldown_us)
        .withColumn("_chunk", F.floor((F.col("_t") - F.col("_session")) / chunk_us).cast("long"))
        .select("topic", "partition", "offset", *CHUNK, "_t"))

    key_types = "_kt string, _kw string, _session long, _chunk long"
    long_sessions = rows.where("_chunk > 0").select(*SESSION).distinct()
    exits = (rows.join(long_sessions, SESSION, "left_semi").select(*CHUNK, "_t")
             .repartition(*CHUNK).sortWithinPartitions(*CHUNK, "_t")
             .mapInPandas(lambda it: _chunk_exits(it, cooldown_us, chunk_us), f"{key_types}, entry long, exit long"))
    before = (exits.repartition(*SESSION).sortWithinPartitions(*CHUNK, "entry")
              .mapInPandas(lambda it: _follow_chunks(it, cooldown_us), f"{key_types}, _before long"))
    ordered = (rows.join(before, CHUNK, "left")
               .withColumn("_before", F.coalesce("_before", F.col("_session") - cooldown_us))
               .repartition(*CHUNK).sortWithinPartitions(*CHUNK, *ROW_ORDER))
    return ordered.mapInPandas(
        lambda it: _admit(it, cooldown_us),
        "topic string, partition int, offset long, _kt string, _kw string, _t long, "
        "_session long, admitted boolean")


def rate_limit(alerts: DataFrame, settings: Settings = DEFAULTS,
               bucket_seconds: int = 86400) -> DataFrame:
    """(topic, partition, offset, admitted) for every alert.

    The rate key is (alert_type, wallet_address); null values are key values
    of their own (a null wallet keys by kind alone). ``bucket_seconds`` is the
    time that one task looks at in one piece; it doesn't change the result.
    """
    return rate_limit_decisions(alerts, settings, bucket_seconds).select(
        "topic", "partition", "offset", "admitted")
