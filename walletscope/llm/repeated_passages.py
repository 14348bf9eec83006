"""Remove passages that an earlier document already holds.

A window is ``WINDOW_WORDS`` consecutive words of one document. Each word that
lies in a window whose words also start in a document with a smaller doc_id is
removed; windows are judged on the input, not on what is left of it.

1. A count-min sketch estimates in how many documents a window occurs. A window
   is counted through its anchor, the run of ``ANCHOR_WORDS`` words in it with
   the least hash. Equal windows have equal anchors, so the count of the anchor
   is never below that of the window, and neighbouring windows mostly share one
   anchor. Each task sketches its own documents; the partial sketches are merged
   range by range into a bit per cell: counted twice or not.
2. A second pass groups exactly those windows whose anchor may be in two
   documents. A batch of documents first settles its own repeats and sends on
   only each window's first holder, so a passage that every document shares has
   one row per batch, not one per document.
3. Each document is joined to the spans found in it and keeps the other words.

The sketch has a fixed size; where a corpus overfills it, more windows reach the
exact pass, and the result stays the same. Windows are compared by a 96-bit hash.

Null texts count as texts without words, and texts with fewer words than a
window stay whole. A null doc_id is larger than all others; rows with equal
doc_ids never remove words from one another. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_WORDS = 50
ANCHOR_WORDS = 25
SKETCH_ROWS = 2
SKETCH_BITS = 27  # cells of a sketch row, as a power of two
RANGE_BITS = 16  # cells that are merged together
NO_ID = (1 << 63) - 1  # stands for a null doc_id

BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)  # odd, so each has an inverse modulo 2^64
CELL_FACTORS = (0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD)  # one for each sketch row, so that they collide apart


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a hash's entropy over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """A hash of each run of ``length`` word hashes, equal for equal runs."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = np.ones((2, len(words)), dtype=np.uint64)
    power[1:], inverse[1:] = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * np.cumprod(power, dtype=np.uint64), out=sums[1:], dtype=np.uint64)
    return mixed((sums[length:] - sums[:-length]) * np.cumprod(inverse, dtype=np.uint64)[:n])


def word_hashes(text: str | None) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in (text or "").encode().split()], dtype=np.uint64)


def anchors(words: np.ndarray) -> np.ndarray:
    """For each window of the text, the hash of its anchor."""
    runs, reach = run_hashes(words, ANCHOR_WORDS, BASES[0]), WINDOW_WORDS - ANCHOR_WORDS + 1
    least, width = runs, 1
    while width < reach:  # least of the next 2, 4, 8, ... runs
        step = min(width, reach - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mixed(keys * np.uint64(CELL_FACTORS[row])) >> np.uint64(64 - bits)).astype(np.int64)


def repeated_cells(texts: DataFrame, bits: int) -> dict[tuple[int, int], bytes]:
    """By sketch row and range, a bit for each cell that was counted twice or more."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(anchors(word_hashes(t))) for t in batch["text"]]
            keys, rows = np.concatenate([*found, np.zeros(0, dtype=np.uint64)]), []
            for row in range(SKETCH_ROWS if len(keys) else 0):
                cell, n = np.unique(cells(keys, row, bits), return_counts=True)
                cell = np.repeat(cell, np.minimum(n, 2))  # more than two need no telling apart
                part, start = np.unique(cell >> RANGE_BITS, return_index=True)
                low = (cell & (1 << RANGE_BITS) - 1).astype("<u2")
                rows += [(row, int(p), x.tobytes()) for p, x in zip(part, np.split(low, start[1:]))]
            yield pd.DataFrame(rows, columns=["row", "part", "cells"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Lists of one range follow one another, so one range's counts are held at a time."""
        at, counts = None, None

        def full() -> pd.DataFrame:
            return pd.DataFrame([(*at, np.packbits(counts > 1).tobytes())], columns=["row", "part", "cells"])

        for batch in batches:
            for row, part, listed in batch.itertuples(index=False):
                if at != (row, part):
                    if at:
                        yield full()
                    at, counts = (row, part), np.zeros(1 << RANGE_BITS, dtype=np.int64)
                np.add.at(counts, np.frombuffer(listed, "<u2"), 1)
        if at:
            yield full()

    schema = "row int, part int, cells binary"
    merged = (texts.select("text").mapInPandas(sketch, schema).repartition("row", "part")
              .sortWithinPartitions("row", "part").mapInPandas(merge, schema))
    # SKETCH_ROWS * 2^bits bits in all, whatever the size of the corpus.
    return {(r["row"], r["part"]): bytes(r["cells"]) for r in merged.toLocalIterator()}


def span_table(rows: dict, covered: bool) -> pd.DataFrame:
    return pd.DataFrame({"covered": covered, **rows})


def batch_windows(batch: pd.DataFrame, sketch: np.ndarray, bits: int) -> Iterator[pd.DataFrame]:
    """Spans of one batch: those already covered by a smaller doc_id of the batch,
    and the remaining windows that may occur in other batches."""
    parts = []
    for at, text in enumerate(batch["text"]):
        words = word_hashes(text)
        keys = anchors(words)
        maybe = np.ones(len(keys), dtype=bool)
        for row in range(SKETCH_ROWS):
            cell = cells(keys, row, bits)
            maybe &= (sketch[row][cell >> 3] >> (7 - (cell & 7))) & 1 > 0
        start = np.flatnonzero(maybe)
        if len(start):
            first, second = (run_hashes(words, WINDOW_WORDS, b)[start] for b in BASES)
            parts.append((first, (second >> np.uint64(32)).astype(np.int32), np.full(len(start), at), start))
    if not parts:
        return
    first, second, at, start = map(np.concatenate, zip(*parts))
    doc_id = batch["doc_id"].to_numpy()[at]
    order = np.lexsort((doc_id, second, first))
    first, second, at, start, doc_id = (x[order] for x in (first, second, at, start, doc_id))
    new = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])]
    holder = doc_id[new][np.cumsum(new) - 1]
    text_key = batch["text_key"].to_numpy()
    send = doc_id == holder
    yield span_table({"first": first[send].view(np.int64), "second": second[send],
                      "doc_id": doc_id[send], "text_key": text_key[at[send]],
                      "start": start[send].astype(np.int32),
                      "end": (start[send] + WINDOW_WORDS).astype(np.int32)}, covered=False)
    order = np.lexsort((start[~send], at[~send]))
    at, start = at[~send][order], start[~send][order]
    if len(at):  # neighbouring windows make one span
        new = np.r_[True, (at[1:] != at[:-1]) | (start[1:] > start[:-1] + WINDOW_WORDS)]
        last = np.r_[new[1:], True]
        at, start, end = at[new], start[new], start[last] + WINDOW_WORDS
        yield span_table({"first": np.arange(len(at)), "second": np.int32(0),
                          "doc_id": batch["doc_id"].to_numpy()[at], "text_key": text_key[at],
                          "start": start.astype(np.int32), "end": end.astype(np.int32)}, covered=True)


def repeated_spans(texts: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """doc_id, text_key and spans (start, end in words) of what earlier documents hold."""
    shared = texts.sparkSession.sparkContext.broadcast(repeated_cells(texts, bits))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = np.zeros((SKETCH_ROWS, 1 << bits - RANGE_BITS, 1 << RANGE_BITS - 3), dtype=np.uint8)
        for (row, part), full in shared.value.items():
            sketch[row, part] = np.frombuffer(full, dtype=np.uint8)
        for batch in batches:
            yield from batch_windows(batch, sketch.reshape(SKETCH_ROWS, -1), bits)

    found = texts.mapInPandas(find, "covered boolean, first long, second int, doc_id long, "
                                    "text_key long, start int, end int")
    holder = F.min("doc_id").over(Window.partitionBy("first", "second", "covered"))
    return (found.withColumn("holder", holder).where("covered or doc_id > holder")
            .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def without_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Number of words, of removed words, and the kept words joined by a space."""
    rows = []
    for text, cut in zip(texts, spans):
        words = (text or "").encode().split()
        removed = np.zeros(len(words), dtype=bool)
        for span in cut if cut is not None else ():
            removed[span["start"]:span["end"]] = True
        kept = b" ".join(w for w, r in zip(words, removed) if not r)
        rows.append((len(words), int(removed.sum()), kept.decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Per document row: doc_id, n_words, n_removed and the text that is left."""
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                             F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    joined = texts.join(repeated_spans(texts), ["doc_id", "text_key"], "left")
    left = F.pandas_udf(without_spans, "n_words long, n_removed long, text string")
    return (joined.select("doc_id", left("text", "spans").alias("left"))
            .select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "left.*"))
