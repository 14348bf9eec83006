"""Find passages of benchmark items in documents: an exact containment join.

Every run of ``WINDOW_WORDS`` words of an item is a window; an item with fewer
words is one window. A document is hit where it contains a window word for word.

The join is prefix filtered. A window contains several shingles of up to
``SHINGLE_WORDS`` words, and a document that contains the window contains all of
them. So it is enough to look for one, the necessary prefix: the shingle that is
rarest in the corpus. Where it occurs, its offset within the window tells where
the window would begin and end; starts before the text and ends past it are
dropped, and the remaining places are compared word by word.

The items are the query set, every document is searched. Items are taken in
blocks of about ``BLOCK_WORDS`` words, so what a task holds is bounded; each
block adds its hits to those of the blocks before it, without a shuffle.

Texts are lower-cased in A-Z; words are runs of digits, letters and all
characters beyond ASCII. Null and wordless texts contain nothing and are not
contaminated; null and wordless items occur nowhere. An item without an id marks
words but isn't listed. Items that share an id count as one item. Repeated
document rows each get their result.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_WORDS = 500_000

# Lower-cases A-Z and blanks every other ASCII character that isn't a digit or letter.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))

# The words of a benchmark item, counted where the item lies.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"
# A block also ends at so many bytes for each of its words, should words be very long.
WORD_BYTES = 20

# Which words of a document lie in windows, as runs from start up to end, and of which items.
HITS = "places array<struct<start: int, end: int>>, item_ids array<string>"


def benchmark_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


def windows_of(items: list[tuple[str | None, str | None]]) -> dict[tuple[bytes, ...], set]:
    """The ids of the items that hold each window."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = benchmark_words(text)
        for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            windows[tuple(words[i:i + WINDOW_WORDS])].add(item_id)
    return dict(windows)


def shingles_of(words: tuple[bytes, ...] | list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[i:] for i in range(size)))


def shingle_size(window: tuple[bytes, ...]) -> int:
    return min(SHINGLE_WORDS, len(window))


def shingle_counts(documents: DataFrame, shingles: set[tuple[bytes, ...]]) -> dict:
    """How often each of ``shingles`` occurs in all documents."""
    sizes = sorted({len(s) for s in shingles})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = defaultdict(int)
        for batch in batches:
            for text in batch["text"]:
                words = benchmark_words(text)
                for size in sizes:
                    for shingle in filter(shingles.__contains__, shingles_of(words, size)):
                        found[shingle] += 1
        yield pd.DataFrame({"shingle": [b" ".join(s) for s in found], "n": list(found.values())})

    # At most one row for each shingle of the block comes back.
    counted = (documents.select("text").mapInPandas(count, "shingle binary, n long")
               .groupBy("shingle").agg(F.sum("n").alias("n")))
    return {tuple(bytes(r["shingle"]).split()): r["n"] for r in counted.toLocalIterator()}


def prefix_index(windows: dict, counts: dict) -> dict[tuple[bytes, ...], list]:
    """For each window's rarest shingle: the shingle's offset, the window, its items."""
    index = defaultdict(list)
    for window, items in windows.items():
        ranked = [(counts.get(s, 0), s, i)
                  for i, s in enumerate(shingles_of(window, shingle_size(window)))]
        n, shingle, offset = min(ranked)
        if n:
            index[shingle].append((offset, window, sorted(items, key=str)))
    return dict(index)


def find_windows(words: list[bytes], index: dict, sizes: list[int]) -> tuple[list[tuple[int, int]], set]:
    """Where indexed windows occur in ``words``, as disjoint runs, and the items that hold them.

    Neither grows with the number of items that share a window.
    """
    places, found = set(), {}
    for size in sizes:
        for at, shingle in enumerate(shingles_of(words, size)):
            for offset, window, items in index.get(shingle, ()):
                start, end = at - offset, at - offset + len(window)
                if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                    places.add((start, end))
                    found[window] = items
    return joined_runs(places), set().union(*found.values())


def joined_runs(places: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs that overlap or touch become one."""
    runs = []
    for start, end in sorted(places):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def block_hits(documents: DataFrame, items: list[tuple]) -> Column:
    """The hits of one block of items in the column ``text`` of ``documents``."""
    windows = windows_of(items)
    shingles = {s for w in windows for s in shingles_of(w, shingle_size(w))}
    index = prefix_index(windows, shingle_counts(documents, shingles))
    sizes = sorted({len(s) for s in index})
    shared = documents.sparkSession.sparkContext.broadcast(pickle.dumps(index))
    loaded = []

    def hits(texts: pd.Series) -> pd.DataFrame:
        if not loaded:
            loaded.append(pickle.loads(shared.value))
        found = [find_windows(benchmark_words(t), loaded[0], sizes) for t in texts]
        return pd.DataFrame({"places": [[{"start": s, "end": e} for s, e in runs] for runs, _ in found],
                             "item_ids": [list(items) for _, items in found]})

    return F.pandas_udf(hits, HITS)(F.col("text"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` as a struct ``document``, with the ``places`` of all benchmark
    windows in its text and the ``item_ids`` they come from."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    n_words, n_bytes = items.agg(F.sum(F.regexp_count("text", F.lit(WORD))), F.sum(F.octet_length("text"))).first()
    blocks = max(n_words or 0, (n_bytes or 0) // WORD_BYTES) // BLOCK_WORDS + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found.append(block_hits(documents, [tuple(r) for r in rows.toLocalIterator()]))
    names = [f"block_{n}" for n in range(blocks)]
    return (documents.select(F.struct("*").alias("document"), *[c.alias(n) for c, n in zip(found, names)])
            .select("document", F.concat(*[f"{n}.places" for n in names]).alias("places"),
                    F.concat(*[f"{n}.item_ids" for n in names]).alias("item_ids")))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark window, with all their columns."""
    return (benchmark_hits(documents, benchmark).where(F.size("places") == 0)
            .select("document.*"))


def hit_words(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    """Words of each text, and how many of them lie inside any hit."""
    return pd.DataFrame([(len(benchmark_words(text)),
                          sum(end - start for start, end in joined_runs((p["start"], p["end"]) for p in runs)))
                         for text, runs in zip(texts, places)], columns=["n_words", "n_hit"])


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, item_ids (sorted) and contaminated."""
    found = benchmark_hits(documents.select("doc_id", "text"), benchmark)
    counts = F.pandas_udf(hit_words, "n_words long, n_hit long")
    item_ids = F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    return (found.select("document.doc_id", counts("document.text", "places").alias("n"),
                         item_ids.alias("item_ids"))
            .select("doc_id", "n.n_words", "n.n_hit", "item_ids",
                    (F.col("n.n_hit") > 0).alias("contaminated")))
