"""Group the spelling variants of a corpus's words by pivotal grams.

Two words are near if exactly one inserted, deleted or replaced character tells
them apart. A word's form is its most frequent near word, if that occurs at least
``MORE_OFTEN`` times as often; its root is the last of the forms that follow from it.

Near words are found through their rare bigrams. All bigrams have one order,
rarest first, and a word's prefix is its ``PREFIX_GRAMS`` rarest. Among these,
dynamic programming picks the two that share no character and are rarest together:
the pivots. One edit can't damage both. So of two near words, the one whose prefix
ends earlier in the order has a pivot in the other's prefix, at most one place away.

Few bigrams can be rare in a large vocabulary. Pivots and prefixes therefore meet
under a key with more in it: the words' length and the two thirds of the word
that one edit leaves as they are. Each meeting is verified by edit distance.

Equal words are counted together before they move. Null words, words shorter than
``LEAST_LENGTH`` and those that occur less than ``LEAST_COUNT`` times are left out. Of
near words that are equally frequent, the first in code-point order is the form. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.session import materialize

LEAST_LENGTH = 7
LEAST_COUNT = 2
MORE_OFTEN = 10
PREFIX_GRAMS = 3
GRAM_CLASSES = 4096  # bigrams are ordered by class, so their table has a fixed size


def word_counts(words: DataFrame) -> DataFrame:
    """word and n of the words that are long and frequent enough."""
    return (words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def gram_order(counts: DataFrame) -> list[int]:
    """The place of each gram class in the order from rare to frequent."""
    starts = F.sequence(F.lit(1), F.length("word") - 1)
    grams = counts.select(F.explode(F.transform(starts, lambda i: F.substr("word", i, F.lit(2)))).alias("gram"))
    found = grams.groupBy((F.crc32("gram") % GRAM_CLASSES).cast("int").alias("class")).count().collect()
    frequency = {r["class"]: r["count"] for r in found}
    ranked = sorted(range(GRAM_CLASSES), key=lambda c: (frequency.get(c, 0), c))
    return [place for _, place in sorted(zip(ranked, range(GRAM_CLASSES)))]


def prefix_and_pivots(ranks: list[int]) -> tuple[int, list[int], list[int]]:
    """Where a word's prefix ends in the order, the places of the prefix's grams in
    the word, and those of its pivots. ``ranks`` has the rank of each of its grams."""
    end = sorted(ranks)[PREFIX_GRAMS - 1]
    prefix = [i for i, rank in enumerate(ranks) if rank <= end]
    # ``single`` is the rarest gram that ends before gram i, ``pair`` the best two so far.
    single = pair = None
    waiting = iter(prefix)
    candidate = next(waiting)
    for i in prefix:
        while candidate <= i - 2:
            single = min(filter(None, [single, (ranks[candidate], candidate)]))
            candidate = next(waiting)
        if single:
            pair = min(filter(None, [pair, (single[0] + ranks[i], single[1], i)]))
    return end, prefix, list(pair[1:])


def with_grams(counts: DataFrame, order: list[int]) -> DataFrame:
    """``counts`` with the ``end`` and places of the ``prefix`` and the ``pivots``."""

    def choose(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for words in batches:
            rows = []
            for word in words:
                grams = [word[i:i + 2] for i in range(len(word) - 1)]
                for gram in grams:
                    if gram not in known:
                        known[gram] = order[crc32(gram.encode()) % GRAM_CLASSES]
                rows.append(prefix_and_pivots([known[g] for g in grams]))
            if len(known) > 1_000_000:
                known.clear()
            yield pd.DataFrame(rows, columns=["end", "prefix", "pivots"])

    chosen = F.pandas_udf(choose, "end int, prefix array<int>, pivots array<int>")
    return counts.select("word", "n", chosen("word").alias("grams")).select("word", "n", "grams.*")


def unchanged_parts(word: Column, length: Column) -> list[Column]:
    """What is left of ``word`` and of any near word of the given length, if the edit lies
    in the last, the middle or the first third of that near word."""
    third, rest = F.floor(length / 3).cast("int"), F.length(word) - length

    def to(end: Column) -> Column:
        return F.substr(word, F.lit(1), end)

    def after(start: Column) -> Column:
        return F.substr(word, start + rest + 1)

    return [to(2 * third), F.concat_ws("\n", to(third), after(2 * third)), after(third)]


def near_words(counts: DataFrame) -> DataFrame:
    """Every pair of near words in both directions: word, n, near and near_n."""
    grams = materialize(with_grams(counts, gram_order(counts)))

    def keyed(places: str, lengths: Column) -> DataFrame:
        rows = (grams.withColumn("place", F.explode(places)).withColumn("length", F.explode(lengths)))
        keys = [F.xxhash64(F.lit(i), "length", F.substr("word", F.col("place") + 1, F.lit(2)), part)
                for i, part in enumerate(unchanged_parts(F.col("word"), F.col("length")))]
        return rows.select("word", "n", "end", "place", F.explode(F.array(*keys)).alias("key"))

    length = F.length("word")
    pivots = keyed("pivots", F.array(length - 1, length, length + 1)).alias("a")
    prefixes = keyed("prefix", F.array(length)).alias("b")
    met = pivots.join(prefixes, (F.col("a.key") == F.col("b.key")) & (F.col("a.end") <= F.col("b.end"))
                      & (F.abs(F.col("a.place") - F.col("b.place")) <= 1)
                      & (F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1))
    one, other = [F.col("a.word"), F.col("a.n")], [F.col("b.word"), F.col("b.n")]
    return met.select(F.explode(F.array(*(
        F.struct(x[0].alias("word"), x[1].alias("n"), y[0].alias("near"), y[1].alias("near_n"))
        for x, y in ((one, other), (other, one))))).alias("pair")).select("pair.*").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """word and the last of its forms, for rows of word and form. Each round doubles
    the steps taken. A form is ``MORE_OFTEN`` times as frequent as its word, so few
    rounds suffice whatever the corpus's size."""
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("at"), F.col("root").alias("next"))
        further = reached.join(onward, F.col("root") == F.col("at"), "left")
        if further.where("next is not null").isEmpty():
            return reached
        reached = materialize(further.select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n of each distinct word. ``words`` has one row
    per occurrence, with the column ``word``."""
    counts = materialize(word_counts(words))
    near = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("least"), "near")).alias("top"),
        F.any_value("n").alias("n"))
    frequent = -F.col("top.least") >= MORE_OFTEN * F.col("n")
    found = materialize(near.select(
        F.col("word").alias("of"), "n_near", F.when(frequent, F.col("top.near")).alias("form"),
        F.when(frequent, -F.col("top.least")).alias("form_n")))
    last = roots(found.where("form is not null").select(F.col("of").alias("word"), "form"))
    return (counts.join(found, F.col("word") == F.col("of"), "left")
            .join(last.withColumnRenamed("word", "rooted"), F.col("word") == F.col("rooted"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
