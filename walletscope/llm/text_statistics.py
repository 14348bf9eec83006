"""Counts that describe a text's form, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.llm.words import WORD, let, words

REPEAT_WORDS = 3
SYMBOLS = "#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_marks", "n_single"]


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_word_count(found: Column) -> Column:
    """Words of the array ``found`` that lie in a 3-word window which occurs twice or more.

    Most texts repeat no window, which a hash set shows. For the others, the
    windows are sorted by hash, so equal ones are neighbours, and the places
    of the repeated ones are merged in order.
    """
    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= REPEAT_WORDS, F.sequence(F.lit(0), F.size(w) - REPEAT_WORDS))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(REPEAT_WORDS))))

    def covered(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.filter(
            s, lambda x, n: F.coalesce(F.get(s, n - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, n + 1)["h"] == x["h"], F.lit(False))))
        return F.aggregate(
            F.array_sort(F.transform(repeated, lambda x: x["i"])),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda done, i: F.struct((i + REPEAT_WORDS).alias("end"),
                                     (done["n"] + i + REPEAT_WORDS - F.greatest(i, done["end"])).alias("n")),
            lambda done: done["n"])

    counted = let(found, lambda w: let(hashes(w), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)))
    return F.coalesce(counted, F.lit(0))


def text_counts(documents: DataFrame) -> DataFrame:
    """doc_id and the COUNTS of every document row, as longs; null texts count 0.

    n_upper: capital letters A-Z; n_marks: exclamation and question marks;
    n_single: words equal to the word before them.
    """
    split = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text = F.col("text")
    return split.select("doc_id", "text", words(text).alias("words")).select(
        "doc_id", *(c.cast("long").alias(name) for name, c in {
            "n_words": F.size("words"),
            "word_chars": F.length(text) - count_of(text, " \t\n\x0b\x0c\r"),
            "n_symbols": count_of(text, SYMBOLS),
            "n_dup_lines": repeated_line_count(text),
            "n_repeat_words": repeated_word_count(F.col("words")),
            "n_upper": count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
            "n_marks": count_of(text, "!?"),
            "n_single": let(F.col("words"), lambda w: F.size(F.filter(
                w, lambda x, i: F.coalesce(F.get(w, i - 1) == x, F.lit(False))))),
        }.items()))
