"""Find the licence of every file: notices in its text, else the nearest licence file above it.

1. Every line of every file is compared with the notices in ``NOTICES`` by the
   cosine of their TF-IDF vectors. A word's weight comes from the number of
   files that hold it; words of no notice have the least weight, 1. A line's
   licence is its most similar notice, if the cosine is ``LEAST_COSINE`` or more.
2. Only lines with a telling word are compared: the heaviest words of each notice,
   so chosen that a line without them can't reach the limit.
3. Passages are compared too, whatever their line breaks and comment marks: from
   wherever a notice, a standard header or a licence body (``PASSAGES``) seems to
   begin, as many words as it has. So wrapped headers, licence files without a
   title and notices within very long lines are found.
4. A licence file (LICENSE, COPYING, NOTICE and the like) gives its directory its
   licence. A file without a notice inherits from the nearest directory above it
   that has one. Directories, not files, are joined to their ancestors.

Null texts have no notice. Files with a null path have no directory and inherit
nothing. Repeated rows each get their result. Where several licences are equally
similar, or one directory has several licence files, the first name in
alphabetical order of the most similar ones counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.llm.licence_texts import PASSAGES
from walletscope.llm.words import let
from walletscope.session import materialize

LEAST_COSINE = 0.7

# SPDX names and short notices as authors write them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under the Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "The MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]

# Such as LICENSE, MIT-LICENSE, LICENSE-APACHE-2.0.txt or COPYING.LESSER, but not license_utils.py.
LICENCE_FILE = (r"(?i)(^|/)([a-z0-9.]+[-_.])*(licen[cs]es?|copying|notice|unlicense)([-_][a-z0-9]+)*"
                r"(\.(\d+|txt|text|md|markdown|rst|adoc|html?|lesser|lib))*$")
# Words keep inner dots and hyphens, as in 2.0 and BY-NC.
TOKEN = r"[a-z0-9]++(?:[.-][a-z0-9]++)*+"
OPENING_WORDS = 3  # by which the beginning of a passage is known


def tokens(text: Column) -> Column:
    """The distinct lower-case words of a text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)))


def in_order(text: str) -> list[str]:
    """The lower-case words of a text."""
    return re.findall(TOKEN, text.lower())


def word_weights(files: DataFrame, known: set[str]) -> dict[str, float]:
    """The weight of each notice word: the rarer among all files, the heavier."""
    held = F.array_intersect(tokens(F.col("text")), F.array(*map(F.lit, sorted(known))))
    counts = files.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}  # a row per notice word at most
    n_files = found.get("", 0)  # every file with a text holds the empty word
    return {w: 1 + math.log((1 + n_files) / (1 + found.get(w, 0))) for w in sorted(known)}


def telling_words(notices: list[list[str]], weights: dict[str, float]) -> list[str]:
    """Words of which any line that is similar enough to a notice has one.

    Without a notice's heaviest words, the cosine is at most the length of the
    rest of its vector over the whole length.
    """
    telling = set()
    for words in notices:
        whole = sum(weights[w] ** 2 for w in words)
        rest = whole
        for word in sorted(words, key=weights.get, reverse=True):
            if rest < LEAST_COSINE ** 2 * whole:
                break
            telling.add(word)
            rest -= weights[word] ** 2
    return sorted(telling)


def squares(words: Column, weights: dict[str, float]) -> Column:
    """Sum of the squared weights of ``words``."""
    # One literal: a map of hundreds of literals in every comparison takes long to plan.
    by_word = F.str_to_map(F.lit(",".join(f"{w}:{v * v}" for w, v in weights.items())), F.lit(","), F.lit(":"))
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.coalesce(by_word[w].cast("double"), F.lit(1.0)))


def most_similar(found: Column, templates: list[tuple[str, list[str]]], weights: dict[str, float]) -> Column:
    """Negative cosine and licence of the template most similar to the distinct words ``found``."""
    length = F.sqrt(squares(found, weights))

    def compared(length: Column) -> Column:
        each = []
        for name, words in templates:
            shared = F.array_intersect(found, F.split(F.lit(" ".join(words)), " "))
            whole = math.sqrt(sum(weights[w] ** 2 for w in words))
            each.append(F.struct((-squares(shared, weights) / length / whole).alias("distance"),
                                 F.lit(name).alias("licence")))
        return F.array_min(F.array(*each))

    return let(length, compared)


def passages_by_opening() -> dict[str, dict[int, list[tuple[str, list[str]]]]]:
    """Licence and distinct words of all templates, by the pattern of their first words and their length."""
    groups: dict[str, dict[int, list]] = {}
    for name, text in NOTICES + PASSAGES:
        words = in_order(text)
        opening = r"[^a-z0-9]+".join(map(re.escape, words[:OPENING_WORDS]))
        groups.setdefault(opening, {}).setdefault(len(words), []).append((name, list(dict.fromkeys(words))))
    return groups


def most_similar_passage(text: Column, weights: dict[str, float]) -> Column:
    """As ``most_similar``, for the passages of a lower-case text; null if none begins in it."""
    groups = passages_by_opening()

    def compared_with(templates: list[tuple[str, list[str]]]) -> Callable[[Column], Column]:
        return lambda words: most_similar(words, templates, weights)

    def of_group(opening: str, by_length: dict[int, list]) -> Column:
        rest = max(by_length) - OPENING_WORDS
        pattern = rf"(?<![a-z0-9])(?=({opening}(?![a-z0-9])(?:[^a-z0-9]++{TOKEN}){{0,{rest}}}+))"
        begun = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)),
                            lambda p: F.regexp_extract_all(p, F.lit(TOKEN), F.lit(0)))

        def cut(passage: Column) -> Column:
            return F.array_min(F.array(*(
                let(F.array_distinct(F.slice(passage, 1, n)), compared_with(templates))
                for n, templates in by_length.items())))

        return F.array_min(F.transform(begun, cut))

    anywhere = text.rlike(rf"(?<![a-z0-9])(?:{'|'.join(groups)})(?![a-z0-9])")
    return F.when(anywhere, F.array_min(F.array(*(of_group(*g) for g in groups.items()))))


def noticed(files: DataFrame) -> Column:
    """The licence and cosine of the most similar notice in the column ``text``, or null."""
    notices = [(name, list(dict.fromkeys(in_order(text)))) for name, text in NOTICES]
    weights = word_weights(files, {w for _, text in NOTICES + PASSAGES for w in in_order(text)})
    short = {w: weights[w] for _, words in notices for w in words}
    telling = "|".join(w.replace(".", r"\.") for w in telling_words([words for _, words in notices], short))
    lines = F.filter(F.split("text", "\n"), lambda x: F.lower(x).rlike(rf"(?<![a-z0-9])(?:{telling})(?![a-z0-9])"))
    line = F.array_min(F.transform(F.transform(lines, tokens), lambda w: most_similar(w, notices, short)))
    passage = let(F.lower("text"), lambda text: most_similar_passage(text, weights))
    # Most files have no telling word in any line and no beginning of a passage.
    return let(F.array_min(F.array(line, passage)), lambda least: F.when(
        least["distance"] <= -LEAST_COSINE, F.struct(
            least["licence"].alias("licence"), F.round(-least["distance"], 6).alias("cosine"))))


def directory(path: Column) -> Column:
    """The directory of a path; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def inherited(found: DataFrame) -> DataFrame:
    """directory, licence and licence_directory of each directory below a licence file."""
    granting = (found.where(F.col("path").rlike(LICENCE_FILE) & F.col("notice").isNotNull())
                .groupBy(directory(F.col("path")).alias("granting"))
                .agg(F.min(F.struct(-F.col("notice.cosine"), "notice.licence")).alias("best"))
                .select("granting", "best.licence"))
    below = (found.where("path is not null").select(directory(F.col("path")).alias("directory")).distinct()
             .withColumn("steps", F.split("directory", "/")))
    above = below.select("directory", F.explode(F.concat(F.array(F.lit(0)), F.sequence(
        F.lit(1), F.size("steps")))).alias("depth"), "steps").select(
        "directory", "depth", F.array_join(F.slice("steps", F.lit(1), F.col("depth")), "/").alias("ancestor"))
    return (above.join(granting, F.col("ancestor") == F.col("granting")).groupBy("directory")
            .agg(F.max(F.struct("depth", "granting", "licence")).alias("nearest"))
            .select("directory", "nearest.licence", F.col("nearest.granting").alias("licence_directory")))


def file_licences(files: DataFrame) -> DataFrame:
    """path, licence, cosine (of the file's own notice) and licence_directory (where
    it was inherited from) of every row of ``files`` (path, text)."""
    texts = files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    found = materialize(texts.select("path", noticed(texts).alias("notice")))
    granted = inherited(found).withColumnRenamed("licence", "granted")
    joined = found.withColumn("in", directory(F.col("path"))).join(
        granted, F.col("in") == F.col("directory"), "left")
    own = F.col("notice").isNotNull()
    return joined.select("path", F.coalesce("notice.licence", "granted").alias("licence"),
                         F.col("notice.cosine").alias("cosine"),
                         F.when(~own, F.col("licence_directory")).alias("licence_directory"))
