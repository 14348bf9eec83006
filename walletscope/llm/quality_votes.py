"""Score documents for quality by a vote of their nearest labelled neighbours.

A text is described by how often it uses each term. Terms are words, the shapes
of words (capitals, letters, digits and the marks around them) and a count of
words that repeat one of the two words before. Weighted by rarity, the labelled texts' terms
are reduced to ``DIMENSIONS`` latent-semantic directions by a singular value
decomposition.

The vectors of at most about ``NEIGHBOURS`` labelled texts, picked by a hash of
doc_id, are sent to every task. Each document's vector is multiplied with all of
them, block by block, which gives exact cosines. The ``VOTERS`` most similar
texts vote, weighted by their similarity, and the score is the share of votes
for good quality.

Null and empty texts, and texts without any known term, have no neighbours: they
score 0. Without labels every document scores 0. Labels that differ for one
doc_id count as poor.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.session import materialize

NEIGHBOURS = 3000
VOTERS = 15
DIMENSIONS = 48
MAX_TERMS = 3000
LEAST_TEXTS = 3
BLOCK_ROWS = 1000

SHAPE = bytes(ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 or c > 127
              else ord("0") if 48 <= c <= 57 else c for c in range(256))
RUNS = re.compile(rb"(.)\1+")
REPEATED = b"\x00repeated"
OTHERS = b""  # stands for all terms that aren't told apart
FORM_WEIGHT = 3  # of shapes and repeats, against single words


def term_counts(text: str | None) -> Counter:
    raw = (text or "").encode()
    words = raw.split()
    counts = Counter(words)
    counts.update({b"\x00" + s: n for s, n in Counter(RUNS.sub(rb"\1", raw.translate(SHAPE)).split()).items()})
    counts[REPEATED] = sum(map(bytes.__eq__, words, words[1:])) + sum(map(bytes.__eq__, words, words[2:]))
    return counts


class LatentSpace:
    """Term weights and directions learned from the term counts of labelled texts, and those
    texts' vectors."""

    def __init__(self, counts: list[Counter], labels: list[int]):
        used = Counter(t for c in counts for t, n in c.items() if n and t != OTHERS)
        known = [t for t, n in used.most_common(MAX_TERMS) if n >= LEAST_TEXTS]
        self.columns = {t: i for i, t in enumerate(known)}
        held = np.array([1 + used[t] for t in known], dtype=np.float32)
        self.rarity = np.log((1 + len(counts)) / held) + 0.1
        self.rarity *= [FORM_WEIGHT if t.startswith(b"\x00") else 1 for t in known]
        self.labels = np.array(labels, dtype=np.float32)
        self.directions = np.eye(len(known), dtype=np.float32)
        rows = self.vectors(counts)
        # The directions are the leading eigenvectors of the terms' inner products.
        _, found = np.linalg.eigh(rows.T @ rows)
        self.directions = np.ascontiguousarray(found[:, ::-1][:, :DIMENSIONS], dtype=np.float32)
        self.neighbours = self.vectors(counts)

    def vectors(self, counts: list[Counter]) -> np.ndarray:
        rows = np.zeros((len(counts), len(self.columns)), dtype=np.float32)
        for row, found in zip(rows, counts):
            known = [(self.columns[t], found[t]) for t in self.columns.keys() & found.keys()]
            if known:
                at, n = map(np.array, zip(*known))
                row[at] = n / max(1, sum(found.values()))
        rows = np.sqrt(rows) * self.rarity @ self.directions
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def scores(self, texts: pd.Series) -> np.ndarray:
        if not len(self.labels):
            return np.zeros(len(texts))
        cosines = self.vectors([term_counts(t) for t in texts]) @ self.neighbours.T
        voters = min(VOTERS, len(self.labels))
        nearest = np.argpartition(-cosines, voters - 1, axis=1)[:, :voters]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0)
        return (weight * self.labels[nearest]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)


def labelled_counts(documents: DataFrame, labels: DataFrame) -> tuple[list[Counter], list[int]]:
    """Term counts and quality of about NEIGHBOURS labelled documents at most.

    Their texts are counted where they are. Only the counts of the MAX_TERMS terms that most
    of them use leave the tasks, with the sum of all others as ``OTHERS``."""
    agreed = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")))
    share = min(1.0, NEIGHBOURS / max(1, agreed.count()))
    picked = agreed.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = materialize(
        documents.select(F.col("doc_id").alias("id"), F.col("text").cast("string"))
        .join(F.broadcast(picked), F.col("id") == F.col("doc_id"))
        .select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.col("quality").cast("int").alias("quality")))

    def texts_using(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            used = Counter(t for text in batch["text"] for t, n in term_counts(text).items() if n)
            yield pd.DataFrame({"term": list(used), "texts": list(used.values())})

    common = (texts.mapInPandas(texts_using, "term binary, texts long").groupBy("term")
              .agg(F.sum("texts").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
              .orderBy(F.desc("texts"), "term").limit(MAX_TERMS))
    known = [bytes(r["term"]) for r in common.collect()]

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                found = term_counts(row.text)
                at = [i for i, t in enumerate(known) if found[t]]
                rows.append((row.doc_id, row.quality, sum(found.values()), at, [found[known[i]] for i in at]))
            yield pd.DataFrame(rows, columns=["doc_id", "quality", "total", "at", "n"])

    rows = texts.mapInPandas(counted, "doc_id string, quality int, total long, at array<int>, n array<long>").collect()
    rows.sort()
    return ([Counter({OTHERS: r["total"] - sum(r["n"]), **{known[i]: n for i, n in zip(r["at"], r["n"])}}) for r in rows],
            [r["quality"] for r in rows])


def quality_of(documents: DataFrame, labels: DataFrame) -> Column:
    """The score (0 to 1) of the column ``text``."""
    counts, qualities = labelled_counts(documents, labels)
    # A few MB: NEIGHBOURS short vectors and the term table.
    space = documents.sparkSession.sparkContext.broadcast(
        LatentSpace(counts, qualities))

    def score(texts: pd.Series) -> pd.Series:
        found = [space.value.scores(texts[i:i + BLOCK_ROWS]) for i in range(0, len(texts), BLOCK_ROWS)]
        return pd.Series(np.concatenate([*found, np.zeros(0)]).clip(0, 1).astype(float))

    return F.pandas_udf(score, "double")(F.col("text").cast("string"))


def held_out(doc_id: Column) -> Column:
    """A fixed third of all doc_ids, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted; held-out labels are never learned from."""
    score = quality_of(documents, labels.where(~held_out(F.col("doc_id"))))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
