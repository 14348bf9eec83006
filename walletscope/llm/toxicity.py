"""Score documents for toxicity with a chain of linear classifiers.

The categories are predicted in order. Each category's model sees the terms of
the text and the probabilities of the categories before it. Those probabilities
are out-of-fold in training: the rows of a fold are scored by models that were
fitted without them, so a later model learns how far it can trust earlier ones
on new texts.

Terms are whole words and word beginnings of 4, 5 and 6 letters, which also
catch inflected forms. The ``MAX_TERMS`` terms that the categories use far more
often than chance are the models' inputs. Models are penalised logistic
regressions, fitted on at most about ``TRAINING_ROWS`` labelled documents that a
hash of doc_id picks. All documents are scored on their whole text.

Null and empty texts have no terms and score what the models give for none. A
category without examples of both kinds has its constant share as probability,
and 0 without any labels. Labels that differ for one doc_id count as toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.llm.decontamination import benchmark_words
from walletscope.session import materialize

TRAINING_ROWS = 8000
MAX_TERMS = 384
LEAST_TEXTS = 4  # labelled texts that a term has to occur in
FOLDS = 3
PENALTY = 0.3
STEPS = 12
THRESHOLD = 0.5
PREFIXES = (4, 5, 6)

# In order: abuse within junk, abuse within ordinary text, and any abuse.
CATEGORIES = ["toxic_junk", "toxic_prose", "toxic"]


def categories_of(labels: DataFrame) -> DataFrame:
    """doc_id and a 0/1 column for each category, from the labels toxic and quality."""
    per_id = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), F.min(F.coalesce("quality", F.lit(1))).alias("quality"))
    return per_id.select("doc_id", (F.col("toxic") * (1 - F.col("quality"))).alias("toxic_junk"),
                         (F.col("toxic") * F.col("quality")).alias("toxic_prose"), "toxic")


def terms(text: str | None) -> set[bytes]:
    """Distinct lower-case words, and their beginnings marked by a star."""
    found = set(benchmark_words((text or "").lower()))
    return found | {w[:n] + b"*" for n in PREFIXES for w in found if len(w) > n}


def training_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts and categories of the training rows, written once."""
    known = categories_of(labels)
    share = min(1.0, TRAINING_ROWS / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # About TRAINING_ROWS rows at most, so they fit into every task.
    return materialize(documents.select(F.col("doc_id").alias("id"), F.col("text").cast("string")).join(
        F.broadcast(picked), F.col("id") == F.col("doc_id")).select("doc_id", "text", *CATEGORIES))


def telling_terms(texts: DataFrame) -> list[bytes]:
    """The terms whose share of a category's texts is furthest above chance."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {c: Counter() for c in ["n", *CATEGORIES]}
            for row in batch.itertuples():
                have = terms(row.text)
                for name in ["n", *(c for c in CATEGORIES if getattr(row, c))]:
                    found[name].update(have)
            yield pd.DataFrame({"term": list(found["n"]),
                                **{c: [n[t] for t in found["n"]] for c, n in found.items()}})

    schema = "term binary, n long, " + ", ".join(f"{c} long" for c in CATEGORIES)
    share = texts.agg(*(F.avg(c).alias(c) for c in CATEGORIES)).first()
    excess = []
    for c in CATEGORIES:
        p = min(max(share[c] or 0.0, 1e-6), 1 - 1e-6)
        excess.append((F.col(c) - F.col("n") * p) / F.sqrt(F.col("n") * p * (1 - p)))
    counted = texts.mapInPandas(count, schema).groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ["n", *CATEGORIES]))
    best = (counted.where(F.col("n") >= LEAST_TEXTS).withColumn("excess", F.greatest(*excess))
            .where("excess > 3").orderBy(F.desc("excess"), "term").limit(MAX_TERMS))
    return [bytes(r["term"]) for r in best.collect()]


def matrix(texts: pd.Series, columns: dict[bytes, int]) -> np.ndarray:
    """A row per text with 1 for each term that it has."""
    rows = np.zeros((len(texts), len(columns)), dtype=np.float32)
    for row, text in zip(rows, texts):
        row[[columns[t] for t in columns.keys() & terms(text)]] = 1
    return rows


def probability(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights[1:] + weights[0], -30, 30)))


def fitted(rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Weights (the constant first) of a penalised logistic regression, by Newton's method."""
    share = wanted.mean() if len(wanted) else 0.0
    weights = np.zeros(rows.shape[1] + 1)
    weights[0] = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
    if share in (0.0, 1.0):
        return weights
    full = np.hstack([np.ones((len(rows), 1), dtype=np.float32), rows])
    penalty = np.full(len(weights), PENALTY)
    penalty[0] = 1e-6
    for _ in range(STEPS):
        p = probability(rows, weights)
        curve = (full * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ full
        step = np.linalg.solve(curve + np.diag(penalty), full.T @ (wanted - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fitted_chain(rows: np.ndarray, wanted: np.ndarray, fold: np.ndarray) -> list[np.ndarray]:
    """One weight vector per category; ``wanted`` has a column for each."""
    chain = []
    for labels in wanted.T:
        held_out = np.zeros(len(rows))
        for k in range(FOLDS):
            held_out[fold == k] = probability(rows[fold == k], fitted(rows[fold != k], labels[fold != k]))
        chain.append(fitted(rows, labels))
        rows = np.hstack([rows, held_out[:, None].astype(np.float32)])
    return chain


def chain_probabilities(rows: np.ndarray, chain: list[np.ndarray]) -> np.ndarray:
    """Probabilities by row and category, each fed to the categories after it."""
    n_terms = rows.shape[1]
    for weights in chain:
        rows = np.hstack([rows, probability(rows, weights)[:, None].astype(np.float32)])
    return rows[:, n_terms:]


def toxicity_of(documents: DataFrame, labels: DataFrame) -> Column:
    """A struct with the probability of each category for the column ``text``."""
    texts = training_texts(documents, labels)
    columns = {t: i for i, t in enumerate(telling_terms(texts))}
    coded = F.pandas_udf(lambda t: pd.Series([np.flatnonzero(r) for r in matrix(t, columns)]), "array<int>")
    sample = texts.select("doc_id", coded("text").alias("terms"), *CATEGORIES).orderBy("doc_id").toPandas()
    rows = np.zeros((len(sample), len(columns)), dtype=np.float32)
    for row, found in zip(rows, sample["terms"]):
        row[found] = 1
    chain = fitted_chain(rows, sample[CATEGORIES].to_numpy(dtype=float), np.arange(len(rows)) % FOLDS)

    def score(batch: pd.Series) -> pd.DataFrame:
        found = [chain_probabilities(matrix(batch[i:i + 1000], columns), chain)
                 for i in range(0, len(batch), 1000)]
        return pd.DataFrame(np.vstack([*found, np.zeros((0, len(chain)))]), columns=CATEGORIES)

    schema = ", ".join(f"{c} double" for c in CATEGORIES)
    return F.pandas_udf(score, schema)(F.col("text").cast("string"))


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the probability of each category, and rejected."""
    return (documents.select("doc_id", toxicity_of(documents, labels).alias("scores"))
            .select("doc_id", "scores.*", (F.col("scores.toxic") >= THRESHOLD).alias("rejected")))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't rejected, with all their columns."""
    return (documents.select(F.struct("*").alias("document"), toxicity_of(documents, labels).alias("scores"))
            .where(F.col("scores.toxic") < THRESHOLD).select("document.*"))
