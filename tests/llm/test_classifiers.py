"""Held-out accuracy of the toxicity chain and of the quality vote, and odd rows.

The words that stand for abuse are made up for the test.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from corpora import corpus, odd_texts, text
from walletscope.llm import quality_votes, toxicity

ABUSE = ["blorf", "grumzel", "snarkow"]


def examples(spark, n=900):
    """Texts of which a fifth hold inflected abuse and a quarter are junk; two thirds have labels."""
    draw = random.Random(11)
    docs, truth = [], {}
    for i in range(n):
        toxic, good = draw.random() < 0.2, draw.random() > 0.25
        words = text(draw, draw.randint(30, 150)).split()
        for _ in range(draw.randint(2, 4) if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(ABUSE) + draw.choice(["", "ig", "enda", "s,"]))
        if not good:
            words = [w + "$$$" for w in words] if i % 2 else [w for w in words[:12] for _ in range(9)]
        docs.append((i, " ".join(words)))
        truth[i] = (int(toxic and (good or i % 2 == 1)), int(good))
    labels = [(i, truth[i][1], truth[i][0]) for i in truth if i % 3]
    labels += [(None, 1, 1), (100_000, 1, 0), (2, None, truth[2][0])]
    return docs, truth, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_unlabelled_documents(spark):
    docs, truth, labels = examples(spark)
    rows = toxicity.toxicity(corpus(docs, spark), labels).collect()
    assert len(rows) == len(docs)
    unseen = [r for r in rows if r["doc_id"] % 3 == 0]
    assert np.mean([r["rejected"] == bool(truth[r["doc_id"]][0]) for r in unseen]) > 0.97
    kept = toxicity.without_toxic(corpus(docs, spark), labels)
    assert kept.columns == corpus([], spark).columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in rows if not r["rejected"]}


def test_later_links_see_earlier_probabilities():
    """Only the first category shows in the terms; the second equals it on most rows."""
    draw = np.random.default_rng(0)
    rows = draw.integers(0, 2, (600, 5)).astype(np.float32)
    first = rows[:, 0]
    second = np.where(draw.random(600) < 0.05, 1 - first, first)
    chain = toxicity.fitted_chain(rows, np.stack([first, second], axis=1), np.arange(600) % 3)
    assert [len(w) for w in chain] == [6, 7]
    found = toxicity.chain_probabilities(rows, chain)
    assert ((found[:, 0] > 0.5) == first).all() and ((found[:, 1] > 0.5) == first).mean() > 0.95


def test_quality_on_held_out_documents(spark):
    docs, truth, labels = examples(spark)
    rows = quality_votes.quality_scores(corpus(docs, spark), labels).collect()
    held_out = [r for r in rows if r["held_out"]]
    assert len(rows) == len(docs) and len(held_out) > 200
    assert np.mean([r["predicted"] == truth[r["doc_id"]][1] for r in held_out]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_neighbours_match_plain_cosines():
    draw = random.Random(1)
    texts = [text(draw, 30) for _ in range(40)]
    space = quality_votes.LatentSpace([quality_votes.term_counts(t) for t in texts], [i % 2 for i in range(40)])
    new = [text(draw, 30) for _ in range(5)]
    vectors = space.vectors([quality_votes.term_counts(t) for t in new])
    for got, v in zip(space.scores(new), vectors):
        near = sorted(((float(v @ n), i % 2) for i, n in enumerate(space.neighbours)), reverse=True)[:15]
        assert got == pytest.approx(sum(max(c, 0) * y for c, y in near) / sum(max(c, 0) for c, _ in near), rel=1e-4)


def test_counts_of_labelled_texts(spark):
    """What leaves the tasks gives each text the vector of its full counts."""
    docs, truth, labels = examples(spark, 60)
    counts, qualities = quality_votes.labelled_counts(corpus(docs, spark), labels)
    full = {i: quality_votes.term_counts(t) for i, t in docs if i % 3}
    ids = sorted(full, key=str)
    assert qualities == [truth[i][1] for i in ids]
    assert [sum(c.values()) for c in counts] == [sum(full[i].values()) for i in ids]
    got = quality_votes.LatentSpace(counts, qualities)
    want = quality_votes.LatentSpace([full[i] for i in ids], qualities)
    assert set(got.columns) == set(want.columns)
    assert np.allclose(got.neighbours @ got.neighbours.T, want.neighbours @ want.neighbours.T, atol=1e-3)


@pytest.mark.parametrize("labels", [[], [(6, 1, 0)], [(6, 0, 1), (7, 1, 0), (1, 0, 0)]])
def test_odd_rows_and_few_labels(spark, labels):
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    docs = corpus(odd_texts(), spark)
    assert quality_votes.quality_scores(docs, table).count() == len(odd_texts())
    assert toxicity.toxicity(docs, table).count() == len(odd_texts())
    assert toxicity.without_toxic(corpus([], spark), table).count() == 0
    assert quality_votes.quality_scores(corpus([], spark), table).count() == 0
