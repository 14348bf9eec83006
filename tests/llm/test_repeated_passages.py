"""Removed words against a search of every window in every document."""

from __future__ import annotations

import random

import pytest

from corpora import corpus, odd_texts, text
from walletscope.llm import repeated_passages


def brute_force(docs):
    first = {}
    key = lambda i: (i is None, i or 0)
    for i, t in docs:
        words = (t or "").encode().split()
        for at in range(len(words) - 49):
            window = tuple(words[at:at + 50])
            first[window] = min(first.get(window, key(i)), key(i))
    for i, t in docs:
        words = (t or "").encode().split()
        cut = set()
        for at in range(len(words) - 49):
            if first[tuple(words[at:at + 50])] < key(i):
                cut.update(range(at, at + 50))
        yield i, len(words), len(cut), b" ".join(w for n, w in enumerate(words) if n not in cut).decode()


def case():
    draw = random.Random(8)
    shared = [text(draw, n) for n in (49, 50, 51, 120, 400)]
    docs = odd_texts()
    for n in range(60):
        docs.append((draw.randint(20, 60), text(draw, draw.randint(0, 80)) + draw.choice(shared)
                     + text(draw, draw.randint(0, 80)) + draw.choice(shared)))
    return docs


@pytest.mark.parametrize("bits, batch", [(27, 10_000), (17, 5)])
def test_matches_brute_force(spark, monkeypatch, bits, batch):
    """With a roomy sketch, and with a small one and many small batches."""
    monkeypatch.setattr(repeated_passages.repeated_spans, "__defaults__", (bits,))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        docs = case()
        want = sorted(brute_force(docs), key=str)
        assert sum(r[2] > 0 for r in want) > 20
        got = repeated_passages.without_repeats(corpus(docs, spark).repartition(3)).collect()
        assert sorted(map(tuple, got), key=str) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    assert repeated_passages.without_repeats(corpus([], spark)).count() == 0


def test_texts_without_an_id_keep_their_own_words(spark):
    """The two texts' 32-bit hashes are equal, as searched for by the test."""
    draw = random.Random(5)
    shared = text(draw, 55)
    words = spark.range(300_000).selectExpr("id", f"concat('{shared}', ' x', id) repeated",
                                            "concat(repeat(concat('y', id, ' '), 60), 'z') clean")
    pair = (words.selectExpr("repeated", "hash(repeated) h").join(words.selectExpr("clean", "hash(clean) h"), "h")
            .orderBy("h", "repeated", "clean").first())
    docs = [(1, shared), (None, pair["repeated"]), (None, pair["clean"])]
    got = repeated_passages.without_repeats(corpus(docs, spark)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute_force(docs), key=str)
