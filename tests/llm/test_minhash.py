"""Fingerprints against a plain version, and their likeness against exact set overlap."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from corpora import corpus, odd_texts, text
from walletscope.llm import minhash


def shingles(t):
    words = (t or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def plain_fingerprint(t):
    """Bin by bin, with each empty bin's order of the others spelled out."""
    bins = {}
    for h in minhash.shingle_hashes(t).tolist():
        bins[h >> 55] = min(h, bins.get(h >> 55, h))
    if not bins:
        return ""
    low = [bins[i if i in bins else next(j for j in minhash.PREFERRED[i] if j in bins)] & 15 for i in range(512)]
    return "".join(f"{x:x}" for x in low)


def test_fingerprints_match_the_plain_version(spark):
    docs = odd_texts() + [(20 + n, text(random.Random(n), 40 * n)) for n in range(12)]
    got = minhash.fingerprinted(corpus(docs, spark)).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"]) for r in got) == sorted(
        (str(i), plain_fingerprint(t)) for i, t in docs)


def test_likeness_is_close_to_the_exact_overlap(spark):
    draw, pairs = random.Random(3), []
    for n in range(300):
        words = text(draw, draw.choice([8, 30, 200, 1500])).split()
        other = words[:int(len(words) * draw.random())] + text(draw, 60).split()
        pairs.append((" ".join(words), " ".join(other)))
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", minhash.likeness(
        minhash.fingerprint_of(F.col("a")), minhash.fingerprint_of(F.col("b"))).alias("like")).collect()
    errors = np.array([r["like"] - jaccard(r["a"], r["b"]) for r in got])
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.03 and np.abs(errors).max() < 0.12


def test_texts_without_words_are_like_each_other_only():
    some, none = minhash.fingerprint("some words"), minhash.fingerprint(" \n")
    assert none == minhash.fingerprint(None) == ""
    assert list(minhash.likenesses(pd.Series([none, none, some]), pd.Series([none, some, some]))) == [1, 0, 1]


def test_empty_table(spark):
    assert minhash.fingerprinted(corpus([], spark)).count() == 0
