"""The mix meets its targets, repeats nothing too often and gives the same words in every form."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from corpora import corpus, odd_texts, text
from walletscope.llm import mixing


def share_out(sizes: dict, weights=(5, 2, 1), limit=3) -> dict:
    """Targets by sharing again and again what full sources can't take."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, full = sum(sizes.values()), {}
    while True:
        open_ones = [s for s in order if s not in full]
        total = sum(weight[s] for s in open_ones)
        share = {s: left * weight[s] / total for s in open_ones}
        over = [s for s in open_ones if share[s] > limit * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = limit * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_sharing(spark, seed):
    draw = random.Random(seed)
    sizes = {s: draw.choice([0, 3, 50, 900, 20_000]) for s in [None, "", "a", "b", "é", "z", "\U0001f600"]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(share_out(sizes) if sum(sizes.values()) else dict.fromkeys(sizes, 0))


def test_every_source_comes_near_its_target(spark):
    draw = random.Random(2)
    docs = corpus([(i, text(draw, draw.randint(1, 900))) for i in range(400)], spark)
    rows = mixing.mixture(docs).collect()
    assert len(rows) == 400
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.03)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixture(docs.repartition(7)).collect()))


@pytest.mark.parametrize("shard_slots", [1024, 32])
def test_small_sources_come_near_their_targets(spark, monkeypatch, shard_slots):
    """Sources of one or two blocks beside a large one, in one shard and in many."""
    monkeypatch.setattr(mixing, "SHARD_SLOTS", shard_slots)
    sizes = {f"s{n:02}": 100 + 100 * (n % 2) for n in range(16)} | {"z": 60_000}
    docs = spark.createDataFrame([(i, s, "w " * n) for i, (s, n) in enumerate(sizes.items())],
                                 "doc_id long, source string, text string")
    for r in mixing.mixture(docs).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.03), r


def test_mixed_texts_hold_the_counted_words(spark):
    docs = corpus(odd_texts() + [(100, text(random.Random(3), 5000))], spark)
    counted = Counter()
    for r in mixing.mixture(docs).collect():
        counted[r["doc_id"], r["source"]] += r["taken"]
    parts = mixing.mixed_texts(docs).collect()
    found = Counter()
    for p in parts:
        found[p["doc_id"], p["source"]] += len(p["text"].encode().split())
    assert +found == +counted
    blocks = defaultdict(list)
    for p in parts:
        blocks[p["shard"], p["source"], p["turn"]].append((p["part"], len(p["text"].encode().split())))
    for spans in blocks.values():  # the parts of a block follow one another from its start
        at = 0
        for part, n in sorted(spans):
            assert part == at
            at += n
        assert at <= mixing.BLOCK_WORDS


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_permutation_has_every_index_once(spark, size):
    from pyspark.sql import functions as F
    got = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(4)))
    assert sorted(r[0] for r in got.collect()) == list(range(size))


def test_empty_table(spark):
    assert mixing.mixture(corpus([], spark)).count() == 0
    assert mixing.mixed_texts(corpus([(1, None)], spark)).count() == 0
