"""Fingerprints bit by bit, and groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from corpora import corpus, odd_texts, text
from walletscope.llm import simhash
from walletscope.llm.components import components


def plain_fingerprint(t):
    words = (t or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def near_copies():
    draw = random.Random(4)
    docs = odd_texts()
    for n in range(12):
        words = text(draw, 300).split()
        for copy in range(4):
            docs.append((100 + 10 * n + copy, " ".join(words)))
            words[draw.randrange(300)] = "changed"
    return docs


def test_groups_match_all_pairs(spark):
    docs = near_copies()
    prints = [plain_fingerprint(t) for _, t in docs]
    links = [(a, b) for a in set(prints) for b in set(prints) if a < b and (a ^ b).bit_count() <= 2]
    assert links
    root = roots(prints, links)
    least = {}
    for (i, _), p in zip(docs, prints):
        if i is not None:
            least[root[p]] = min(i, least.get(root[p], i))
    want = sorted(((i, p, least.get(root[p])) for (i, _), p in zip(docs, prints)), key=str)
    got = [(r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"])
           for r in simhash.near_duplicates(corpus(docs, spark)).collect()]
    assert sorted(got, key=str) == want
    kept = simhash.one_of_each_group(corpus(docs, spark))
    assert kept.columns == corpus([], spark).columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(root.values())) and {i for i in ids if i is not None} == set(least.values())


def test_links_connect_all_close_fingerprints(spark):
    """Dense clouds of codes, where one code has thousands of neighbours of neighbours."""
    draw = np.random.default_rng(0)
    codes = {int(c) for c in draw.integers(0, 1 << 63, 5)}
    for _ in range(3):
        codes |= {c ^ (1 << int(b)) for c in list(codes)[:40] for b in draw.integers(0, 63, 6)}
    table = spark.createDataFrame([(c,) for c in codes], "fingerprint long")
    want = roots(codes, [(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 2])
    got = {r["node"]: r["root"] for r in components(simhash.fingerprint_links(table)).collect()}
    assert {c: got.get(c, c) for c in codes} == want


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(200)], [(0, i) for i in range(1, 50)], [(9, 9)], [],
    [(i, i * 7 % 101) for i in range(100)]])
def test_components(spark, links):
    table = spark.createDataFrame(links, "a long, b long")
    nodes = {x for a, b in links if a != b for x in (a, b)}
    want = roots(nodes, [x for x in links if x[0] != x[1]])
    got = components(table).collect()
    assert {r["node"]: r["root"] for r in got} == want and len(got) == len(want)


def test_empty_table(spark):
    assert simhash.near_duplicates(corpus([], spark)).count() == 0
    assert simhash.one_of_each_group(corpus([], spark)).count() == 0
