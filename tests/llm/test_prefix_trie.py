"""The trie against conversations that are rebuilt and compared turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from walletscope.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, node string, depth long"
FORKS = "conv_id long, base_id long, head_turns int"


def plain_trie(rows, forks):
    stored = {}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            stored.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [t[2:] for t in sorted(turns)] for c, turns in stored.items()}
    rebuilt = dict(stored)
    for c, base, n in forks:
        if c in stored:
            rebuilt[c] = stored.get(base, [])[:n] + stored[c][n:]
    nodes = {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    result = []
    for path, convs in nodes.items():
        children = [p for p in nodes if len(p) == len(path) + 1 and p[:-1] == path]
        below = [p for p in nodes if p[:len(path)] == path]
        parents = {p[:-1] for p in nodes if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(path))
        result.append((
            min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs), len(children),
            sum(p not in parents for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1].encode().split()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result)


def conversations(draw, n):
    """Made-up turns over a handful of texts, so that many conversations begin alike."""
    rows = []
    for c in range(n):
        for turn in range(draw.randint(1, 6)):
            text = draw.choice(["yes", "no  it\nis", None, ""]) if turn else "hello there"
            rows.append((c * 7 - 20, turn, draw.choice(["user", "assistant"]), text, "x", 5))
    return rows


@pytest.mark.parametrize("chunk", [1000, 2])
def test_trie_matches_rebuilt_conversations(spark, monkeypatch, chunk):
    monkeypatch.setattr(prefix_trie, "CHUNK", chunk)
    draw = random.Random(chunk)
    rows = conversations(draw, 60)
    rows += rows[40:48] + [(None, 1, "user", "of no conversation", "x", 5), (1, None, "user", "no turn", "x", 5),
                           (1, None, None, None, "x", 5), (8, 3, "user", "same number", "x", 5)]
    ids = sorted({r[0] for r in rows if r[0] is not None})
    forks = [(c, draw.choice(ids + [999]), draw.randint(0, 4)) for c in ids[::2]] + [(12345, ids[0], 2)]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame(forks, FORKS))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == plain_trie(rows, forks)


def test_colliding_hashes_are_replaced(spark, monkeypatch):
    """With the first seed all turns hash alike, so its groups are wrong and must not stay."""
    hashes = prefix_trie.turn_hashes
    monkeypatch.setattr(prefix_trie, "turn_hashes", lambda role, text, seed: hashes(
        role if seed else role.substr(1, 0), text if seed else text.substr(1, 0), seed))
    rows = conversations(random.Random(7), 12)
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([], FORKS))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == plain_trie(rows, [])


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], FORKS)).count() == 0
