"""Benchmark hits against a search for every window at every place."""

from __future__ import annotations

import random
import re

from corpora import corpus, odd_texts, text
from walletscope.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(t):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))


def brute_force(docs, items):
    for doc_id, t in docs:
        words, hit, found = words_of(t), set(), set()
        for item_id, item in items:
            w = words_of(item)
            for window in [w[i:i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found |= {item_id} - {None}
        yield doc_id, len(words), len(hit), sorted(found), bool(hit)


def case():
    draw = random.Random(9)
    items = [(f"i{n}", text(draw, 25)) for n in range(6)] + [
        ("short", "one two"), ("single", "Word"), ("none", None), ("empty", " .,"), (None, text(draw, 12)),
        ("i0", text(draw, 11)), ("again", "word word word")]
    docs = [d for d in odd_texts() if len(d[1] or "") < 10_000]
    for n in range(60):
        item = words_of(draw.choice(items)[1]) or ["x"]
        cut = item[draw.randint(0, 3):][:draw.choice([5, 9, 10, 14, 30])]
        docs.append((100 + n, text(draw, draw.randint(0, 30)) + "; ".join(cut).upper() + " " + text(draw, 20)))
    return docs, items


def test_matches_brute_force(spark, monkeypatch):
    docs, items = case()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = sorted(brute_force(docs, items), key=str)
    assert sum(r[4] for r in want) > 10
    for block_words in (500_000, 40):  # all items at once, and block by block
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        got = decontamination.contamination(corpus(docs, spark), benchmark).collect()
        assert sorted(map(tuple, got), key=str) == want


def test_filter_keeps_clean_rows_whole(spark):
    docs, items = case()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    table = corpus(docs, spark)
    kept = decontamination.without_benchmark(table, benchmark)
    assert kept.columns == table.columns
    want = [r[0] for r in brute_force(docs, items) if not r[4]]
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    docs, items = case()
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.without_benchmark(corpus(docs, spark), none).count() == len(docs)
    assert decontamination.contamination(corpus([], spark), none).count() == 0


def test_a_window_of_many_items_is_listed_once_a_place(spark):
    items = spark.createDataFrame([(f"i{n}", "no") for n in range(1000)], "item_id string, text string")
    table = corpus([(1, "no " * 5000), (2, "yes no yes no")], spark)
    hits = {r["document"]["doc_id"]: r for r in decontamination.benchmark_hits(table, items).collect()}
    assert [tuple(p) for p in hits[1]["places"]] == [(0, 5000)]
    assert [tuple(p) for p in hits[2]["places"]] == [(1, 2), (3, 4)]
    assert len(hits[1]["item_ids"]) == len(hits[2]["item_ids"]) == 1000


def test_items_of_lines_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 50)
    sizes, search = [], decontamination.block_hits
    monkeypatch.setattr(decontamination, "block_hits", lambda docs, items: sizes.append(len(items)) or search(docs, items))
    items = spark.createDataFrame([(f"i{n}", f"a{n}\n" * 10) for n in range(40)] * 2, "item_id string, text string")
    decontamination.benchmark_hits(corpus([(1, "a1")], spark), items)
    assert len(sizes) == 9 and sum(sizes) == 40
