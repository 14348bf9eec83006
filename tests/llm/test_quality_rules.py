"""Text counts against plain counting, and rules learned from separable examples."""

from __future__ import annotations

import random
from collections import Counter

from corpora import corpus, odd_texts, text
from walletscope.llm import quality_rules
from walletscope.llm.text_statistics import text_counts


def plain_counts(t):
    t = t or ""
    words = [w.decode() for w in t.encode().split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in t.split("\n") if line.encode().split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)),
            len(covered), sum("A" <= c <= "Z" for c in t), sum(c in "!?" for c in t),
            sum(a == b for a, b in zip(words, words[1:])))


def test_counts_match_plain_counting(spark):
    draw = random.Random(3)
    docs = odd_texts() + [(50, "A b c\na b c\nA b c\n\n \n \nx<>#!? \U0001f600\U0001f600"), (51, "a b a b a b a")]
    for n in range(30):
        line = text(draw, 6, " ") + "\n"
        docs.append((100 + n, text(draw, 40) + line + text(draw, draw.randint(0, 9)) + "\n" + line * draw.randint(0, 3)))
    got = text_counts(corpus(docs, spark)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, *plain_counts(t)) for i, t in docs), key=str)


def junk(draw, n):
    return " ".join(w + draw.choice(["***", "###"]) for w in text(draw, n).split())


def labelled(spark):
    """Good prose, texts full of symbols and texts in capitals."""
    draw = random.Random(6)
    docs, labels = [], []
    for n in range(600):
        kind = n % 6
        t = junk(draw, 80) if kind == 0 else text(draw, 80).upper() if kind == 1 else text(draw, draw.randint(60, 200))
        docs.append((n, t))
        if n // 6 % 3:
            labels.append((n, int(kind > 1)))
    labels += [(None, 0), (1, 1), (1, 0), (5, None)]
    return docs, spark.createDataFrame(labels, "doc_id long, quality int")


def test_rules_separate_both_kinds_of_junk(spark):
    docs, labels = labelled(spark)
    rows = quality_rules.judged(corpus(docs, spark), labels).collect()
    assert len(rows) == len(docs)
    right = sum(r["kept"] == (r["doc_id"] % 6 > 1) for r in rows)
    assert right >= 0.98 * len(rows)
    assert all((r["rule"] is None) == r["kept"] for r in rows if not r["base_failed"])


def test_odd_rows_and_missing_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality_rules.judged(corpus(odd_texts(), spark), none).collect()
    assert sorted((r["doc_id"] or 0 for r in rows if r["kept"])) == [0, 6, 7]
    assert quality_rules.judged(corpus([], spark), none).count() == 0
