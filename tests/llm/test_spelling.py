"""Near words, forms and roots against all pairs of a small vocabulary."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from walletscope.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def edited(draw, word, letters):
    i = draw.randrange(len(word) + 1)
    return draw.choice([word[:i] + draw.choice(letters) + word[i:], word[:i] + word[i + 1:],
                        word[:i] + draw.choice(letters) + word[i + 1:]])


def vocabulary(letters, n):
    """Made-up words with misspellings of misspellings, so that chains of forms arise."""
    draw, words = random.Random(len(letters)), []
    for _ in range(n):
        word, times = "".join(draw.choice(letters) for _ in range(draw.randint(6, 12))), draw.choice([3, 40, 500])
        while times:
            words += [word] * times
            word, times = edited(draw, word, letters), times // draw.choice([2, 11])
    return words + [None, "", "short", "once-only", "aaaaaaaa", "aaaaaaaa", "aaaaaaaaa", "aaaaaaaaa"]


@pytest.mark.parametrize("letters", ["ab", "abcdeß", "abcdefghijklmnopqrstuvwxyzéüß\U0001F600"])
def test_variants_match_all_pairs(spark, letters):
    words = vocabulary(letters, 60)
    n = {w: k for w, k in Counter(w for w in words if w).items() if len(w) >= 7 and k >= 2}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = top if top and n[top] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)
    got = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, form int"))
    assert sorted(map(tuple, got.collect())) == want
    assert any(form.values()) and any(form[w] and form[form[w]] for w in n)


def test_pivots_are_the_rarest_disjoint_grams_of_the_prefix():
    draw = random.Random(1)
    for _ in range(500):
        ranks = [draw.randrange(20) for _ in range(draw.randint(3, 12))]
        end, prefix, (a, b) = spelling.prefix_and_pivots(ranks)
        assert prefix == [i for i, r in enumerate(ranks) if r <= sorted(ranks)[2]] and end == sorted(ranks)[2]
        assert b - a >= 2 and ranks[a] + ranks[b] == min(
            ranks[x] + ranks[y] for x in prefix for y in prefix if y - x >= 2)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
