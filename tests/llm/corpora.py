"""Small invented corpora for the tests: random words, copies and odd rows."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, source string, hits string, bucket int, size string, code long"


def vocabulary(n: int = 400) -> list[str]:
    draw = random.Random(1)
    return ["".join(draw.choice("abcdeéñopst") for _ in range(draw.randint(2, 8))) for _ in range(n)]


def text(draw: random.Random, n_words: int, breaks: str = "    \n\t") -> str:
    words = vocabulary()
    return "".join(draw.choice(words) + draw.choice(breaks) for _ in range(n_words))


def corpus(texts: list[tuple[int | None, str | None]], spark):
    """Documents with ids and texts, and columns whose names operators may use inside."""
    rows = [(i, t, [None, "b", "a", "a", "a"][n % 5], "x", 7, "large", 1) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, wordless, very short, repeated and very long texts; null and repeated ids."""
    draw = random.Random(5)
    long = text(draw, 20_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one two"), (6, long), (7, long),
            (None, long), (None, None), (8, "word " * 300), (9, "word " * 120), (9, "word " * 120),
            (10, "a b\x00c　d"), (10, "other text of the same id")]
