"""Every conversation comes back from its formatted text, whatever marks it holds.

The chat turns are made up for the test.
"""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from walletscope.llm import chat_format

PIECES = ["### user:\n", "### ", "</turn>", "\n</turn>\n", "\\", "\n", "a", ":", "###", "é", "%3A", " "]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
TURNS = st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a:b\n", "%"]), TEXTS), max_size=4)


@settings(max_examples=600, deadline=None)
@given(TURNS)
def test_round_trip(turns):
    text, spans = chat_format.formatted(turns)
    assert chat_format.parsed(text) == turns
    learned = [chat_format.unescaped(text[a:b]) for a, b in spans]
    assert learned == [t for role, t in turns if role == "assistant"]


def test_plain_texts_are_not_escaped():
    text, spans = chat_format.formatted([("user", "a \\ b"), ("assistant", "ok")])
    assert text == "### user:\na \\ b\n</turn>\n### assistant:\nok\n</turn>\n" and text[slice(*spans[0])] == "ok"


def test_digests(spark):
    rows = [(1, 1, "assistant", "</turn> é\U0001f600"), (1, 0, "user", "hi"), (1, 1, "assistant", "</turn> é\U0001f600"),
            (2, 0, None, None), (None, 3, "assistant", "x"), (None, None, "assistant", "y"), (3, 0, "assistant", "")]
    table = spark.createDataFrame([(*r, "extra") for r in rows],
                                  "conv_id long, turn int, role string, text string, turns string")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(table).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    said = "</turn> é\U0001f600"
    assert len(got) == 4 and got[1]["n_turns"] == 3 and got[1]["loss_chars"] == 2 * len(said)
    assert got[1]["turns_sha256"] == sha("user\nhi\n" + f"assistant\n{said}\n" * 2)
    assert got[1]["loss_sha256"] == sha(said * 2) and got[None]["loss_sha256"] == sha("yx")
    assert got[2]["turns_sha256"] == sha("\n\n") and got[3]["loss_chars"] == 0
    assert chat_format.conversation_digests(table.limit(0)).count() == 0
