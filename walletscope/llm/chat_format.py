r"""Format conversations as training text that can be read back exactly.

A turn is written as::

    ### user:
    its text
    </turn>

Texts may hold such marks themselves. Every conversation is therefore parsed
again after writing and compared to its source. Where a turn comes back
different, a backslash is put before each mark in it, and the conversation is
written and compared again. The parser takes a mark after a backslash as text
and drops one backslash, so marks that already had backslashes come back as well.

The loss mask covers the text of the assistant's turns, without the marks around it.

Turns are ordered by number; equal numbers by role and text, so repeated rows stay,
one after the other. Null texts and roles are empty, null turn numbers come
first, and rows without a conv_id make one conversation.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
ESCAPABLE = re.compile(r"(\\*)(### |</turn>)")
TURN = re.compile(r"### ([^:\n]*):\n(.*?)\n</turn>\n", re.DOTALL)

Turn = tuple[str, str]
FORMATTED = "text string, loss array<struct<start: int, end: int>>"


def escaped(text: str) -> str:
    return ESCAPABLE.sub(r"\\\1\2", text)


def unescaped(text: str) -> str:
    return ESCAPABLE.sub(lambda m: m[1][1:] + m[2], text)


def written(role: str, text: str) -> str:
    return f"### {quote(role, safe=' ')}:\n{text}\n</turn>\n"


def parsed(text: str) -> list[Turn] | None:
    """The turns of a formatted text; None if it isn't made of turns from end to end."""
    turns, at = [], 0
    while at < len(text):
        turn = TURN.match(text, at)
        if not turn:
            return None
        turns.append((unquote(turn[1]), unescaped(turn[2])))
        at = turn.end()
    return turns


def formatted(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as text, and the spans of it that count for the loss."""
    texts = [text for _, text in turns]
    while parsed("".join(written(role, t) for (role, _), t in zip(turns, texts))) != turns:
        texts = [t if parsed(written(turn[0], t)) == [turn] else escaped(t) for turn, t in zip(turns, texts)]
    parts, spans, at = [], [], 0
    for (role, _), text in zip(turns, texts):
        part = written(role, text)
        if role == LEARNED_ROLE:
            start = at + len(part) - len(text) - len("\n</turn>\n")
            spans.append((start, start + len(text)))
        parts.append(part)
        at += len(part)
    return "".join(parts), spans


def format_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, the formatted text and its loss spans (start, end in code points)."""

    def write(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for turns in batch:
            text, spans = formatted([(t["role"], t["text"]) for t in turns])
            rows.append((text, [{"start": s, "end": e} for s, e in spans]))
        return pd.DataFrame(rows, columns=["text", "loss"])

    # A conversation is one training text, so its turns belong in one row.
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))).alias("turns"))
    return turns.select("conv_id", F.pandas_udf(write, FORMATTED)("turns").alias("formatted")).select(
        "conv_id", "formatted.*")


def read_back(formatted_texts: DataFrame) -> DataFrame:
    """conv_id, text, the turns parsed from it, and ``learned``: all text under the loss mask."""

    def read(texts: pd.Series, loss: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": r, "text": t} for r, t in parsed(text)] for text in texts],
            "learned": ["".join(unescaped(text[s["start"]:s["end"]]) for s in spans)
                        for text, spans in zip(texts, loss)]})

    schema = "turns array<struct<role: string, text: string>>, learned string"
    return formatted_texts.select("conv_id", "text", F.pandas_udf(read, schema)("text", "loss").alias("read")
                                  ).select("conv_id", "text", "read.*")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of each conversation, all read back from its formatted text."""
    read = read_back(format_conversations(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
