"""The trie of all conversation prefixes, and the tokens that sharing them saves.

A conversation may be stored as a fork: the first turns of a base conversation, and
its own turns after as many of its own. Forks are never written out. Each sequence of
turns has a fingerprint, the sum of turn i's hash times BASE**i modulo a prime, and
sequences are joined by adding one's fingerprint, shifted, to the other's. A fork's
fingerprints so follow from those of its base's head and of its own suffix, and the
fingerprint of a prefix without its last turn from a subtraction.

Conversations that share a fingerprint share a node. A node refers to its last turn by
the turn's hashes. Two checks make the groups exact: all members of a node must
agree in its last turn and its parent, and all turns behind one reference must agree
in role and text. If ever they don't, everything is hashed anew with another seed.

Long conversations are worked on in chunks of ``CHUNK`` turn numbers, and sums over a
subtree are sums over its members, so no conversation or popular node is one task.

Turns are ordered by number, null first; equal numbers by role and text, so repeated
rows stay, one after the other. Null roles and texts are empty. Rows without a conv_id
are left out. A fork of an absent base has no head. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.llm.words import word_count
from walletscope.session import materialize

PRIME = (1 << 127) - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F
CHUNK = 1000

Sequence = tuple[int, int]  # number of turns and fingerprint
EMPTY: Sequence = (0, 0)


def joined(first: Sequence, second: Sequence) -> Sequence:
    """The sequence of two sequences one after the other."""
    return first[0] + second[0], (first[1] + pow(BASE, first[0], PRIME) * second[1]) % PRIME


def turn_number(hashes) -> int:
    """A turn's two 64-bit hashes as one number."""
    return ((int(hashes[0]) % (1 << 64)) << 64 | int(hashes[1]) % (1 << 64)) % PRIME


def stored(value: int) -> bytes:
    return value.to_bytes(16, "big")


def loaded(value: bytes | None) -> int:
    return int.from_bytes(value or b"", "big")


def ordered_chunks(turns: DataFrame, seed: int) -> DataFrame:
    """conv_id, chunk and ``turns`` (the hashes and number of words of each turn, in order)."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chunks = rows.groupBy("conv_id", F.floor(F.col("turn") / CHUNK).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text"))).alias("turns"))
    return chunks.select("conv_id", "chunk", F.transform("turns", lambda t: F.struct(
        turn_hashes(t["role"], t["text"], seed).alias("hashes"),
        word_count(t["text"]).alias("n_words"))).alias("turns"))


def turn_hashes(role: Column, text: Column, seed: int) -> Column:
    return F.array(F.xxhash64(F.lit(2 * seed), role, text), F.xxhash64(F.lit(2 * seed + 1), role, text))


def prefixes(turns: DataFrame, seed: int = 0) -> DataFrame:
    """Every prefix of every stored conversation, but the empty ones: conv_id, place (its
    number of turns), its fingerprint, and the hashes and n_words of its last turn."""

    def total(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for chunk in batch:
            whole = EMPTY
            for turn in chunk:
                whole = joined(whole, (1, BASE * turn_number(turn["hashes"])))
            rows.append((whole[0], stored(whole[1])))
        return pd.DataFrame(rows, columns=["n", "value"])

    def earlier(batch: pd.Series) -> pd.Series:
        """Each chunk of a conversation with all that comes before it."""
        result = []
        for chunks in batch:
            before, found = EMPTY, []
            for chunk in chunks:
                found.append({"chunk": chunk["chunk"], "n": before[0], "value": stored(before[1])})
                before = joined(before, (chunk["whole"]["n"], loaded(chunk["whole"]["value"])))
            result.append(found)
        return pd.Series(result)

    def running(batch: pd.Series, n: pd.Series, value: pd.Series) -> pd.Series:
        result = []
        for chunk, *before in zip(batch, n, value):
            now, found = (before[0], loaded(before[1])), []
            for turn in chunk:
                now = joined(now, (1, BASE * turn_number(turn["hashes"])))
                found.append({"place": now[0], "fingerprint": stored(now[1]),
                              "hashes": turn["hashes"], "n_words": turn["n_words"]})
            result.append(found)
        return pd.Series(result)

    chunks = materialize(ordered_chunks(turns, seed))
    totals = chunks.select("conv_id", "chunk", F.pandas_udf(total, "n long, value binary")("turns").alias("whole"))
    before = F.pandas_udf(earlier, "array<struct<chunk: long, n: long, value: binary>>")
    starts = totals.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("chunk", F.lit(-(1 << 63))).alias("chunk"), "whole"))
                     ).alias("chunks")).select(F.col("conv_id").alias("of"), F.explode(before("chunks")).alias("start"))
    places = F.pandas_udf(running, "array<struct<place: long, fingerprint: binary, hashes: array<long>, n_words: long>>")
    return (chunks.join(starts, (F.col("conv_id") == F.col("of"))
                        & (F.coalesce("chunk", F.lit(-(1 << 63))) == F.col("start.chunk")))
            .select("conv_id", F.explode(places("turns", "start.n", "start.value")).alias("prefix"))
            .select("conv_id", "prefix.*"))


def members(stored_prefixes: DataFrame, forks: DataFrame) -> DataFrame:
    """One row for each prefix of each conversation as rebuilt, the empty ones included:
    conv_id, depth, node and parent (fingerprints), hashes and n_words of its last turn,
    and ``whole``: it is the whole conversation.

    ``forks`` has conv_id, base_id and head_turns, once for each conversation that is a fork.
    """

    def spliced(head: pd.Series, own: pd.Series, cut: pd.Series, shift: pd.Series, depth: pd.Series,
                hashes: pd.Series) -> pd.DataFrame:
        rows = []
        for start, end, left_out, by, n, turn in zip(head, own, cut, shift, depth, hashes):
            node = (loaded(start) + (loaded(end) - loaded(left_out)) * pow(BASE, int(by), PRIME)) % PRIME
            last = turn_number(turn) * pow(BASE, int(n), PRIME)
            rows.append((stored(node), stored((node - last) % PRIME)))
        return pd.DataFrame(rows, columns=["node", "parent"])

    nodes = F.pandas_udf(spliced, "node binary, parent binary")
    place, reached = F.col("place"), F.struct("place", "fingerprint")
    forked = stored_prefixes.join(forks.select(F.col("conv_id").alias("fork"), "base_id", "head_turns"),
                                  F.col("conv_id") == F.col("fork"), "left")
    skipped = place <= F.coalesce("head_turns", F.lit(0))
    own = forked.groupBy("conv_id").agg(
        F.any_value("base_id").alias("base_id"), F.coalesce(F.any_value("head_turns"), F.lit(0)).alias("head_turns"),
        F.max("place").alias("n_own"), F.max(F.when(skipped, reached)).alias("cut"))
    heads = own.select(F.col("conv_id").alias("fork"), "base_id", "head_turns").join(
        stored_prefixes, (F.col("base_id") == F.col("conv_id")) & (place <= F.col("head_turns"))).drop("conv_id")
    ends = heads.groupBy("fork").agg(F.max(reached).alias("head"))
    frames = materialize(own.join(ends, F.col("conv_id") == F.col("fork"), "left").select(
        F.col("conv_id").alias("fork"), F.col("head.fingerprint").alias("head"), F.col("cut.fingerprint").alias("cut"),
        F.coalesce("cut.place", F.lit(0)).alias("n_cut"), F.coalesce("head.place", F.lit(0)).alias("n_head"),
        (F.coalesce("head.place", F.lit(0)) + F.col("n_own") - F.coalesce("cut.place", F.lit(0))).alias("length")))
    nothing = F.lit(None).cast("binary")
    first = heads.select("fork", place.alias("depth"), "hashes", "n_words", nodes(
        nothing, "fingerprint", nothing, F.lit(0), "place", "hashes").alias("at"))
    shift = F.col("n_head") - F.col("n_cut")
    rest = (stored_prefixes.join(frames, (F.col("conv_id") == F.col("fork")) & (place > F.col("n_cut")))
            .select("fork", (place + shift).alias("depth"), "hashes", "n_words", nodes(
                "head", "fingerprint", "cut", shift, place + shift, "hashes").alias("at")))
    root = frames.select("fork", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("array<long>").alias("hashes"),
                         F.lit(0).cast("long").alias("n_words"),
                         F.struct(F.lit(stored(0)).alias("node"), nothing.alias("parent")).alias("at"))
    length = frames.select(F.col("fork").alias("conv_id"), "length")
    return (first.unionByName(rest).unionByName(root).join(length, F.col("fork") == F.col("conv_id"))
            .select("conv_id", "depth", "at.node", "at.parent", "hashes", "n_words",
                    (F.col("depth") == F.col("length")).alias("whole")))


def colliding(turns: DataFrame, nodes: DataFrame, seed: int) -> bool:
    """Whether a node has members of different content, or a turn's hashes stand for two turns."""
    texts = turns.select(F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    behind = texts.distinct().groupBy(turn_hashes(F.col("role"), F.col("text"), seed).alias("hashes")).count()
    return not (nodes.where("not agreed").isEmpty() and behind.where("count > 1").isEmpty())


def ends_digests(rows: DataFrame) -> DataFrame:
    """node and ends_sha256, the digest of the ids of the conversations that end there. Ids
    are packed first; the digest of a node then reads its packs in order, one at a time."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch["node"], batch["ids"]):
                if now == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = now, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["ended", "ends_sha256"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["ended", "ends_sha256"])

    packs = rows.where("whole").groupBy("node", F.floor(F.col("conv_id") / CHUNK).alias("pack")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return packs.repartition("node").sortWithinPartitions("node", "pack").select("node", "ids").mapInPandas(
        digest, "ended binary, ends_sha256 string")


def earlier_sum(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``above``: the sum of ``saving`` of the nodes with the same conv_id that are less deep."""
    cut = nodes.withColumn("chunk", F.floor(F.col("depth") / CHUNK))
    inside = Window.partitionBy("conv_id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy("conv_id", "chunk").agg(F.sum("saving").alias("saving")).select(
        F.col("conv_id").alias("of"), F.col("chunk").alias("at"),
        F.coalesce(F.sum("saving").over(before), F.lit(0)).alias("offset"))
    return (cut.withColumn("above", F.coalesce(F.sum("saving").over(inside), F.lit(0)))
            .join(offsets, (F.col("conv_id") == F.col("of")) & (F.col("chunk") == F.col("at")))
            .withColumn("above", F.col("above") + F.col("offset")).drop("of", "at", "offset", "chunk"))


def prefix_trie(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the conversations.

    conv_id is the smallest member's and, with depth, names the node; parent_conv_id names
    its parent. n_convs counts the members, n_children the prefixes one turn longer,
    n_leaves the prefixes below (or the node itself) that nothing continues, and
    saved_tokens the words that needn't be read again below the node, if each prefix is read
    once for all its members. ends_sha256 digests the ids of the conversations that end at the node.
    """
    for seed in count():
        rows = materialize(members(materialize(prefixes(turns, seed)), forks))
        content = F.struct("depth", "parent", "hashes")
        nodes = materialize(rows.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min(content).alias("content"),
            ((F.count("*") - 1) * F.max("n_words")).alias("saving"),
            F.min(content).eqNullSafe(F.max(content)).alias("agreed")
        ).select("node", "conv_id", "n_convs", "saving", "agreed", "content.depth", "content.parent"))
        if not colliding(turns, nodes, seed):
            break
    children = nodes.groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("n_children"))
    counted = materialize(earlier_sum(nodes).join(children, F.col("node") == F.col("of"), "left").select(
        "node", "parent", "conv_id", "depth", "n_convs", "saving", "above",
        F.coalesce("n_children", F.lit(0)).alias("n_children")))
    # A node counts for its smallest member. Below a node lies what counts for its members,
    # without what its own smallest member has further up.
    shares = counted.groupBy(F.col("conv_id").alias("of")).agg(
        F.sum("saving").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = rows.join(shares, F.col("conv_id") == F.col("of")).groupBy(F.col("node").alias("top")).agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select(F.col("node").alias("upper"), F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(below, F.col("node") == F.col("top"))
            .join(ends_digests(rows), F.col("node") == F.col("ended"), "left")
            .join(parents, F.col("parent") == F.col("upper"), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("saved") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
