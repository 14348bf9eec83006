"""The self-correcting ingest: which blocks survive, against a plain walk down the chain, and
the lake after files that land in parts, late and again."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import folder
from walletscope.operators.settled_chain import surviving_blocks
from walletscope.plans import ingest_jobs
from walletscope.schemas import RAW_BLOCK, RECEIPT
from walletscope.streaming.settled_ingest import read_settled_lake, start_settled_ingest

HEADERS = "number long, hash string, parent_hash string, timestamp long"


def walked(blocks):
    """The surviving blocks, number by number from the highest one."""
    found, above = {}, None
    by_number = {}
    for number, block_hash, parent, time in set(blocks):
        by_number.setdefault(number, {})[block_hash] = (parent, time)
    for number in sorted(by_number, reverse=True):
        here = by_number[number]
        if above is not None and above[0] == number + 1:
            above = (number, above[1]) if above[1] in here else None
        else:
            above = (number, min(here, key=lambda h: (-here[h][1], h)))
        if above is not None:
            found[number] = above[1]
            above = (number, here[above[1]][0])
    return found


def random_chain(rng, length, missing=0.15):
    """Made-up blocks: two or three under many numbers, some of them with a parent that never landed."""
    blocks, below = [], ["root"]
    for number in range(10, 10 + length):
        here = [f"{number}{c}" for c in "abc"[:rng.choice([1, 2, 2, 3])]]
        if rng.random() < 0.05:
            here = []
        for h in here:
            parent = "lost" if rng.random() < missing or not below else rng.choice(below)
            blocks.append((number, h, parent, number * 12 + rng.choice([0, 1])))
        below = here
    return blocks + blocks[::7]


@pytest.mark.parametrize("seed,length,missing", [(1, 40, 0.15), (2, 150, 0.02), (3, 60, 0.5)])
def test_survivors_match_a_walk_down_the_chain(spark, seed, length, missing):
    blocks = random_chain(random.Random(seed), length, missing)
    got = {r.number: r.hash for r in surviving_blocks(spark.createDataFrame(blocks, HEADERS)).collect()}
    assert got == walked(blocks)


def test_a_long_fork_is_settled_by_its_tip(spark):
    # Two made-up chains side by side; the preferred one under each number belongs to the loser.
    blocks = [(n, f"{c}{n}", f"{c}{n - 1}", n * 12 + (c == "a")) for n in range(200) for c in "ab"]
    blocks.append((200, "b200", "b199", 2400))
    got = {r.hash for r in surviving_blocks(spark.createDataFrame(blocks, HEADERS)).collect()}
    assert got == {f"b{n}" for n in range(201)}


def test_no_blocks(spark):
    assert surviving_blocks(spark.createDataFrame([], HEADERS)).count() == 0


def _tx(name, index):
    return (name, "0xAA", "0xBB", "1" + "0" * 18, 5, 21000, "0x", index)


def _block(number, block_hash, parent, txs, time=0):
    return (number, number * 12 + time, block_hash, parent, "0xm", [_tx(t, i) for i, t in enumerate(txs)])


def test_lake_follows_late_receipts_and_replaced_blocks(spark, tmp_path):
    # Made-up blocks, landed one file at a time; the query restarts after each.
    steps = [
        ("blocks", [_block(5, "5a", "4", ["t1", "t2"]), _block(6, "6a", "5a", ["t3"])]),
        ("receipts", [("t1", 5, 777, 1, None, [])]),
        ("blocks", [_block(5, "5b", "4", ["t1", "t4"], 3), _block(5, "5a", "4", ["t1", "t2"])]),
        ("blocks", [_block(7, "7b", "6b", []), _block(6, "6b", "5b", ["t2"])]),
        ("receipts", [("t2", 6, 888, 0, None, []), ("t2", 5, 999, 1, None, []), ("t2", 6, 888, 0, None, [])]),
        ("blocks", [_block(8, "8x", "unseen", ["t9"])]),
    ]
    seen = []
    for name, schema in (("blocks", RAW_BLOCK), ("receipts", RECEIPT)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / name / "first"))
    for i, (kind, rows) in enumerate(steps):
        spark.createDataFrame(rows, RAW_BLOCK if kind == "blocks" else RECEIPT).coalesce(1).write.parquet(
            str(tmp_path / kind / f"part{i}"))
        start_settled_ingest(spark, str(tmp_path / "blocks" / "*"), str(tmp_path / "receipts" / "*"),
                             str(tmp_path / "lake"), str(tmp_path / "checkpoint"), range_size=2).awaitTermination()
        lake = read_settled_lake(spark, str(tmp_path / "lake"))
        seen.append({r.hash: (r.block_hash, r.gas_used) for r in lake.collect()})
    assert seen == [
        {"t1": ("5a", 0), "t2": ("5a", 0), "t3": ("6a", 0)},
        {"t1": ("5a", 777), "t2": ("5a", 0), "t3": ("6a", 0)},
        {"t1": ("5a", 777), "t2": ("5a", 0), "t3": ("6a", 0)},
        {"t1": ("5b", 777), "t4": ("5b", 0), "t2": ("6b", 0)},
        {"t1": ("5b", 777), "t4": ("5b", 0), "t2": ("6b", 888)},
        # The parent of block 8 never landed: nothing stands under 7, and 6 is settled without it.
        {"t1": ("5a", 777), "t2": ("5a", 999), "t3": ("6a", 0), "t9": ("8x", 0)},
    ]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_equals_plain_ingest_of_the_surviving_blocks(spark, data):
    got = ingest_jobs.reorg_safe_ingest(spark, folder(data))
    blocks = spark.read.parquet(folder(data) + "/chain_blocks.parquet")
    standing = walked([tuple(r) for r in blocks.select("number", "hash", "parent_hash", "timestamp").collect()])
    expected = {tx.hash for r in blocks.collect() if standing.get(r.number) == r.hash for tx in r.transactions}
    assert sorted(r.hash for r in got.select("hash").collect()) == sorted(expected)
    plain = ingest_jobs.ingest_landed_blocks(spark, folder(data)).join(got.select("hash"), "hash", "left_semi")
    assert got.drop("block_hash").exceptAll(plain).count() == 0
