"""Token trades against plain Python over the same rows, and single cases."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import folder
from walletscope.functions.whole_numbers import joined_limbs, limbs
from walletscope.operators import token_trades
from walletscope.schemas import TOKEN_TRANSFERS

BIG = 10 ** 77 + 3


def transfers(row):
    return [(t.contract_address.lower(), (t.from_address or "").lower(), (t.to_address or "").lower(), int(t.value))
            for t in row.token_transfers or []
            if t.contract_address and t.value and re.fullmatch("[0-9]+", t.value)]


def changes(row):
    """Change by token of the sender, and the tokens that it sent."""
    me, change, sent = row.from_address.lower(), defaultdict(int), set()
    for token, giver, taker, n in transfers(row):
        if giver != taker and me in (giver, taker):
            change[token] += n if taker == me else -n
            if giver == me and n:
                sent.add(token)
    return change, sent


def plain_sandwiches(rows):
    trades = [(r, token, n) for r in rows if r.status == 1 and r.to_address
              for token, n in changes(r)[0].items() if n]
    by_place, found = defaultdict(list), set()
    for r, token, n in trades:
        by_place[r.block_number, r.to_address.lower(), token].append((r, n))
    for (block, _, token), group in by_place.items():
        for (victim, n), attacker in product(group, {r.from_address.lower() for r, _ in group}):
            own = [(r, m) for r, m in group if r.from_address.lower() == attacker]
            before = [(-r.tx_index, r.hash) for r, m in own if m > 0 and r.tx_index < victim.tx_index]
            after = [(r.tx_index, r.hash) for r, m in own if m < 0 and r.tx_index > victim.tx_index]
            if n > 0 and victim.from_address.lower() != attacker and before and after:
                found.add((victim.hash, token, attacker, victim.from_address.lower(), block,
                           min(before)[1], min(after)[1]))
    return found


def plain_arbitrage(rows):
    found = set()
    for r in rows:
        change, sent = changes(r)
        if r.status == 1 and r.value == 0 and sent and min(change.values()) >= 0:
            found |= {(r.hash, t, r.from_address.lower(), str(n), r.gas_used * r.gas_price)
                      for t, n in change.items() if n}
    return found


def plain_flows(rows, smart):
    taken, given = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: defaultdict(int))
    for r in rows:
        for token, giver, taker, n in transfers(r) if r.status == 1 else ():
            for wallet, side in ((taker, taken), (giver, given)):
                if wallet in smart:
                    taken[r.day, token][wallet] += 0
                    side[r.day, token][wallet] += n
    found = set()
    for key in taken:
        net = {w: taken[key][w] - given[key][w] for w in taken[key]}
        found.add((*key, str(sum(taken[key].values())), str(sum(given[key].values())), str(sum(net.values())),
                   sum(n > 0 for n in net.values()), sum(n < 0 for n in net.values())))
    return found


def made_up(spark):
    """Made-up transactions: a sandwich, trades around a loop of tokens, odd transfers."""
    def tx(n, sender, moved, index, to="0xRouter", value=0.0, status=1):
        return (f"0x{n}", 7, "2025-01-02 03:04:05", sender, to, value, 3, 10 ** 17, status, moved, index)

    def move(token, giver, taker, amount):
        return (token, giver, taker, str(amount) if amount is not None else None)

    rows = [
        tx(1, "0xA", [move("0xT", "0xpool", "0xa", BIG), move("0xU", "0xA", "0xpool", 5)], 1),
        tx(2, "0xA", [move("0xT", "0xpool", "0xa", 1), move("0xU", "0xA", "0xpool", 5)], 2),
        tx(3, "0xV", [move("0xt", "0xpool", "0xV", 9), move("0xU", "0xV", "0xpool", 9)], 3),
        tx(4, "0xA", [move("0xT", "0xA", "0xpool", BIG), move("0xU", "0xpool", "0xA", 12)], 4),
        tx(5, "0xB", [move("0xU", "0xB", "0xp", 5), move("0xU", "0xp", "0xB", 5), move("0xW", "0xp", "0xB", "003")], 5),
        tx(6, "0xB", [move("0xW", "0xp", "0xB", 3)], 6),
        tx(7, "0xB", [move("0xW", "0xB", "0xB", 3), move(None, "0xp", "0xB", 3), move("0xW", "0xp", "0xB", "3x"),
                      move("0xW", "0xp", "0xB", None), move("", "0xp", "0xB", 4)], 7),
        tx(8, "0xB", None, 8, to=None),
        tx(9, "0xB", [], 9, to=""),
        tx(10, "0xA", [move("0xT", "0xA", "0xV", BIG), move("0xT", "0xA", "0xV", BIG)], 10, status=0)]
    return spark.createDataFrame(
        rows + rows[:3], f"hash string, block_number long, t string, from_address string, to_address string, "
        f"value double, gas_used long, gas_price long, status int, token_transfers {TOKEN_TRANSFERS.simpleString()}, "
        "tx_index long").withColumn("block_timestamp", F.col("t").cast("timestamp"))


@pytest.fixture(params=["made up", "sf0.01", "odd"])
def lake(request, spark):
    if request.param == "made up":
        registry = spark.createDataFrame([("0xa", 0.8), ("0xV", 0.9), ("0xB", 0.7)],
                                         "wallet_address string, smart_money_score double")
        return made_up(spark), registry
    return tuple(spark.read.parquet(f"{folder(request.param)}/{t}.parquet") for t in ("chain_txs", "wallet_registry"))


def rows_of(txs):
    return list({r.hash: r for r in txs.withColumn("day", F.to_date("block_timestamp")).collect()}.values())


def test_sandwich_attacks(lake):
    got = token_trades.sandwich_attacks(lake[0]).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_sandwiches(rows_of(lake[0]))


def test_arbitrage_trades(lake):
    got = token_trades.arbitrage_trades(lake[0]).collect()
    assert len(got) == len({(r.hash, r.token_address) for r in got})
    assert {(r.hash, r.token_address, r.from_address, r.profit, int(f"{r.transaction_fee:f}".replace(".", "")))
            for r in got} == plain_arbitrage(rows_of(lake[0]))


def test_smart_money_token_flows(lake):
    txs, registry = lake
    smart = {r.wallet_address.lower() for r in registry.collect() if r.smart_money_score >= 0.8}
    got = token_trades.smart_money_token_flows(txs, registry).collect()
    want = plain_flows(rows_of(txs), smart)
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_single_cases(spark):
    txs = made_up(spark)
    assert [tuple(r) for r in token_trades.sandwich_attacks(txs).collect()] == [
        ("0x3", "0xt", "0xa", "0xv", 7, "0x2", "0x4")]
    assert [(r.hash, r.token_address, r.profit) for r in token_trades.arbitrage_trades(txs).collect()] == [
        ("0x5", "0xw", "3")]


def test_amounts_of_thousands_of_digits(spark):
    # Made up: a transaction that gives 1 of one token and takes 5000 digits of another.
    moved = [("0xT1", "0xA", "0xP", "1"), ("0xT1", "0xP", "0xA", "1"), ("0xT2", "0xP", "0xA", "9" * 5000)]
    txs = spark.createDataFrame([("0xA", moved)], T.StructType([
        T.StructField("from_address", T.StringType()), T.StructField("token_transfers", TOKEN_TRANSFERS)]))
    row, = token_trades.with_changes(txs).collect()
    assert {c.token_address: (c.change, c.sent) for c in row.changes} == {"0xt1": ("0", True), "0xt2": ("9" * 5000, False)}
    parts = txs.select(F.posexplode(limbs(F.lit("9" * 5000))).alias("_", "l")).agg(
        joined_limbs(F.collect_list(F.struct("l.limb", F.col("l.part").cast("decimal(38,0)").alias("part")))))
    assert parts.first()[0] == "9" * 5000
