"""Token trades: sandwich attacks, arbitrage, and what smart-money wallets take in.

What a transaction does to its sender's tokens follows from its own few transfers,
so it is worked out row by row, without a shuffle. Only these small results are
then joined or grouped. Amounts are whole numbers of any length.

Transfers without a token contract or without a whole amount are skipped.
Addresses are compared and returned in lower case. Landed copies count once.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletscope.functions.hexcodec import wei_to_eth_exact
from walletscope.functions.whole_numbers import digits_of, is_whole, joined_limbs, limbs, number_of
from walletscope.operators.transactions import fee_wei

CHANGES = T.ArrayType(T.StructType([
    T.StructField("token_address", T.StringType()), T.StructField("change", T.StringType()),
    T.StructField("sent", T.BooleanType())]))


def usable_transfers(transfers: Column) -> Column:
    """The transfers that name a token and a whole amount, addresses in lower case."""
    return F.transform(
        F.filter(transfers, lambda t: F.coalesce(t["contract_address"] != "", F.lit(False)) & is_whole(t["value"])),
        lambda t: F.struct(F.lower(t["contract_address"]).alias("token"), F.lower(t["from_address"]).alias("giver"),
                           F.lower(t["to_address"]).alias("taker"), t["value"].alias("amount")))


@F.pandas_udf(CHANGES)
def sender_changes(senders: pd.Series, transfers: pd.Series) -> pd.Series:
    """For each token of a transaction that its sender gave or took: by how much the
    sender's holding changes, and whether it sent any. Transfers to oneself don't count."""
    rows = []
    for sender, moved in zip(senders, transfers):
        change, sent = defaultdict(int), set()
        for t in moved if moved is not None else ():
            if t["giver"] == t["taker"] or sender not in (t["giver"], t["taker"]):
                continue
            amount = number_of(t["amount"])
            change[t["token"]] += amount if t["taker"] == sender else -amount
            if t["giver"] == sender and amount:
                sent.add(t["token"])
        rows.append([{"token_address": k, "change": digits_of(v), "sent": k in sent} for k, v in change.items()])
    return pd.Series(rows)


def with_changes(txs: DataFrame) -> DataFrame:
    """``txs`` with transfers, with a lower-case sender and its ``changes``."""
    sender = F.lower("from_address")
    return (txs.where(F.size("token_transfers") > 0).withColumn("from_address", sender)
            .withColumn("changes", sender_changes("from_address", usable_transfers(F.col("token_transfers")))))


def sandwich_attacks(txs: DataFrame) -> DataFrame:
    """Token purchases that another sender's purchase and sale enclose.

    All three are successful calls of one contract in one block. Per victim, token
    and attacker: the attacker's last purchase before and first sale after it.
    An attacker's trades of a block are one row, so the join grows with the victims.
    """
    place = ["block_number", "router", "token_address"]
    called = with_changes(txs.where("status = 1 and to_address != ''").select(
        "hash", "block_number", "tx_index", F.lower("to_address").alias("router"), "from_address", "token_transfers"))
    trades = (called.select("hash", "block_number", "tx_index", "router", "from_address", F.explode("changes").alias("c"))
              .where("c.change != '0'")
              .select(*place[:2], "c.token_address", "from_address", "tx_index", "hash",
                      (~F.startswith("c.change", F.lit("-"))).alias("bought")).distinct())
    attackers = trades.groupBy(*place, F.col("from_address").alias("attacker")).agg(
        F.collect_list(F.when(F.col("bought"), F.struct((-F.col("tx_index")).alias("before"), "hash"))).alias("buys"),
        F.collect_list(F.when(~F.col("bought"), F.struct("tx_index", "hash"))).alias("sales")
    ).where((F.size("buys") > 0) & (F.size("sales") > 0))
    enclosed = trades.where("bought").join(attackers, place).where("attacker != from_address")
    at = F.col("tx_index")
    return enclosed.select(
        F.col("hash").alias("victim_hash"), "token_address", "attacker", F.col("from_address").alias("victim"),
        "block_number",
        F.array_min(F.filter("buys", lambda b: -b["before"] < at))["hash"].alias("front_run_hash"),
        F.array_min(F.filter("sales", lambda s: s["tx_index"] > at))["hash"].alias("back_run_hash")
    ).where("front_run_hash is not null and back_run_hash is not null")


def arbitrage_trades(txs: DataFrame) -> DataFrame:
    """Transactions that trade tokens and leave the sender with more of some and less
    of none; one row for each token gained, with the exact fee in ETH."""
    found = with_changes(txs.where("status = 1 and value = 0").select(
        "hash", "from_address", "block_timestamp", "gas_used", "gas_price", "token_transfers")).where(
        F.exists("changes", lambda c: c["sent"]) & ~F.exists("changes", lambda c: F.startswith(c["change"], F.lit("-"))))
    fee = wei_to_eth_exact(fee_wei(F.col("gas_used"), F.col("gas_price")).cast("string"))
    return (found.select("hash", "from_address", "block_timestamp", F.explode("changes").alias("c"),
                         fee.alias("transaction_fee"))
            .where("c.change != '0'")
            .select("hash", "c.token_address", "from_address", "block_timestamp", F.col("c.change").alias("profit"),
                    "transaction_fee").distinct())


def smart_money_token_flows(txs: DataFrame, registry: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per day and token: what wallets scoring ``threshold`` or more received and sent,
    and how many of them gained and lost. A transfer between two of them counts in both sums."""
    smart = registry.where(F.col("smart_money_score") >= threshold).select(
        F.lower("wallet_address").alias("wallet")).distinct()
    moved = (txs.where("status = 1 and size(token_transfers) > 0")
             .select("hash", F.to_date("block_timestamp").alias("day"),
                     F.posexplode(usable_transfers(F.col("token_transfers"))).alias("at", "t")).distinct())
    sides = moved.select("day", F.col("t.token").alias("token_address"), "t.amount", F.explode(F.array(
        F.struct(F.col("t.taker").alias("wallet"), F.lit(1).alias("sign")),
        F.struct(F.col("t.giver").alias("wallet"), F.lit(-1).alias("sign")))).alias("side"))
    legs = (sides.select("day", "token_address", "amount", "side.*").join(smart, "wallet")
            .select("day", "token_address", "wallet", "sign", F.explode(limbs(F.col("amount"))).alias("l")))
    part = F.col("l.part").cast("decimal(38,0)")
    by_wallet = legs.groupBy("day", "token_address", "wallet", "l.limb").agg(
        F.sum(F.when(F.col("sign") > 0, part).otherwise(0)).cast("decimal(38,0)").alias("taken"),
        F.sum(F.when(F.col("sign") < 0, part).otherwise(0)).cast("decimal(38,0)").alias("given"))

    def number(part: Column) -> Column:
        return F.collect_list(F.struct("limb", part.cast("decimal(38,0)").alias("part")))

    token = ["day", "token_address"]
    net = F.col("taken") - F.col("given")
    wallets = (by_wallet.groupBy(*token, "wallet").agg(number(net).alias("net"))
               .select(*token, joined_limbs("net").alias("net")).groupBy(*token)
               .agg(F.count_if((F.col("net") != "0") & ~F.startswith("net", F.lit("-"))).alias("buyers"),
                    F.count_if(F.startswith("net", F.lit("-"))).alias("sellers")))
    amounts = (by_wallet.groupBy(*token, "limb").agg(F.sum("taken").alias("taken"), F.sum("given").alias("given"))
               .groupBy(*token).agg(number(F.col("taken")).alias("taken"), number(F.col("given")).alias("given"),
                                    number(net).alias("net")))
    return amounts.join(wallets, token).select(
        *token, joined_limbs("taken").alias("amount_in"), joined_limbs("given").alias("amount_out"),
        joined_limbs("net").alias("net_amount"), "buyers", "sellers")
