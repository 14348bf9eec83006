"""Transaction messages, running wallet state and flagged transactions against
DuckDB statements; streams against the batch forms; hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, folder
from walletscope.operators import flagged, messages, wallet_state
from walletscope.plans import stream_jobs as jobs

CASES = [
    ("parse_transaction_messages", jobs.parse_transaction_messages,
     messages.PARSE_TRANSACTION_MESSAGES_SQL),
    ("transaction_flags_score", jobs.transaction_flags_score, messages.TRANSACTION_FLAGS_SCORE_SQL),
    ("stream_transaction_alerts", jobs.transaction_alerts, messages.STREAM_TRANSACTION_ALERTS_SQL),
    ("running_wallet_state", jobs.running_wallet_state, wallet_state.RUNNING_WALLET_STATE_SQL),
    ("final_wallet_state", jobs.final_wallet_state, wallet_state.FINAL_WALLET_STATE_SQL),
    ("stream_wallet_updates", jobs.wallet_updates, wallet_state.STREAM_WALLET_UPDATES_SQL),
    ("daily_smart_money_stats", jobs.daily_smart_money_stats, flagged.DAILY_SMART_MONEY_STATS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data, name, job, sql):
    assert_same_rows(job(spark, folder(data)), duck(folder(data)), sql)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_flagged_matches_sql(spark, data):
    got = jobs.publish_flagged_transactions(spark, folder(data)).drop("processed_at")
    assert got.count() == got.select("transaction_hash").distinct().count()
    assert_same_rows(got, duck(folder(data)), flagged.PUBLISH_FLAGGED_TRANSACTIONS_SQL)


def _messages(spark, texts):
    rows = [(0, i, dt.datetime(2025, 1, 1), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "partition int, offset long, received_at timestamp, "
                                       "message string")


def test_defaults_and_rejects(spark):
    # Made-up messages covering each accept/reject rule.
    texts = ['{}', '{"value": null}', '{"value": "12"}', '[1]', '7', 'not json', None,
             '{"value": 11, "gas_price": 101000000000, "input_data": "0x"}',
             '{"value": 11, "gas_price": 101000000000, "input_data": "0x",'
             ' "token_transfers": [{"contract_address": "c", "from_address": "a",'
             ' "to_address": "b", "value": "1"}]}',
             '{"gas_price": 1.5e11, "input_data": null, "token_transfers": null}']
    decoded = messages.decode_messages(_messages(spark, texts))
    rejected = {r.offset for r in messages.rejected_messages(decoded).collect()}
    assert rejected == {1, 2, 3, 4, 5, 6}
    scored = {r.offset: r for r in messages.with_flags_and_score(
        messages.accepted_messages(decoded)).collect()}
    assert scored[0].smart_money_score == pytest.approx(0.3)
    assert (scored[0].value, scored[0].gas_price, scored[0].gas_used, scored[0].input_data) \
        == (0.0, 0, 0, "0x")
    assert scored[7].smart_money_score == pytest.approx(0.8)
    assert scored[8].smart_money_score == pytest.approx(1.0)
    assert scored[9].gas_price == 150000000000 and scored[9].input_data is None
    assert scored[9].token_transfers is None and scored[9].smart_money_score == pytest.approx(0.2)


def test_wallet_update_threshold_is_strict(spark):
    # A made-up wallet: 1000-ETH successful 150-gwei transfers, each to a new recipient.
    texts = [f'{{"hash": "h{i}", "block_number": {100 + i}, "tx_index": 0, '
             f'"block_timestamp": "2025-01-01T00:00:{i:02d}", "from_address": "0xw", '
             f'"to_address": "0xr{i}", "value": 1000, "gas_price": 150000000000, "status": 1}}'
             for i in range(31)]
    parsed = messages.parse_transaction_messages(_messages(spark, texts))
    state = {r.transaction_count: r.smart_money_score
             for r in wallet_state.running_wallet_state(parsed, chunk_blocks=7).collect()}
    assert state[30] == pytest.approx(0.8, abs=1e-12)
    assert state[31] == pytest.approx(0.805)
    updates = [r.transaction_count for r in wallet_state.wallet_updates(
        wallet_state.running_wallet_state(parsed)).collect()]
    assert 31 in updates and 30 not in updates


@pytest.mark.parametrize("chunk", [1, 3, 1000])
def test_running_state_ignores_chunking(spark, chunk):
    parsed = messages.parse_transaction_messages(
        spark.read.parquet(folder("odd") + "/tx_messages.parquet"))
    base = wallet_state.running_wallet_state(parsed, chunk_blocks=1000000)
    other = wallet_state.running_wallet_state(parsed, chunk_blocks=chunk)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_streams_equal_batch_across_restarts(spark, tmp_path):
    src = spark.read.parquet(folder("odd") + "/tx_messages.parquet")
    landing = tmp_path / "landing"
    # Land the topic in three random files, so many wallets get late
    # messages, and restart between them.
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=7)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    wout, wcp = str(tmp_path / "wout"), str(tmp_path / "wcp")
    from walletscope.streaming import transaction_stream as ts
    for i, part in enumerate(parts):
        part.write.parquet(str(landing / f"p{i}"))
        ts.start_transaction_alerts(spark, str(landing / "*"), out, cp).awaitTermination()
        ts.start_wallet_updates(spark, str(landing / "*"), wout, wcp,
                                max_files_per_trigger=1).awaitTermination()
    alerts = ts.read_transaction_alerts(spark, out)
    want = messages.transaction_alerts(messages.with_flags_and_score(
        messages.parse_transaction_messages(src)))
    assert alerts.exceptAll(want).count() == 0 and want.exceptAll(alerts).count() == 0
    updates = ts.read_wallet_updates(spark, wout)
    want = wallet_state.wallet_updates(wallet_state.running_wallet_state(
        messages.parse_transaction_messages(src)))
    assert updates.exceptAll(want).count() == 0 and want.exceptAll(updates).count() == 0


def test_approx_daily_within_bounds(spark):
    exact = {r.day: r for r in jobs.daily_smart_money_stats(spark, folder("sf0.01")).collect()}
    for r in jobs.approx_daily_smart_money_stats(spark, folder("sf0.01")).collect():
        e = exact[r.day].unique_wallets
        assert r.unique_wallets_approx <= r.transactions
        assert abs(r.unique_wallets_approx - e) <= (1 if e < 20 else 0.05 * e)


@pytest.mark.parametrize("descending", [False, True])
def test_wallet_stream_resumes_or_recomputes(spark, tmp_path, descending):
    from walletscope.streaming.versions import read_batches
    from walletscope.streaming import transaction_stream as ts
    src = spark.read.parquet(folder("sf0.01") + "/tx_messages.parquet")
    block = F.get_json_object("message", "$.block_number").cast("long")
    bounds = src.select(F.percentile_approx(block, [0.33, 0.66]).alias("q")).first()["q"]
    parts = [src.where(block <= bounds[0]),
             src.where((block > bounds[0]) & (block <= bounds[1])),
             src.where((block > bounds[1]) | block.isNull())]
    if descending:
        parts = parts[::-1]  # every later file holds earlier blocks: late data
    landing, out, cp = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "cp")
    for i, part in enumerate(parts):
        part.write.parquet(str(landing / f"p{i}"))
        ts.start_wallet_updates(spark, str(landing / "*"), out, cp, threshold=0.3).awaitTermination()
    got = ts.read_wallet_updates(spark, out)
    want = wallet_state.wallet_updates(wallet_state.running_wallet_state(
        messages.parse_transaction_messages(src)), threshold=0.3)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    changes = read_batches(spark, out + "/updates")
    corrected = changes.count() - changes.select("wallet_address", "position").distinct().count()
    assert (corrected > 0) == descending
    sent = read_batches(spark, out + "/update_messages").select("key", "value")
    assert sent.count() == sent.distinct().count() > 0
    assert ts.wallet_update_json(want).exceptAll(sent).count() == 0


def test_alert_messages_are_published_as_json(spark, tmp_path):
    import json as _json

    from walletscope.sources.topics import folder_publisher
    from walletscope.streaming import transaction_stream as ts
    src = spark.read.parquet(folder("sf0.001") + "/tx_messages.parquet")
    src.write.parquet(str(tmp_path / "landing" / "p0"))
    ts.start_transaction_alerts(spark, str(tmp_path / "landing" / "*"), str(tmp_path / "out"),
                                str(tmp_path / "cp"),
                                publish=folder_publisher(str(tmp_path / "topics"))
                                ).awaitTermination()
    sent = spark.read.parquet(str(tmp_path / "topics" / "tx-alerts")).collect()
    alerts = ts.read_transaction_alerts(spark, str(tmp_path / "out")).collect()
    assert len(sent) == len(alerts) > 0
    body = _json.loads(sent[0].value)
    assert body["alert_type"] == "smart_money_transaction"
    assert set(body["characteristics"]) == {"is_large_transaction", "is_high_gas",
                                            "has_contract_interaction", "has_token_transfers"}


def test_wallet_stream_remembers_recipients_across_batches(spark, tmp_path):
    from walletscope.streaming import transaction_stream as ts

    # Made-up messages: one wallet pays r1, r2, r1, r3, r1 over five batches.
    def msg(i, to):
        return (0, i, dt.datetime(2025, 1, 1),
                f'{{"hash": "h{i}", "block_number": {100 + i}, "tx_index": 0, '
                f'"block_timestamp": "2025-01-01T00:00:{i:02d}", "from_address": "0xw", '
                f'"to_address": "{to}", "value": 1000, "gas_price": 150000000000, '
                f'"status": 1}}')
    landing, out, cp = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "cp")
    rows = [msg(i, to) for i, to in enumerate(["r1", "r2", "r1", "r3", "r1"])]
    schema = "partition int, offset long, received_at timestamp, message string"
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).write.parquet(str(landing / f"p{i}"))
        ts.start_wallet_updates(spark, str(landing / "*"), out, cp, threshold=0.0) \
            .awaitTermination()
    got = sorted((r.transaction_count, r.smart_money_score)
                 for r in ts.read_wallet_updates(spark, out).collect())
    want = sorted((r.transaction_count, r.smart_money_score) for r in wallet_state.wallet_updates(
        wallet_state.running_wallet_state(messages.parse_transaction_messages(
            spark.createDataFrame(rows, schema))), threshold=0.0).collect())
    assert got == want and len(got) == 5


def test_batch_outputs_are_written_once(spark, tmp_path):
    from walletscope.streaming.versions import read_batches, write_batch_output
    table, df = str(tmp_path / "t"), spark.range(5)
    # An attempt that stopped halfway: rows, but no success marker.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table}/batch_id=0/attempt=broken")
    assert read_batches(spark, table) is None
    write_batch_output(df, table, 0)
    write_batch_output(spark.range(9), table, 0)  # a replayed batch keeps the finished output
    write_batch_output(df.limit(0), table, 1)
    assert read_batches(spark, table).count() == 5


def test_topic_messages_keep_nulls_and_shape(spark):
    import json as _json

    from walletscope.streaming.transaction_stream import wallet_update_json
    # A made-up message without a recipient or block number.
    raw = _messages(spark, ['{"hash": "h1", "from_address": "0xa", "value": 11, '
                            '"gas_price": 101000000000, "input_data": "0x"}'])
    alerts = messages.transaction_alerts(messages.with_flags_and_score(
        messages.parse_transaction_messages(raw)))
    body = _json.loads(messages.alert_json(alerts).first().value)
    assert body["to_address"] is None and body["block_number"] is None
    assert body["smart_money_score"] == pytest.approx(0.8)
    updates = spark.createDataFrame(
        [("smart_money_wallet_update", "0xw", 0.9, 31, 1000.0, 1.0, "h9",
          dt.datetime(2025, 1, 1, 0, 0, 0, 123456))],
        "alert_type string, wallet_address string, smart_money_score double, "
        "transaction_count long, total_volume double, success_rate double, "
        "trigger_transaction string, alert_time timestamp")
    msg = wallet_update_json(updates).first()
    body = _json.loads(msg.value)
    assert msg.key == "0xw" and body["alert_type"] == "smart_money_wallet_update"
    assert body["timestamp"] == "2025-01-01T00:00:00.123456"


# Corrupted and extreme messages, made up for the test.
BAD_TEXTS = ['{"value": 1} garbage', '{"value":1}{"value":2}', "{'value': 11}", '{"value": "NaN"}', '{"value": NaN}',
             '{"value":1}]', '{"value":1}]} x', '{"value":1}} x', '{"value":1},{"value":2}', '{"gas_price": 1e30}', "[1]",
             '{"value": null}', None]


def test_wallet_reported_once_across_batches(spark, tmp_path):
    """One topic message per wallet and moment, whichever way the messages are dealt to batches."""
    from walletscope.streaming import transaction_stream as ts
    src = spark.read.parquet(folder("sf0.01") + "/tx_messages.parquet")
    want = wallet_state.first_updates(wallet_state.wallet_updates(wallet_state.running_wallet_state(
        messages.parse_transaction_messages(src)), threshold=0.3))
    landing, out, cp = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "cp")
    for i in range(3):
        src.where(F.pmod(F.xxhash64("offset"), F.lit(3)) == i).write.parquet(str(landing / f"p{i}"))
        ts.start_wallet_updates(spark, str(landing / "*"), out, cp, threshold=0.3,
                                first_only=True).awaitTermination()
    got = wallet_state.first_updates(ts.read_wallet_updates(spark, out))
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    sent = ts.read_batches(spark, out + "/update_messages")
    assert ts.wallet_update_json(want).exceptAll(sent.select("key", "value")).count() == 0
    assert sent.count() == sent.select("key", "value").distinct().count()
