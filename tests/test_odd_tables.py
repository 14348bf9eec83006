"""Every report runs over the tables with nulls, repeated rows and repeated
keys, and keys its output as documented."""

from __future__ import annotations

import pytest

from conftest import folder
from walletscope.plans import (alert_jobs, batch_scoring, ingest_jobs, learning_jobs,
                               stream_jobs, transaction_jobs, wallet_jobs)

# (report, key columns whose values must be unique; empty when rows are not keyed)
REPORTS = [
    (wallet_jobs.wallet_statistics, ["from_address"]),
    (wallet_jobs.hourly_burst_counts, ["from_address"]),
    (wallet_jobs.wallet_features, ["from_address"]),
    (wallet_jobs.wallet_scores, ["from_address"]),
    (wallet_jobs.smart_wallet_selection, ["from_address"]),
    (wallet_jobs.wallet_rank, ["from_address"]),
    (wallet_jobs.run_summary, []),
    (wallet_jobs.approx_wallet_gas_percentile, ["from_address"]),
    (wallet_jobs.approx_unique_recipients, ["from_address"]),
    (transaction_jobs.smart_money_candidates, ["hash"]),
    (transaction_jobs.watchlist_match, ["hash"]),
    (transaction_jobs.latest_wallet_balances, ["address"]),
    (transaction_jobs.wallet_profiles, ["address"]),
    (transaction_jobs.watchlist_wallet_profiles, ["address"]),
    (transaction_jobs.enrich_transactions, ["hash"]),
    (transaction_jobs.daily_wallet_performance, ["wallet_address", "date_recorded"]),
    (ingest_jobs.normalize_raw_transactions, ["hash"]),
    (ingest_jobs.token_transfer_events, ["tx_hash", "log_index"]),
    (ingest_jobs.ingest_landed_blocks, ["hash"]),
    (ingest_jobs.block_summary, ["block_number"]),
    (ingest_jobs.validate_chain_data, ["check", "subject"]),
    (stream_jobs.parse_transaction_messages, ["partition", "offset"]),
    (stream_jobs.transaction_flags_score, ["partition", "offset"]),
    (stream_jobs.running_wallet_state, ["partition", "offset"]),
    (stream_jobs.final_wallet_state, ["wallet_address"]),
    (stream_jobs.wallet_updates, ["wallet_address", "transaction_count"]),
    (stream_jobs.flagged_transactions, ["transaction_hash"]),
    (stream_jobs.daily_smart_money_stats, ["day"]),
    (stream_jobs.approx_daily_smart_money_stats, ["day"]),
    (alert_jobs.alert_stream_merge, ["topic", "partition", "offset"]),
    (alert_jobs.alert_severity, ["topic", "partition", "offset"]),
    (alert_jobs.alert_rate_limit, ["topic", "partition", "offset"]),
    (alert_jobs.alert_counts, ["alert_type", "severity"]),
    (alert_jobs.latest_alert_values, ["metric", "wallet_address"]),
    (alert_jobs.daily_alert_summary, ["day", "alert_type", "severity"]),
    (alert_jobs.chat_alert_payload, ["topic", "partition", "offset"]),
    (alert_jobs.email_alert_text, ["topic", "partition", "offset"]),
    (learning_jobs.cluster_features, ["from_address"]),
    (learning_jobs.cluster_category, ["from_address"]),
    (learning_jobs.rule_labels, ["from_address"]),
    (learning_jobs.engineered_features, ["from_address"]),
    (batch_scoring.merge_serving_wallets, ["wallet_address"]),
]


@pytest.mark.parametrize("report,keys", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_on_odd_tables(spark, report, keys):
    df = report(spark, folder("odd"))
    rows = df.count()
    if keys:
        assert df.select(*keys).distinct().count() == rows
