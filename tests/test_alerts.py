"""The alert consumer against DuckDB statements (a recursive statement states
the rate limit), plus hand-built rate-limit and routing cases."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from conftest import  folder
from walletscope.plans import alert_jobs as jobs


def _raw(spark, alerts_list):
    base = dt.datetime(2025, 1, 1)
    rows = [("wallet-updates", 0, i, base, json.dumps(a)) for i, a in enumerate(alerts_list)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, "
                                       "received_at timestamp, message string")


def _brute_force_admission(rows):
    """Plain Python rate limiter over (key, time_us, topic, partition, offset) rows."""
    last, out = {}, {}
    for key, t, topic, part, off in sorted(rows, key=lambda r: (r[1], r[2], r[3], r[4])):
        if key not in last or t - last[key] >= 3600 * 1_000_000:
            last[key] = t
            out[(topic, part, off)] = True
        else:
            out[(topic, part, off)] = False
    return out


def test_history_merge_is_idempotent(spark, tmp_path):
    first = jobs.alert_history(spark, folder("sf0.001"), table_root=str(tmp_path / "h"))
    second = jobs.alert_history(spark, folder("sf0.001"), table_root=str(tmp_path / "h"))
    assert first.count() == second.count() == second.select("history_id").distinct().count()
    assert first.exceptAll(second).count() == 0
