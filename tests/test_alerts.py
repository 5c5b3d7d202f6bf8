"""Alert rules at one moment, rule sets, the alert log, and replays over ticks."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Row

from reqscope.functions import alert_text as txt
from reqscope.operators import alerts
from reqscope.operators.threshold_review import threshold_review
from reqscope.plans.defaults import AS_OF
from tests import golden
from tests.conftest import frame, rows

D = dt.datetime


@pytest.fixture(scope="module")
def logs(spark):
    return frame(spark, golden.DDL, golden.ROWS)


def _req(spark, items):
    """Rows of (timestamp, endpoint, status, latency)."""
    data = [(i + 1, ts, ep, "GET", st, ms, None, None, None) for i, (ts, ep, st, ms) in enumerate(items)]
    return frame(spark, golden.DDL, data)


def test_error_rate_fires_with_python_style_rounding(logs):
    out = rows(alerts.alert_error_rate(logs, golden.AS_OF))
    assert out == [(
        D(2024, 1, 2, 12), txt.CRITICAL, "High Error Rate",
        "Error rate is 71.43% in the last hour (5/7 requests). Threshold: 5.0%",
    )]


@pytest.mark.parametrize("errors,total,expected", [(41, 800, "5.12"), (1001, 20000, None), (1, 2, "50.0"), (5, 100, None)])
def test_error_rate_tie_rounding(spark, errors, total, expected):
    items = [("2024-01-02 11:30:00", "/a", 500 if i < errors else 200, 10) for i in range(total)]
    out = rows(alerts.alert_error_rate(_req(spark, items), golden.AS_OF))
    if expected is None:
        assert out == []
    else:
        assert out[0][3].startswith(f"Error rate is {expected}% ")


def test_error_rate_silent_without_traffic(spark):
    assert rows(alerts.alert_error_rate(_req(spark, [("2020-01-01 00:00:00", "/a", 500, 1)]), golden.AS_OF)) == []


def test_p95_lists_slowest_first(logs, spark):
    out = rows(alerts.alert_p95_latency(logs, golden.AS_OF))
    assert out[0][1:] == (txt.WARNING, "High P95 Response Time",
                          "Slow endpoints detected (P95 > 1000ms): /a (1915ms), /b (1380ms)")
    assert rows(alerts.alert_p95_latency(_req(spark, [("2024-01-02 11:30:00", "/a", 200, 1000)]), golden.AS_OF)) == []
    assert len(rows(alerts.alert_p95_latency(_req(spark, [("2024-01-02 11:30:00", "/a", 200, 1001)]), golden.AS_OF))) == 1


def test_server_errors_threshold(logs, spark):
    assert rows(alerts.alert_server_errors(logs, golden.AS_OF)) == []
    fired = rows(alerts.alert_server_errors(logs, golden.AS_OF, threshold=1))
    assert fired[0][3] == "2 server errors (5xx) detected in the last 15 minutes. Threshold: 1"
    ten = [("2024-01-02 11:50:00", "/a", 503, 1)] * 10
    assert rows(alerts.alert_server_errors(_req(spark, ten), golden.AS_OF)) == []
    assert len(rows(alerts.alert_server_errors(_req(spark, ten + [("2024-01-02 11:51:00", "/b", 600, 1)]), golden.AS_OF))) == 1


def test_evaluate_alerts_and_log_lines(logs):
    out = rows(alerts.evaluate_alerts(logs, golden.AS_OF))
    assert [(r[1], r[3]) for r in out] == [(1, "High Error Rate"), (2, "High P95 Response Time")]
    lines = rows(alerts.alert_log_lines(alerts.evaluate_alerts(logs, golden.AS_OF)))
    assert lines[0] == (1, "[2024-01-02 12:00:00] \U0001F6A8 CRITICAL | High Error Rate")
    assert lines[1] == (2, "  → Error rate is 71.43% in the last hour (5/7 requests). Threshold: 5.0%")
    assert [n for n, _ in lines] == [1, 2, 3, 4]


def test_threshold_review_equals_brute_force(spark, logs):
    """Thresholds far above all values, look-backs of part minutes, and an empty log."""
    rules = [Row(rule_set="s", position=i, rule=f"r{i}", metric=m, lookback_seconds=span, threshold=t, level="WARNING") for i, (m, span, t) in enumerate(
        [("error_rate_pct", 3600, 50.0), ("server_error_count", 900, 1.0), ("p95_response_ms", 3600, 1e6), ("p95_response_ms", 90, 0.5)])]
    data = [(D.fromisoformat(r[1]), r[2], r[4], r[5]) for r in golden.ROWS]
    expected = []
    for r in rules:
        values, t = [], D(2024, 1, 1)
        while t < D(2024, 1, 3):
            seen = [x for x in data if t - dt.timedelta(seconds=r.lookback_seconds) <= x[0] < t]
            if seen and r.metric == "error_rate_pct":
                values.append(round(100.0 * sum(x[2] >= 400 for x in seen) / len(seen), 2))
            elif seen and r.metric == "server_error_count":
                values.append(float(sum(x[2] >= 500 for x in seen)))
            elif seen:
                values.append(max(round(float(np.percentile([x[3] for x in seen if x[1] == e], 95)), 2) for e in {x[1] for x in seen}))
            t += dt.timedelta(minutes=1)
        fired = sum(v > r.threshold for v in values)
        quiet = min(v for v in values if 100 * sum(x > v for x in values) <= len(values))
        expected.append(("s", r.position, r.rule, r.threshold, len(values), fired, round(100 * fired / len(values) + 1e-9, 2), quiet))
    assert rows(threshold_review(logs, rules)) == expected
    assert rows(threshold_review(logs.limit(0), rules)) == [("s", r.position, r.rule, r.threshold, 0, 0, None, None) for r in rules]
    assert rows(threshold_review(logs, [])) == []


def test_messages_name_their_look_back():
    from reqscope.functions.alert_text import span_text

    assert [span_text(s) for s in (3600, 900, 86400, 7200, 60, 90)] == ["hour", "15 minutes", "day", "2 hours", "minute", "90 seconds"]
