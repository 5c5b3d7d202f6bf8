"""Invariants between reports on generated request logs, and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reqscope.operators import dashboard, reports
from reqscope.plans import reports as report_jobs
from tests import golden
from tests.conftest import frame, rows

START = dt.datetime(2024, 1, 1)

request = st.tuples(
    st.integers(0, 3 * 24 * 3600 - 1),
    st.sampled_from(["/a", "/A", "/a/", "/b ", "/ü", "/c"]),
    st.sampled_from([200, 201, 204, 301, 399, 400, 404, 499, 500, 503, 600]),
    st.integers(-1, 5000),
)


def _logs(spark, items):
    data = [
        (i + 1, (START + dt.timedelta(seconds=s)).isoformat(sep=" "), ep, "GET", status, ms,
         None if status < 400 else "x", None, None)
        for i, (s, ep, status, ms) in enumerate(items)
    ]
    return frame(spark, golden.DDL, data)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(request, min_size=1, max_size=60))
def test_reports_agree(spark, items):
    logs = _logs(spark, items).repartition(3)
    total, errors, _ = rows(reports.overall_error_rate(logs))[0]
    assert total == len(items)
    assert errors == sum(1 for _, _, status, _ in items if status >= 400)
    assert sum(r[2] for r in rows(reports.endpoint_error_rates(logs))) == errors
    daily = rows(reports.daily_trend(logs))
    assert sum(r[1] for r in daily) == total
    assert sum(r[2] + r[3] for r in daily) == errors
    assert sum(r[2] for r in rows(reports.error_breakdown(logs))) == errors
    for _, _, top, p95, p99 in rows(reports.endpoint_latency(logs)):
        assert p95 <= p99 <= top
    stats = rows(dashboard.stats(dashboard.counted(logs)))[0]
    assert stats[0] == total and stats[5] == sum(1 for _, _, status, _ in items if status >= 500)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(request, min_size=1, max_size=40), st.integers(1, 7))
def test_partitioning_does_not_change_results(spark, items, parts):
    logs = _logs(spark, items)
    for fn in (reports.endpoint_latency, reports.hourly_error_spikes, reports.slowest_requests, reports.error_breakdown):
        assert rows(fn(logs)) == rows(fn(logs.repartition(parts)))


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", [
    "overall_error_rate", "endpoint_error_rates", "endpoint_latency", "hourly_error_spikes", "recent_failures",
    "daily_trend", "slowest_requests", "error_breakdown", "hourly_endpoint_latency",
])
def test_report_plans_stay_in_the_jvm_and_prune_columns(spark, sf001, name):
    plan = _plan(getattr(report_jobs, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    read_schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "user_id" not in read_schema and "ip_address" not in read_schema


def test_look_back_reaches_the_scan(spark, sf001):
    plan = _plan(report_jobs.recent_failures(spark, sf001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(timestamp" in plan


def test_slowest_requests_limits_each_group_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(report_jobs.slowest_requests(spark, sf001))
