"""Operators on inputs with no rows return empty or neutral results, not errors."""

from __future__ import annotations

import pytest

from reqscope.operators import dashboard, ids, reports
from tests import golden
from tests.conftest import frame, rows


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, golden.DDL, [])


@pytest.mark.parametrize("fn", [
    reports.endpoint_error_rates, reports.endpoint_latency, reports.hourly_error_spikes, reports.daily_trend,
    reports.slowest_requests, reports.error_breakdown, reports.hourly_endpoint_latency,
    reports.hourly_error_spikes_by_endpoint, reports.approx_endpoint_latency, reports.normalized_endpoint_error_rates,
])
def test_reports(empty, fn):
    assert rows(fn(empty)) == []


def test_dashboard(spark, empty):
    views = frame(spark, "view_id long, opened_at string, range_start string, range_end string",
                  [(1, "2024-01-02 12:00:00", "2024-01-01 00:00:00", "2024-01-02 00:00:00")])
    assert rows(dashboard.panels_per_view(empty, views)) == [(1, 0, None, None, 0)]
    assert rows(dashboard.stats(dashboard.counted(empty))) == [(0, None, None, None, None, 0, "green")]
