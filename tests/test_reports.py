"""Reports: hand-worked answers on the golden rows, edge cases, and agreement
with the DuckDB SQL on the generated tables (including the dirty copy)."""

from __future__ import annotations

import datetime as dt

import pytest

from reqscope.operators import reports
from reqscope.plans import reports as report_jobs
from reqscope.plans.defaults import AS_OF
from reqscope.sqltext import sql_text
from tests import golden
from tests.conftest import duck, frame, rows

D = dt.datetime


@pytest.fixture(scope="module")
def logs(spark):
    return frame(spark, golden.DDL, golden.ROWS)


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, golden.DDL, [])


def test_overall_error_rate(logs, empty):
    assert rows(reports.overall_error_rate(logs)) == [(12, 8, 66.67)]
    assert rows(reports.overall_error_rate(empty)) == [(0, None, None)]


def test_endpoint_error_rates(logs):
    assert rows(reports.endpoint_error_rates(logs)) == [("/b", 6, 5, 83.33), ("/a", 4, 3, 75.0)]


def test_endpoint_latency(logs):
    assert rows(reports.endpoint_latency(logs)) == [
        ("/a", 650.0, 2000, 1745.0, 1949.0),
        ("/b", 858.3, 1500, 1350.0, 1470.0),
        ("/c", 12.5, 15, 14.75, 14.95),
    ]


def test_hourly_error_spikes(logs, spark):
    assert rows(reports.hourly_error_spikes(logs)) == [(D(2024, 1, 2, 11), 5, 3, 60.0, 1.1, "⚠️  WARNING")]
    # Three hours with 0, 1 and 2 errors: mean + sigma is exactly 2, so nothing.
    three = frame(spark, golden.DDL, [
        (1, "2024-01-01 00:00:00", "/a", "GET", 200, 1, None, None, None),
        (2, "2024-01-01 01:00:00", "/a", "GET", 500, 1, None, None, None),
        (3, "2024-01-01 02:00:00", "/a", "GET", 500, 1, None, None, None),
        (4, "2024-01-01 02:10:00", "/a", "GET", 500, 1, None, None, None),
    ])
    assert rows(reports.hourly_error_spikes(three)) == []
    # One hour only: the sample deviation is undefined, so no rows.
    one = frame(spark, golden.DDL, [(1, "2024-01-01 00:00:00", "/a", "GET", 500, 1, None, None, None)])
    assert rows(reports.hourly_error_spikes(one)) == []


def test_spike_and_warning_labels(spark):
    data, i = [], 0
    for h, errors in enumerate([0] * 8 + [6, 10]):
        for e in range(max(errors, 1)):
            i += 1
            status = 500 if e < errors else 200
            data.append((i, f"2024-01-01 {h:02d}:00:{e:02d}", "/a", "GET", status, 1, None, None, None))
    out = rows(reports.hourly_error_spikes(frame(spark, golden.DDL, data)))
    assert [(r[2], r[5]) for r in out] == [(10, "\U0001F6A8 SPIKE"), (6, "⚠️  WARNING")]


def test_recent_failures(logs):
    got = [(r[0], r[1], r[2], r[4]) for r in rows(reports.recent_failures(logs, golden.AS_OF))]
    assert got == [("/b", "POST", 500, 3), ("/a", "GET", 404, 2), ("/b", "DELETE", 499, 1), ("/b", "POST", 503, 1)]


def test_daily_trend(logs):
    assert rows(reports.daily_trend(logs)) == [
        (dt.date(2024, 1, 1), 3, 0, 2, 103.3),
        (dt.date(2024, 1, 2), 9, 4, 2, 829.4),
    ]


def test_slowest_requests(logs):
    assert [r[0] for r in rows(reports.slowest_requests(logs))] == [7, 6, 2, 12, 5, 8, 4, 3]


def test_error_breakdown(logs):
    got = [(r[0], r[1], r[2], r[3]) for r in rows(reports.error_breakdown(logs))]
    assert got == [
        ("Internal Server Error", 500, 3, 37.5),
        ("Not Found", 404, 2, 25.0),
        ("Bad Request", 400, 1, 12.5),
        (None, 499, 1, 12.5),
        ("Service Unavailable", 503, 1, 12.5),
    ]


def test_rounding_is_half_away_from_zero_on_exact_ratio(spark):
    from pyspark.sql import functions as F

    from reqscope.functions.metrics import percent, round_ratio

    df = spark.createDataFrame([(1, 8), (41, 800), (1001, 20000), (-5, 2), (-1, 4), (0, 0), (None, 3)], "n long, d long")
    out = rows(df.select(percent(F.col("n"), F.col("d")), round_ratio(F.col("n"), F.col("d"), 0)))
    assert out == [(12.5, 0.0), (5.13, 0.0), (5.01, 0.0), (-250.0, -3.0), (-25.0, -0.0), (None, None), (None, None)]


def test_label_error_types(logs):
    labels = {r[0]: r[2] for r in rows(reports.label_error_types(logs))}
    assert labels[1] == "Bad Request" and labels[5] == "Internal Server Error" and labels[11] is None and labels[4] is None


SQL_CHECKED = [
    "overall_error_rate",
    "endpoint_error_rates",
    "endpoint_latency",
    "hourly_error_spikes",
    "recent_failures",
    "daily_trend",
    "slowest_requests",
    "error_breakdown",
    "hourly_endpoint_latency",
    "daily_endpoint_error_rates",
    "hourly_error_spikes_by_endpoint",
    "label_error_types",
]


def _rank_ok(values, p, answer):
    import math

    n = len(values)
    target = math.ceil(p * n)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == answer]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_percentiles_within_rank_error(spark, sf001):
    from collections import defaultdict

    from reqscope.sources.tables import request_log

    logs = request_log(spark, sf001)
    groups = defaultdict(list)
    for e, v in logs.select("endpoint", "response_time_ms").collect():
        groups[e].append(v)
    out = rows(reports.approx_endpoint_latency(logs))
    assert len(out) == len(groups)
    for endpoint, n, p95, p99 in out:
        assert n == len(groups[endpoint])
        assert _rank_ok(groups[endpoint], 0.95, p95) and _rank_ok(groups[endpoint], 0.99, p99)
        assert p95 <= p99


def test_approx_hourly_percentile_within_rank_error(spark, sf001):
    from collections import defaultdict

    from reqscope.sources.tables import request_log

    logs = request_log(spark, sf001)
    groups = defaultdict(list)
    for time, endpoint, latency in logs.select("timestamp", "endpoint", "response_time_ms").collect():
        groups[time.replace(minute=0, second=0, microsecond=0), endpoint].append(latency)
    out = rows(reports.approx_hourly_endpoint_p95(logs))
    assert len(out) == len(groups)
    for hour, endpoint, n, p95 in out:
        assert n == len(groups[hour, endpoint])
        assert _rank_ok(groups[hour, endpoint], 0.95, p95)


def test_normalized_endpoint(spark):
    from pyspark.sql import functions as F

    from reqscope.functions.labels import normalized_endpoint

    cases = [
        ("/V2/Orders/123/", "/v2/orders/{id}"),
        ("/v2/search?q=red,the \"best\"", "/v2/search"),
        ("/", "/"),
        ("/a/1/2/3", "/a/{id}/{id}/{id}"),
        ("/v2/carts ", "/v2/carts"),
        ("/v2/orders/{id}/history", "/v2/orders/{id}/history"),
        ("/v2/x1/9a", "/v2/x1/9a"),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "endpoint string")
    assert [r[0] for r in df.select(normalized_endpoint("endpoint")).collect()] == [b for _, b in cases]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_normalized_endpoint_error_rates_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = rows(report_jobs.normalized_endpoint_error_rates(spark, tables))
    sql = sql_text(reports.__file__, "normalized_endpoint_error_rates")
    assert got == [tuple(r) for r in duck(tables).execute(sql).fetchall()]
