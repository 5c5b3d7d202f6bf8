"""Dashboard panels: golden answers, empty ranges, per-view stats against a
brute-force join, and agreement with the DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reqscope.operators import dashboard
from reqscope.plans import dashboard as dashboard_jobs
from reqscope.plans.defaults import AS_OF, RANGE_END, RANGE_START
from reqscope.sqltext import sql_text
from tests import golden
from tests.conftest import duck, frame, rows

D = dt.datetime
START, END = "2023-12-03 12:00:00", golden.AS_OF


@pytest.fixture(scope="module")
def logs(spark):
    return frame(spark, golden.DDL, golden.ROWS)


def test_stats(logs):
    assert rows(dashboard.panel_error_rate(logs, START, END)) == [(63.64, "red")]
    assert rows(dashboard.panel_total_requests(logs, START, END)) == [(11,)]
    assert rows(dashboard.panel_avg_latency(logs, START, END)) == [(570.0, "yellow")]
    assert rows(dashboard.panel_server_errors(logs, START, END)) == [(3, "green")]


def test_empty_range(logs):
    s, e = "2030-01-01 00:00:00", "2030-01-02 00:00:00"
    assert rows(dashboard.panel_error_rate(logs, s, e)) == [(None, None)]
    assert rows(dashboard.panel_total_requests(logs, s, e)) == [(0,)]
    assert rows(dashboard.panel_avg_latency(logs, s, e)) == [(None, None)]
    assert rows(dashboard.panel_server_errors(logs, s, e)) == [(0, "green")]
    assert rows(dashboard.panel_hourly_error_rate(logs, s, e)) == []
    # An inverted range holds nothing either.
    assert rows(dashboard.panel_total_requests(logs, END, START)) == [(0,)]


def test_series_and_tables(logs):
    assert [r[1] for r in rows(dashboard.panel_hourly_error_rate(logs, START, END))] == [100.0, 100.0, 0.0, 0.0, 100.0, 60.0, 100.0]
    assert rows(dashboard.panel_endpoint_latency(logs, START, END)) == [
        ("/b", 730.0, "yellow"), ("/a", 650.0, "yellow"), ("/c", 13.0, "green")
    ]
    assert [(r[1], r[2], r[3]) for r in rows(dashboard.panel_error_types(logs, START, END))] == [
        (404, 2, 28.57), (500, 2, 28.57), (400, 1, 14.29), (499, 1, 14.29), (503, 1, 14.29)
    ]
    assert rows(dashboard.panel_daily_traffic(logs, START, END)) == [
        (dt.date(2024, 1, 1), 3, 0, 2), (dt.date(2024, 1, 2), 8, 3, 2)
    ]


def test_panels_per_view_matches_brute_force(spark, logs):
    views_data = [
        (1, "2024-01-02 12:00:00", START, END),                      # the golden range
        (2, "2024-01-02 12:00:00", "2024-01-02 11:44:59", "2024-01-02 11:45:00"),  # two seconds
        (3, "2024-01-02 12:00:00", "2024-01-02 11:00:00", "2024-01-02 11:00:00"),  # start = end on a row
        (4, "2024-01-02 12:00:00", "2024-01-02 12:00:00", "2024-01-01 12:00:00"),  # inverted
        (5, "2024-01-02 12:00:00", "2024-01-01 11:59:59.5", "2024-01-02 11:30:00.25"),  # fractional edges
        (6, "2024-01-02 12:00:00", "2025-01-01 00:00:00", "2025-01-02 00:00:00"),  # no rows
        (7, "2024-01-02 12:00:00", "2024-01-02 11:44:30", "2024-01-02 11:44:59.9"),  # one partial minute
    ]
    views = frame(spark, "view_id long, opened_at string, range_start string, range_end string", views_data)
    got = rows(dashboard.panels_per_view(logs, views))
    parse = lambda s: dt.datetime.fromisoformat(s)
    expected = []
    for vid, _, s, e in views_data:
        sel = [r for r in golden.ROWS if parse(s) <= parse(r[1]) <= parse(e)]
        n = len(sel)
        err = sum(1 for r in sel if r[4] >= 400)
        lat = sum(r[5] for r in sel)
        rate = None if n == 0 else float((20000 * err + n) // (2 * n)) / 100
        avg = None if n == 0 else float((2 * lat + n) // (2 * n))
        expected.append((vid, n, rate, avg, sum(1 for r in sel if r[4] >= 500)))
    assert got == expected


SQL_OPERATORS = [
    "panel_error_rate",
    "panel_total_requests",
    "panel_avg_latency",
    "panel_server_errors",
    "panel_hourly_error_rate",
    "panel_endpoint_latency",
    "panel_error_types",
    "panel_daily_traffic",
    "panels_per_dashboard_view",
]


@pytest.mark.parametrize("name", SQL_OPERATORS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    got = rows(getattr(dashboard_jobs, name)(spark, tables))
    sql = sql_text(dashboard.__file__, name, start=RANGE_START, end=RANGE_END, as_of=AS_OF)
    assert got == [tuple(r) for r in duck(tables).execute(sql).fetchall()]


def test_refresh_dashboard_writes_every_panel(spark, sf001, tmp_path):
    out = str(tmp_path / "dash")
    got = rows(dashboard_jobs.refresh_dashboard(spark, sf001, out_dir=out))
    sql = sql_text(dashboard_jobs.__file__, "refresh_dashboard", start=RANGE_START, end=RANGE_END)
    assert got == [tuple(r) for r in duck(sf001).execute(sql).fetchall()]
    for name in dashboard_jobs.PANEL_DATASETS:
        assert os.path.isdir(os.path.join(out, name))
    hourly = rows(spark.read.parquet(os.path.join(out, "hourly_error_rate")).orderBy("time"))
    assert hourly == rows(dashboard_jobs.panel_hourly_error_rate(spark, sf001))
    types = rows(spark.read.parquet(os.path.join(out, "error_types")).orderBy("occurrences", "status_code", "error_type"))
    assert sorted(types, key=str) == sorted(rows(dashboard_jobs.panel_error_types(spark, sf001)), key=str)


def test_rollup_backfill(spark, sf001, tmp_path):
    out = str(tmp_path / "rollup")
    got = sorted(rows(dashboard_jobs.rollup_backfill_hourly(spark, sf001, out_dir=out)), key=str)
    sql = sql_text(dashboard_jobs.__file__, "rollup_backfill_hourly")
    assert got == sorted([tuple(r) for r in duck(sf001).execute(sql).fetchall()], key=str)
    assert any(p.startswith("bucket_date=") for p in os.listdir(out))


def test_tail_latency_of_ranges_needs_only_counts_for_whole_hours(spark, logs, tmp_path):
    from reqscope.operators import latency_counts

    counts = latency_counts.hourly_latency_counts(logs)
    views = frame(spark, "view_id long, range_start string, range_end string", [
        (1, "2024-01-01 00:00:00", "2024-01-02 23:59:59"), (2, "2024-01-02 00:00:00", "2024-01-01 00:00:00"),
        (3, "2024-01-02 11:30:00", "2024-01-02 11:45:00"), (4, "2024-01-01 10:59:59", "2024-01-02 12:00:00")])
    found = sorted(rows(latency_counts.tail_latency_by_view(logs, counts, views)))
    expected = []
    for view_id, start, end in rows(views):
        within = logs.where(F.col("timestamp").between(F.lit(start), F.lit(end)))
        raw = within.groupBy("endpoint").agg(F.count("*"), *(F.round(F.percentile("response_time_ms", p), 2) for p in (0.95, 0.99)))
        expected += [(view_id, *r) for r in rows(raw)]
    assert found == sorted(expected)


def test_overlapping_ranges_do_not_copy_latency_counts(spark, monkeypatch):
    from reqscope.operators import latency_counts

    monkeypatch.setattr(latency_counts, "ANSWERED_AT_ONCE", 3)
    logs = frame(spark, "timestamp string, endpoint string, response_time_ms int", [
        (f"2024-01-01 {h:02}:30:00", e, 10 * h - 5) for h in range(24) for e in ("/a", "/b", "/c")])
    views = frame(spark, "view_id long, range_start string, range_end string", [
        (v, "2024-01-01 00:00:00", f"2024-01-01 {v:02}:59:59") for v in range(24)])
    found = latency_counts.tail_latency_by_view(logs, latency_counts.hourly_latency_counts(logs), views)
    assert "Generate explode(sequence" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(rows(found)) == [
        (v, e, v + 1, round(9.5 * v - 5, 2), round(9.9 * v - 5, 2)) for v in range(24) for e in ("/a", "/b", "/c")]


def test_tail_latency_per_view_equals_its_sql(spark, odd):
    found = sorted(rows(dashboard_jobs.tail_latency_per_dashboard_view(spark, odd)))
    assert found == sorted(duck(odd).execute(sql_text(dashboard.__file__, "tail_latency_per_dashboard_view")).fetchall())
