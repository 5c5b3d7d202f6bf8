"""Incidents, weekly changes, visits, repeated requests and the published report set:
hand-worked answers, and agreement with the DuckDB SQL on the generated tables."""

from __future__ import annotations

import datetime as dt

import pytest

from reqscope.operators import activity, sizing, traffic
from reqscope.plans import reports as jobs
from reqscope.plans import storage
from reqscope.plans.defaults import AS_OF
from reqscope.sqltext import sql_text
from tests import golden
from tests.conftest import duck, frame, rows

D = dt.datetime
JOBS = {
    "error_incident_report": jobs.error_incident_report,
    "weekly_endpoint_changes": jobs.weekly_endpoint_changes,
    "user_sessions": jobs.user_sessions,
    "remove_repeated_requests": storage.remove_repeated_requests,
    "recovery_after_errors": jobs.recovery_after_errors,
    "peak_concurrent_requests": jobs.peak_concurrent_requests,
    "suspicious_clients": jobs.suspicious_clients,
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    result = JOBS[name](spark, tables)
    expected = duck(tables).execute(sql_text(activity.__file__, name, as_of=AS_OF))
    assert result.columns == [c[0] for c in expected.description]
    assert sorted(rows(result), key=str) == sorted(expected.fetchall(), key=str)


def _log(i: int, time: str, endpoint: str = "/a", status: int = 200, user: str | None = "u") -> tuple:
    return (i, f"2024-01-01 {time}", endpoint, "GET", status, 10, None, user, None)


def test_sessions_join_over_hours_and_split_after_the_gap(spark):
    logs = frame(spark, golden.DDL, [
        _log(1, "09:50:00"), _log(2, "10:20:00", "/b"), _log(4, "10:50:00", status=500), _log(3, "10:50:00"),
        _log(5, "11:20:01"), _log(6, "12:00:00", user=""), _log(7, "12:00:00", user="NaN"), _log(8, "12:00:00", user=None),
    ])
    assert sorted(rows(activity.user_sessions(logs))) == [
        ("u", D(2024, 1, 1, 9, 50), D(2024, 1, 1, 10, 50), 4, 1, 2, True),
        ("u", D(2024, 1, 1, 11, 20, 1), D(2024, 1, 1, 11, 20, 1), 1, 0, 1, False),
    ]


def test_incident_joins_neighbouring_hours(spark):
    quiet = [_log(h, f"{h:02}:00:00") for h in range(20)]
    loud = [_log(100 + i, f"{20 + i % 2}:30:00", "/b" if i % 4 < 2 else "/a", 500, "NaN" if i < 8 else "u") for i in range(20)]
    assert rows(activity.error_incident_report(frame(spark, golden.DDL, quiet + loud))) == [
        (D(2024, 1, 1, 20), D(2024, 1, 1, 22), 2, 20, 20, 100.0, 1, "/a", 10)
    ]


def test_requests_in_flight_touch_without_overlapping(spark):
    def busy(log_id, time, latency):
        return log_id, f"2024-01-01 {time}", "/a", "GET", 200, latency, None, None, None

    logs = frame(spark, golden.DDL, [
        busy(1, "10:00:00", 1000), busy(2, "10:00:01", 1000), busy(3, "10:59:59", 3_602_000), busy(4, "10:30:00", 0), busy(5, "10:30:00", -1), busy(6, "11:00:00", 500)])
    assert sorted(rows(traffic.peak_concurrent_requests(logs))) == [
        (D(2024, 1, 1, 10), 1, D(2024, 1, 1, 10), 3 / 3600), (D(2024, 1, 1, 11), 2, D(2024, 1, 1, 11), 3600.5 / 3600), (D(2024, 1, 1, 12), 1, D(2024, 1, 1, 12), 1 / 3600)]


def test_retries_are_counted_until_the_limit(spark):
    logs = frame(spark, golden.DDL, [
        _log(1, "10:00:00", status=500), _log(2, "10:10:00", status=500), _log(3, "10:30:00"), _log(4, "10:40:01", status=500), _log(5, "11:10:02"),
        _log(6, "12:00:00", status=404), _log(7, "12:00:00", status=404)])
    assert [r[1:] for r in rows(traffic.recovery_after_errors(logs))] == [(5, 2, 1, 2, 1, 1500.0)]


def test_empty_table(spark):
    empty = frame(spark, golden.DDL, [])
    assert rows(activity.error_incident_report(empty)) == rows(activity.user_sessions(empty)) == []
    assert rows(activity.weekly_endpoint_changes(empty, AS_OF)) == rows(activity.without_repeated_requests(empty)) == []


def test_cleaned_table_has_no_repeats_left(spark, odd):
    once = storage.remove_repeated_requests(spark, odd)
    again = activity.without_repeated_requests(once)
    assert again.count() == once.count() and again.where("copies > 1").isEmpty()


def test_published_reports_equal_the_single_ones(spark, sf001, tmp_path):
    listed = rows(jobs.publish_reports(spark, sf001, out_dir=str(tmp_path / "reports")))
    assert [r[0] for r in listed] == list(range(1, 9))
    for _, name, count in listed:
        single = rows(getattr(jobs, name)(spark, sf001))
        assert count == len(single)
        assert sorted(rows(spark.read.parquet(str(tmp_path / "reports" / name))), key=str) == sorted(single, key=str)


def test_repeated_requests_are_grouped_in_parts_of_bounded_size(spark, sf0001, monkeypatch):
    logs = spark.read.parquet(f"{sf0001}/request_log.parquet")
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    found = activity.without_repeated_requests(logs)
    assert found.rdd.getNumPartitions() >= logs.count() / 100
    # Grouping starts only once the rows are dealt out.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]
