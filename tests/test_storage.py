"""Stored-table jobs: range scans, day-partitioned re-layout, dense renumbering
and CSV export with a round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reqscope.plans import storage
from reqscope.plans.defaults import RANGE_END, RANGE_START
from reqscope.sources.csv_export import CSV_WRITE_OPTIONS
from reqscope.sources.storage import current_version, write_day_partitioned
from reqscope.sqltext import sql_text
from tests import golden
from tests.conftest import duck, frame, rows


def _sql(tables, name):
    return [tuple(r) for r in duck(tables).execute(sql_text(storage.__file__, name, start=RANGE_START, end=RANGE_END)).fetchall()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scan_log_range(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert sorted(rows(storage.scan_log_range(spark, tables)), key=str) == sorted(_sql(tables, "scan_log_range"), key=str)


def test_scan_pushes_the_time_bounds_to_parquet(spark, sf001):
    plan = storage.scan_log_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(timestamp" in plan and "LessThanOrEqual(timestamp" in plan


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_renumber_log_ids(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert rows(storage.renumber_log_ids(spark, tables).orderBy("log_id")) == _sql(tables, "renumber_log_ids")


def test_cluster_log_table(spark, sf001, tmp_path):
    target = str(tmp_path / "clustered")
    got = rows(storage.cluster_log_table(spark, sf001, table_path=target))
    assert sorted(got, key=str) == sorted(_sql(sf001, "cluster_log_table"), key=str)
    version = current_version(spark, target)
    days = sorted(p for p in os.listdir(version) if p.startswith("log_date="))
    assert days and len(days) == len({r[-1] for r in got})
    # Within a day folder, files hold rows in time order.
    day_dir = os.path.join(version, days[3])
    for part in (p for p in os.listdir(day_dir) if p.endswith(".parquet")):
        times = [r[0] for r in spark.read.parquet(os.path.join(day_dir, part)).select("timestamp").collect()]
        assert times == sorted(times)
    # A range scan of the clustered table prunes day partitions.
    from reqscope.sources.tables import read_request_log, time_range

    scan = time_range(read_request_log(spark, target), RANGE_START, RANGE_END)
    assert "PartitionFilters: [isnotnull(log_date" in scan._jdf.queryExecution().executedPlan().toString()
    assert scan.count() == len(_sql(sf001, "scan_log_range"))


def test_export_sorts_once(spark, sf001, tmp_path):
    plan = storage.export_logs_csv(spark, sf001, out_dir=str(tmp_path / "csv"))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and "Scan ExistingRDD" in plan


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_logs_csv_lines_and_round_trip(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    out = str(tmp_path / "csv")
    got = rows(storage.export_logs_csv(spark, tables, out_dir=out))
    assert got == _sql(tables, "export_logs_csv")
    parts = sorted(p for p in os.listdir(out) if p.endswith(".csv"))
    text_lines = []
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8", newline="") as fh:
            content = fh.read().split("\n")
        assert content[0] == "log_id,timestamp,endpoint,method,status_code,response_time_ms,error_type,user_id,ip_address"
        text_lines += [line for line in content[1:] if line]
    assert len(text_lines) == len(got)
    reader = spark.read.schema(
        "log_id long, timestamp timestamp_ntz, endpoint string, method string, status_code int, "
        "response_time_ms int, error_type string, user_id string, ip_address string"
    )
    for k, v in CSV_WRITE_OPTIONS.items():
        reader = reader.option(k, v)
    back = reader.csv(out)
    original = spark.read.parquet(os.path.join(tables, "request_log.parquet")).withColumn(
        "timestamp", F.date_trunc("second", F.col("timestamp")).cast("timestamp_ntz")
    )
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_a_stopped_replacement_leaves_the_old_table(spark, tmp_path, monkeypatch):
    from reqscope.sources import storage as files
    from reqscope.sources.tables import read_request_log

    target = str(tmp_path / "table")
    logs = frame(spark, golden.DDL, golden.ROWS).withColumn("log_date", F.to_date("timestamp"))
    logs.drop("log_date").write.parquet(target)
    assert read_request_log(spark, target).count() == len(golden.ROWS)

    def stop(*_):
        raise KeyboardInterrupt

    for expected in (len(golden.ROWS), 3):
        with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
            stopped.setattr(files, "publish_version", stop)
            write_day_partitioned(logs.limit(5), target, ["log_id"])
        assert read_request_log(spark, target).count() == expected
        assert write_day_partitioned(logs.limit(3), target, ["log_id"]) == 3
        assert read_request_log(spark, target).count() == 3
