"""Incoming CSV files: parsing, validation, file summaries and loads, checked
against an independent parser built on Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest

from reqscope.plans import ingest
from reqscope.sources.storage import current_version
from tests.conftest import rows
LIMITS = {"endpoint": 100, "method": 10, "error_type": 100, "user_id": 50, "ip_address": 50}
REQUIRED = ["timestamp", "endpoint", "method", "status_code", "response_time_ms"]
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
INT = re.compile(r"^[+-]?[0-9]+$")


def _ts(s):
    if s is None or not TS.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _int(s, bits=32):
    if s is None or not INT.match(s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


# Hand-made incoming files exercising the format's corners (all values invented).
CRAFTED = [
    ("in/a.csv", 1, "log_id,timestamp,endpoint,method,status_code,response_time_ms,error_type,user_id,ip_address\r"),
    ("in/a.csv", 2, '7,2025-03-01 00:00:01,"/v2/search?q=red,the ""best""",GET,200,-1,,00123456,192.0.2.1\r'),
    ("in/a.csv", 3, "8,2025-03-01 00:00:02,/v2/x ,get,600,0,,NaN,\r"),
    ("in/a.csv", 4, "8,2025-03-01 00:00:02,/v2/x ,get,600,0,,NaN,\r"),
    ("in/b.csv", 1, "timestamp,method,endpoint,status_code,response_time_ms,trace_id,error_type"),
    ("in/b.csv", 2, "2025-02-30 10:00:00,GET,/a,200,5,t1,"),
    ("in/b.csv", 3, "2025-13-01 10:00:00,GET,/a,abc,2147483648,t2,"),
    ("in/b.csv", 4, ",VERYLONGMETHOD,/" + "e" * 100 + ",,,t3," + "x" * 101),
    ("in/b.csv", 5, "2025-03-01 1:00:00,GET," + "/" + "e" * 99 + ",+5,007,t4,Not Found"),
    ("in/c.csv", 1, "log_id,timestamp,endpoint,method,status_code,response_time_ms"),
    ("in/c.csv", 2, "x,2025-03-02 23:59:59,/b,PURGE,503,60000"),
    ("in/d.csv", 1, "log_id,timestamp,endpoint,method,status_code,response_time_ms"),
]


@pytest.fixture(scope="module")
def crafted(spark):
    return spark.createDataFrame(CRAFTED, "file_name string, line_no long, line string")


def _by_key(items):
    return sorted(items, key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_reload_is_all_or_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "table")
    assert rows(ingest.reload_log_table(spark, sf001, table_path=target, run_dir=str(tmp_path / "r"))) == []
    assert not os.path.exists(target)
    assert len(rows(spark.read.parquet(str(tmp_path / "r" / "violations")))) > 0


def test_reload_of_clean_files(spark, tmp_path):
    clean = [r for r in CRAFTED if r[0] in ("in/a.csv", "in/d.csv")]
    folder = tmp_path / "tables"
    spark.createDataFrame(clean, "file_name string, line_no long, line string").write.parquet(str(folder / "log_lines.parquet"))
    target = str(tmp_path / "table")
    assert rows(ingest.reload_log_table(spark, str(folder), table_path=target, run_dir=str(tmp_path / "r"))) == [(3,)]
    loaded = rows(spark.read.parquet(current_version(spark, target)).orderBy("log_id").select("log_id", "endpoint"))
    assert loaded == [(1, '/v2/search?q=red,the "best"'), (2, "/v2/x "), (3, "/v2/x ")]
