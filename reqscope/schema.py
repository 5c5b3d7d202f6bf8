"""Schemas and limits of the request log and the incoming CSV files."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the stored request table, in table order.
REQUEST_COLUMNS = [
    "log_id",
    "timestamp",
    "endpoint",
    "method",
    "status_code",
    "response_time_ms",
    "error_type",
    "user_id",
    "ip_address",
]

REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("timestamp", T.TimestampNTZType(), False),
        T.StructField("endpoint", T.StringType(), False),
        T.StructField("method", T.StringType(), False),
        T.StructField("status_code", T.IntegerType(), False),
        T.StructField("response_time_ms", T.IntegerType(), False),
        T.StructField("error_type", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("ip_address", T.StringType(), True),
    ]
)

# Incoming CSV files arrive as lines: file name, 1-based line number, text.
LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Fields every data row must carry.
REQUIRED_FIELDS = ["timestamp", "endpoint", "method", "status_code", "response_time_ms"]

# Longest allowed text per field, in characters (the stored column widths).
MAX_LENGTHS = {
    "endpoint": 100,
    "method": 10,
    "error_type": 100,
    "user_id": 50,
    "ip_address": 50,
}

# Fields that must parse as base-10 32-bit integers.
INTEGER_FIELDS = ["status_code", "response_time_ms"]

# Text fields whose empty value is stored as NULL.
OPTIONAL_TEXT_FIELDS = ["error_type", "user_id", "ip_address"]

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
