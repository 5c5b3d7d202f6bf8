"""Exporting the request table as CSV text.

The export is headed, ordered by time then id, with whole-second times and
NULL as an empty field; a field holding a comma or double quote is quoted with
inner quotes doubled, and text is otherwise written unchanged (no trimming).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqscope.schema import REQUEST_COLUMNS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def csv_field(value: Column) -> Column:
    """One field as CSV text: NULL empty, quoted when it holds a comma or quote."""
    text = value.cast("string")
    needs_quotes = text.contains(",") | text.contains('"')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_line(logs: DataFrame) -> Column:
    """The CSV text of a row of the request table."""
    fields = []
    for c in REQUEST_COLUMNS:
        if c == "timestamp":
            fields.append(F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss"))
        else:
            fields.append(csv_field(F.col(c)))
    return F.concat_ws(",", *fields)


def write_csv(logs: DataFrame, path: str) -> None:
    """Write the table as headed CSV part files, rows in the order of ``logs``.

    Part files are named in partition order, so reading the files of sorted rows
    in name order gives the rows in that order. Each file starts with the header line.
    """
    writer = logs.select(*REQUEST_COLUMNS).write.mode("error")
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
