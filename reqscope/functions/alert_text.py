"""Levels, rule names and message text of the alert rules.

The error-rate rule rounds its percentage as Python's ``round`` rounds a
float: the double ``100 * errors / total`` rounded to two decimals on its exact
binary value, exact ties to even (41/800 = 5.125 gives 5.12). Reports instead
round the exact ratio half away from zero (5.13). ``format_number`` does exactly that; ``bround`` does not, because it
rounds the shortest decimal text of the double. The printed rate is the
shortest decimal that reads back as that double, with at least one digit after
the point (50.0, 71.43).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRITICAL = "\U0001F6A8 CRITICAL"
WARNING = "⚠️ WARNING"

HIGH_ERROR_RATE = "High Error Rate"
HIGH_P95 = "High P95 Response Time"
SERVER_ERROR_SPIKE = "Server Error Spike"

LEVELS = {"CRITICAL": CRITICAL, "WARNING": WARNING}


def level_text(level: Column | str) -> Column:
    """Display text of a configured level name (CRITICAL or WARNING)."""
    c = F.col(level) if isinstance(level, str) else level
    return (
        F.when(c == "CRITICAL", F.lit(CRITICAL))
        .when(c == "WARNING", F.lit(WARNING))
        .otherwise(c)
    )


def _two_decimals_text(x: Column) -> Column:
    return F.regexp_replace(F.format_number(x, 2), ",", "")


def float_round2(x: Column) -> Column:
    """Round a double to 2 decimals on its exact binary value, ties to even."""
    return _two_decimals_text(x).cast("double")


def short_decimal_text(x: Column) -> Column:
    """Text of a double already rounded to 2 decimals: '50.0', '5.1', '71.43'."""
    return F.regexp_replace(_two_decimals_text(x), "(\\.[0-9])0$", "$1")


def span_text(seconds: int) -> str:
    """A look-back in words: 'hour', '15 minutes', '2 days', '90 seconds'."""
    for size, unit in ((86400, "day"), (3600, "hour"), (60, "minute"), (1, "second")):
        if seconds % size == 0:
            return unit if seconds == size else f"{seconds // size} {unit}s"


def error_rate_message(rate: Column, errors: Column, total: Column, threshold: float, lookback_seconds: int = 3600) -> Column:
    """'Error rate is {rate}% in the last hour ({errors}/{total} requests). Threshold: {threshold}%'."""
    return F.concat(
        F.lit("Error rate is "),
        short_decimal_text(rate),
        F.lit(f"% in the last {span_text(lookback_seconds)} ("),
        errors.cast("string"),
        F.lit("/"),
        total.cast("string"),
        F.lit(f" requests). Threshold: {threshold}%"),
    )


def endpoint_item(endpoint: Column, p95: Column) -> Column:
    """'{endpoint} ({p95 truncated}ms)'."""
    return F.concat(endpoint, F.lit(" ("), p95.cast("long").cast("string"), F.lit("ms)"))


def p95_message_prefix(threshold: float) -> str:
    """'Slow endpoints detected (P95 > {threshold}ms): '."""
    return f"Slow endpoints detected (P95 > {threshold}ms): "


def server_errors_message(count: Column, threshold: float, lookback_seconds: int = 900) -> Column:
    """'{count} server errors (5xx) detected in the last 15 minutes. Threshold: {threshold}'."""
    return F.concat(
        count.cast("string"),
        F.lit(f" server errors (5xx) detected in the last {span_text(lookback_seconds)}. Threshold: {threshold}"),
    )


def ordered_endpoint_list(p95: Column, endpoint: Column, keep: Column | None = None) -> Column:
    """Aggregate: '{endpoint} ({p95}ms)' items, p95 descending then endpoint, joined by ', '.

    Only rows where ``keep`` holds are listed. Sorting an array of
    (-p95, endpoint, text) structs orders by the first fields; endpoints compare
    by code point, as Spark compares strings bytewise.
    """
    item = F.struct((-p95).alias("k"), endpoint.alias("e"), endpoint_item(endpoint, p95).alias("t"))
    items = F.collect_list(item if keep is None else F.when(keep, item))
    return F.array_join(F.transform(F.array_sort(items), lambda s: s["t"]), ", ")
