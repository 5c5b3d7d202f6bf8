"""Status classes, exact rounding and time buckets.

An *error* is a status of 400 or more, a *client error* 400 to 499 and a
*server error* 500 or more, with no upper limit (so 600 is a server error).

Rates and means are rounded half away from zero on the exact ratio. Doing that
on doubles goes wrong on ties (a ratio such as 1/8 = 12.5% is exact, but many
decimal ties are not representable), so :func:`round_ratio` works on integers
in decimal(38,0) arithmetic and only converts the final, already rounded value
to a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_MIN_STATUS = 400
SERVER_ERROR_MIN_STATUS = 500

_WIDE = "decimal(38,0)"


def is_error(status: Column | str = "status_code") -> Column:
    """Status 400 or more."""
    return F.col(status) >= ERROR_MIN_STATUS if isinstance(status, str) else status >= ERROR_MIN_STATUS


def is_client_error(status: Column | str = "status_code") -> Column:
    """Status 400 to 499."""
    c = F.col(status) if isinstance(status, str) else status
    return c.between(ERROR_MIN_STATUS, SERVER_ERROR_MIN_STATUS - 1)


def is_server_error(status: Column | str = "status_code") -> Column:
    """Status 500 or more, with no upper limit."""
    c = F.col(status) if isinstance(status, str) else status
    return c >= SERVER_ERROR_MIN_STATUS


def count_where(predicate: Column) -> Column:
    """Number of rows where the predicate holds; NULL over no rows.

    ``sum`` of an indicator keeps SQL's NULL for an empty input, which the
    reports need (an empty table has a NULL error count, not 0).
    """
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0)))


def round_ratio(numerator: Column, denominator: Column, scale: int, factor: int = 1) -> Column:
    """``round(factor * numerator / denominator, scale)``, half away from zero, exact.

    Both inputs are integers (counts or sums of integer milliseconds). The
    result is the double nearest to the exactly rounded decimal, or NULL when
    the denominator is 0 or NULL. With ``q = factor * 10**scale * |n|`` the
    rounded magnitude is ``(2q + d) div (2d)`` for ``d > 0``.
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    scaled = F.abs(n) * F.lit(factor * 10**scale).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    magnitude = F.call_function("div", two * scaled + d, two * d)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    value = signed.cast("double") / F.lit(float(10**scale))
    return F.when(d.isNotNull() & (d != 0), value)


def percent(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Percentage ``100 * n / d`` rounded half away from zero to ``scale`` decimals."""
    return round_ratio(numerator, denominator, scale, factor=100)


def mean_rounded(total: Column, count: Column, scale: int) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` decimals."""
    return round_ratio(total, count, scale)


def hour_start(ts: Column | str = "timestamp") -> Column:
    """Start of the clock hour of a zone-free timestamp, as ``timestamp_ntz``.

    Built from the wall-clock fields, so the session time zone cannot shift it.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def minute_start(ts: Column | str = "timestamp") -> Column:
    """Start of the clock minute of a zone-free timestamp, as ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))


def day_of(ts: Column | str = "timestamp") -> Column:
    """Calendar date of a zone-free timestamp (no zone shift)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def day_start(ts: Column | str = "timestamp") -> Column:
    """Midnight of the calendar day of a zone-free timestamp, as ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.lit(0), F.lit(0), F.lit(0))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from ISO text or a ``datetime``.

    Text is cast inside Spark, so the Python process's zone cannot move it.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_interval(seconds: int | Column) -> Column:
    """A day-time interval of the given number of seconds."""
    s = F.lit(seconds) if not isinstance(seconds, Column) else seconds
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), s.cast("decimal(18,6)"))
