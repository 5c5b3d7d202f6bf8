"""Reason phrases, health colours and spike labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard HTTP reason phrases attached to the statuses the service reports.
REASON_PHRASES = {
    400: "Bad Request",
    401: "Unauthorized",
    403: "Forbidden",
    404: "Not Found",
    500: "Internal Server Error",
    502: "Bad Gateway",
    503: "Service Unavailable",
}

# Labels of the hourly spike detector: a siren (U+1F6A8) and one space for a
# spike, a warning sign (U+26A0 U+FE0F) and two spaces for a warning.
SPIKE_LABEL = "\U0001F6A8 SPIKE"
WARNING_LABEL = "⚠️  WARNING"

# Dashboard health colours and their steps (a colour starts at its step).
GREEN, YELLOW, RED = "green", "yellow", "red"
ERROR_RATE_STEPS = (3, 5)
AVG_LATENCY_STEPS = (500, 1000)
SERVER_ERROR_STEPS = (50, 100)
ENDPOINT_LATENCY_STEPS = (400, 800)


def reason_phrase(status: Column | str = "status_code") -> Column:
    """The reason phrase of a status, NULL for statuses without one."""
    c = F.col(status) if isinstance(status, str) else status
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(REASON_PHRASES.items())])
    return F.try_element_at(mapping, c)


def health_band(value: Column | str, steps: tuple[float, float]) -> Column:
    """green below the first step, yellow from it, red from the second; NULL stays NULL."""
    c = F.col(value) if isinstance(value, str) else value
    yellow, red = steps
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c >= red, F.lit(RED))
        .when(c >= yellow, F.lit(YELLOW))
        .otherwise(F.lit(GREEN))
    )


def spike_status(count: Column, mean: Column, stddev: Column) -> Column:
    """Spike above mean + 2 sigma, warning above mean + 1 sigma, else NULL."""
    return (
        F.when(count > mean + F.lit(2) * stddev, F.lit(SPIKE_LABEL))
        .when(count > mean + stddev, F.lit(WARNING_LABEL))
    )


def normalized_endpoint(endpoint: Column | str = "endpoint") -> Column:
    """A path with near-duplicate spellings folded together.

    Drops a query string and trailing whitespace, lower-cases, replaces purely
    numeric path segments (raw ids) by ``{id}``, and drops trailing slashes
    other than the root's.
    """
    c = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    path = F.regexp_replace(c, "\\?.*$", "")
    path = F.lower(F.regexp_replace(path, "\\s+$", ""))
    path = F.regexp_replace(path, "/[0-9]+(?=/|$)", "/{id}")
    return F.regexp_replace(path, "(?<=.)/+$", "")
