"""What happened to endpoints and users: incidents, weekly changes and visits.

Each function takes the request-log columns. Raw rows are only grouped by keys that
split busy users and endpoints (an hour, a latency, a user within an incident), so one
of them holding a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqscope.functions.metrics import hour_start, is_error, ntz_literal, percent, seconds_interval
from reqscope.functions.percentiles import exact_percentile
from reqscope.operators.sizing import bounded_broadcast, parts_for
from reqscope.schema import REQUEST_COLUMNS
from reqscope.sources.tables import since

WEEK_SECONDS = 7 * 24 * 3600


def has_text(column: str) -> Column:
    """Whether a column holds a value; empty text and ``NaN`` stand for none."""
    return F.col(column).isNotNull() & ~F.col(column).isin("", "NaN")


def has_user() -> Column:
    """Whether a request names its user."""
    return has_text("user_id")


def error_incident_report(logs: DataFrame) -> DataFrame:
    """Runs of neighbouring clock hours with more errors than mean + 2 sample sigma.

    Per incident: the start of its first hour and the end of its last, requests, errors and error percentage, the
    number of users who met an error, and the endpoint with most errors (ties: first in
    code-point order). Mean and sigma are taken over all hours that have rows. Windows
    without a key run over one row per hour of the history.
    """
    hourly = logs.groupBy(hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(is_error(), 1)).alias("errors")
    )
    every = Window.partitionBy()
    limit = F.avg("errors").over(every) + 2 * F.stddev_samp("errors").over(every)
    spikes = hourly.withColumn("_limit", limit).where("errors > _limit")
    # Hours of one run keep their distance to their place in the order.
    run = F.col("hour") - F.make_dt_interval(hours=F.row_number().over(Window.orderBy("hour")))
    hours = spikes.withColumn("_run", run).withColumn("started_at", F.min("hour").over(Window.partitionBy("_run")))
    incidents = hours.groupBy("started_at").agg(
        (F.max("hour") + F.make_dt_interval(hours=F.lit(1))).alias("ended_at"), F.count(F.lit(1)).alias("spike_hours"),
        F.sum("requests").alias("total_requests"), F.sum("errors").alias("errors"),
    )
    failed = logs.where(is_error()).select(hour_start("timestamp").alias("hour"), "endpoint", "user_id").join(
        bounded_broadcast(hours.select("hour", "started_at")), "hour"
    )
    users = failed.where(has_user()).groupBy("started_at").agg(F.count_distinct("user_id").alias("affected_users"))
    worst = failed.groupBy("started_at", "endpoint").agg(F.count(F.lit(1)).alias("n")).groupBy("started_at").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "endpoint")).alias("worst")
    )
    return incidents.join(worst, "started_at").join(users, "started_at", "left").select(
        "started_at", "ended_at", "spike_hours", "total_requests", "errors",
        percent(F.col("errors"), F.col("total_requests")).alias("error_rate_pct"),
        F.coalesce("affected_users", F.lit(0)).alias("affected_users"),
        F.col("worst.endpoint").alias("worst_endpoint"), (-F.col("worst.n")).alias("worst_endpoint_errors"),
    )


def weekly_endpoint_changes(logs: DataFrame, as_of) -> DataFrame:
    """Traffic, error rate and exact p95 of every endpoint in the seven days before
    ``as_of`` and in the seven days before those.

    An endpoint without rows in one of the weeks has 0 requests there, and no rate or
    percentile. Both weeks come from one scan of their range.
    """
    end = ntz_literal(as_of)
    middle = end - seconds_interval(WEEK_SECONDS)
    rows = since(logs, end - seconds_interval(2 * WEEK_SECONDS)).where(F.col("timestamp") < end)
    weeks = {"": F.col("timestamp") >= middle, "previous_": F.col("timestamp") < middle}
    measures = []
    for name, inside in weeks.items():
        measures += [
            F.count(F.when(inside, 1)).alias(f"{name}requests"),
            F.count(F.when(inside & is_error(), 1)).alias(f"{name}errors"),
            exact_percentile(F.when(inside, F.col("response_time_ms")), 0.95).alias(f"{name}p95_response_ms"),
        ]
    rate = {name: percent(F.col(f"{name}errors"), F.col(f"{name}requests")).alias(f"{name}error_rate_pct") for name in weeks}
    return rows.groupBy("endpoint").agg(*measures).select(
        "endpoint", "requests", "previous_requests", rate[""], rate["previous_"], "p95_response_ms", "previous_p95_response_ms",
        F.round(F.col("p95_response_ms") - F.col("previous_p95_response_ms"), 2).alias("p95_change_ms"),
    )


def user_sessions(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's requests in visits that end where more than ``gap_seconds`` pass.

    Per visit: first and last request time, requests, errors, distinct endpoints, and
    whether the last request (by time, then ``log_id``) failed. Requests without a user
    are left out.

    Rows are first cut into visits within each user's clock hour. Only these pieces, a
    few per hour, are then put in order per user and joined where the gap allows.
    """
    gap = seconds_interval(gap_seconds)
    named = logs.where(has_user()).select(
        "user_id", hour_start("timestamp").alias("_hour"), "timestamp", "log_id", "endpoint", is_error().alias("_error")
    )
    in_hour = Window.partitionBy("user_id", "_hour").orderBy("timestamp", "log_id")
    opens = (F.col("timestamp") - F.lag("timestamp").over(in_hour) > gap).cast("int")
    piece = ["user_id", "_hour", "_piece"]
    visited = named.withColumn("_opens", F.coalesce(opens, F.lit(0))).withColumn("_piece", F.sum("_opens").over(in_hour)).groupBy(
        *piece, "endpoint"
    ).agg(
        F.min("timestamp").alias("first"), F.max(F.struct("timestamp", "log_id", "_error")).alias("last"),
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("_error"), 1)).alias("e"),
    )
    pieces = visited.groupBy(*piece).agg(F.min("first").alias("first"), F.max("last.timestamp").alias("end"))
    by_user = Window.partitionBy("user_id").orderBy("first")
    before = F.lag("end").over(by_user)
    starts = F.when(before.isNull() | (F.col("first") - before > gap), F.col("first"))
    sessions = pieces.withColumn("_start", starts).select(
        *piece, F.last("_start", ignorenulls=True).over(by_user).alias("session_start")
    )
    session = ["user_id", "session_start"]
    per_endpoint = visited.join(sessions, piece).groupBy(*session, "endpoint").agg(
        F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("e").alias("e")
    )
    return per_endpoint.groupBy(*session).agg(
        F.max("last").alias("last"), F.sum("n").alias("requests"), F.sum("e").alias("errors"), F.count(F.lit(1)).alias("endpoints")
    ).select(
        *session, F.col("last.timestamp").alias("session_end"), "requests", "errors", "endpoints",
        F.col("last._error").alias("ended_in_error"),
    )


def without_repeated_requests(logs: DataFrame) -> DataFrame:
    """One row for each set of requests that agree in all but ``log_id``.

    The lowest ``log_id`` stays; ``copies`` counts the set. NULL agrees with NULL only.

    Few requests are repeated, so the groups of a task take as much memory as its rows. Rows are
    therefore dealt out by their values before they are grouped, in parts of bounded size.
    """
    same = [c for c in REQUEST_COLUMNS if c != "log_id"]
    kept = logs.repartition(parts_for(logs), *same).groupBy(*same).agg(F.min("log_id").alias("log_id"), F.count(F.lit(1)).alias("copies"))
    return kept.select(*REQUEST_COLUMNS, "copies")
