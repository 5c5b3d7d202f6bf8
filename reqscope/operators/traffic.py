"""Retries after errors, requests served at once, and addresses that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqscope.functions.metrics import hour_start, is_client_error, is_error, seconds_interval
from reqscope.operators.activity import has_text, has_user
from reqscope.operators.sizing import bounded_broadcast

RETRY_SECONDS = 1800


def recovery_after_errors(logs: DataFrame, retry_seconds: int = RETRY_SECONDS) -> DataFrame:
    """Per endpoint, how many failed requests users repeated with success, in vain, or not at all.

    Retries are a user's later requests of the same endpoint and method within ``retry_seconds``.
    Requests are grouped by user, endpoint, method and slice of time as long as that, each with a copy in the
    slice before, so even a single busy account is spread over many groups.
    """
    slice_no = F.floor(F.unix_micros(F.col("timestamp").cast("timestamp")) / (retry_seconds * 1_000_000))
    copies = F.explode(F.array(F.struct(slice_no.alias("slice"), F.lit(True).alias("own")), F.struct((slice_no - 1).alias("slice"), F.lit(False).alias("own"))))
    requests = logs.where(has_user()).select("user_id", "endpoint", "method", "timestamp", "log_id", is_error().alias("failed"), copies.alias("c")).select(
        "*", "c.*").drop("c")
    # Latest first, so that the rows before a request are those that follow it in time.
    following = Window.partitionBy("user_id", "endpoint", "method", "slice").orderBy(F.desc("timestamp"), F.desc("log_id"))
    success = F.last(F.when(~F.col("failed"), F.col("timestamp")), ignorenulls=True).over(following.rowsBetween(Window.unboundedPreceding, -1))
    limit = F.col("timestamp") + seconds_interval(retry_seconds)
    failures = requests.select("*", F.lag("timestamp").over(following).alias("next"), success.alias("success")).where("own AND failed").select(
        "endpoint", "user_id", F.coalesce(F.col("next") <= limit, F.lit(False)).alias("retried"),
        F.when(F.col("success") <= limit, F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("success")) / 1_000_000).alias("seconds"))
    recovered = F.col("seconds").isNotNull()
    return failures.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("failures"), F.count_if(recovered).alias("recovered"), F.count_if(F.col("retried") & ~recovered).alias("still_failing"),
        F.count_if(~F.col("retried")).alias("given_up"), F.count_distinct("user_id").alias("affected_users"),
        F.percentile("seconds", F.lit(0.5)).alias("median_recovery_seconds"))


def peak_concurrent_requests(logs: DataFrame) -> DataFrame:
    """Per clock hour, the most requests in flight at one moment, the first such moment, and the mean number.

    A request is in flight from its timestamp until ``response_time_ms`` later, that moment excluded.
    Each hour is computed from the requests that it overlaps, by the moments at which their number changes.
    """
    an_hour = seconds_interval(3600)
    end = F.col("timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("response_time_ms").cast("decimal(18,6)") / 1000)
    spans = logs.where("response_time_ms > 0").select("timestamp", end.alias("end"))
    last = hour_start(F.col("end") - F.expr("INTERVAL '0.000001' SECOND"))
    hours = spans.select("*", F.explode(F.sequence(hour_start("timestamp"), last, F.expr("INTERVAL 1 HOUR"))).alias("hour")).select(
        "hour", F.greatest("timestamp", "hour").alias("begin"), F.least("end", F.col("hour") + an_hour).alias("end"))
    changes = hours.select("hour", F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), F.timestamp_diff("MICROSECOND", F.col("begin"), F.col("end")).alias("busy")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("busy")),
    )).alias("c")).groupBy("hour", "c.at").agg(F.sum("c.change").alias("change"), F.sum("c.busy").alias("busy"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    # The highest number first, then the earliest moment.
    best = F.min(F.struct((-F.col("flying")).alias("n"), "at"))
    return changes.select("*", running.alias("flying")).groupBy("hour").agg(best.alias("best"), F.sum("busy").alias("busy")).select(
        "hour", (-F.col("best.n")).alias("peak_in_flight"), F.col("best.at").alias("peak_at"), (F.col("busy") / 3_600_000_000).alias("avg_in_flight"))


def suspicious_clients(logs: DataFrame) -> DataFrame:
    """Addresses whose rejected requests exceed the day's mean by more than two standard deviations.

    Mean and sample deviation are taken over all addresses of the day. Details are only gathered for
    the addresses that stand out.
    """
    known = logs.where(has_text("ip_address")).withColumn("day", F.to_date("timestamp"))
    counted = known.groupBy("day", "ip_address").agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_client_error()).alias("rejected"))
    limits = counted.groupBy("day").agg((F.avg("rejected") + 2 * F.stddev_samp("rejected")).alias("most"))
    outliers = counted.join(bounded_broadcast(limits), "day").where("rejected > most").drop("most")
    details = known.where(is_client_error()).join(bounded_broadcast(outliers.select("day", "ip_address")), ["day", "ip_address"]).groupBy("day", "ip_address").agg(
        F.count_distinct("endpoint").alias("endpoints"), F.count_distinct(F.when(has_user(), F.col("user_id"))).alias("users"),
        F.min("timestamp").alias("first_rejected_at"), F.max("timestamp").alias("last_rejected_at"))
    return outliers.join(details, ["day", "ip_address"])
