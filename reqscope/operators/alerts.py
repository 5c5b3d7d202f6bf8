"""Threshold alert rules evaluated at one moment.

Three rule kinds exist, each measured over a look-back ending at the evaluation
moment:

* ``error_rate_pct`` -- errors as a percentage of requests, the double rounded
  to two decimals (ties to even on its binary value); silent with no traffic.
* ``p95_response_ms`` -- the exact continuous p95 latency of each endpoint;
  the rule fires when any endpoint's p95 exceeds the threshold, and one alert
  lists them all, slowest first.
* ``server_error_count`` -- the number of server errors.

Every threshold is strict. At a single moment the look-back has *no upper
bound*: requests stamped after the moment (clock skew, replays) count, as they
would for a poll of a live table. Replays over history, which see only rows
before each tick, live in :mod:`reqscope.operators.replay`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqscope.functions import alert_text as txt
from reqscope.functions.metrics import is_error, is_server_error, ntz_literal, seconds_interval
from reqscope.functions.percentiles import exact_percentile
from reqscope.operators.sizing import bounded_broadcast
from reqscope.sources.tables import since

ERROR_RATE = "error_rate_pct"
P95_LATENCY = "p95_response_ms"
SERVER_ERRORS = "server_error_count"

ALERT_COLUMNS = ["evaluated_at", "level", "rule", "message"]


@dataclass(frozen=True)
class Rule:
    """One threshold rule: what to measure, over how long, and when to fire."""

    position: int
    rule: str
    metric: str
    lookback_seconds: int
    threshold: float
    level: str


# The three default rules, in evaluation order.
DEFAULT_RULES = (
    Rule(1, txt.HIGH_ERROR_RATE, ERROR_RATE, 3600, 5.0, "CRITICAL"),
    Rule(2, txt.HIGH_P95, P95_LATENCY, 3600, 1000, "WARNING"),
    Rule(3, txt.SERVER_ERROR_SPIKE, SERVER_ERRORS, 900, 10, "CRITICAL"),
)


def _window(logs: DataFrame, as_of, lookback_seconds: int) -> DataFrame:
    return since(logs, ntz_literal(as_of) - seconds_interval(lookback_seconds))


def alert_error_rate(logs: DataFrame, as_of, lookback_seconds: int = 3600, threshold: float = 5.0,
                     level: str = txt.CRITICAL) -> DataFrame:
    """Zero or one alert: the look-back's error percentage exceeds the threshold."""
    agg = _window(logs, as_of, lookback_seconds).agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(is_error(), 1)).alias("errors")
    )
    rate = txt.float_round2(F.try_divide(F.col("errors") * F.lit(100.0), F.col("total")))
    fired = agg.select("*", rate.alias("rate")).where((F.col("total") > 0) & (F.col("rate") > F.lit(threshold)))
    return fired.select(
        ntz_literal(as_of).alias("evaluated_at"),
        F.lit(level).alias("level"),
        F.lit(txt.HIGH_ERROR_RATE).alias("rule"),
        txt.error_rate_message(F.col("rate"), F.col("errors"), F.col("total"), threshold, lookback_seconds).alias("message"),
    )


def endpoint_p95(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact p95 per endpoint (and any extra keys) of the given rows."""
    return rows.groupBy(*keys, "endpoint").agg(exact_percentile("response_time_ms", 0.95).alias("p95"))


def alert_p95_latency(logs: DataFrame, as_of, lookback_seconds: int = 3600, threshold: float = 1000,
                      level: str = txt.WARNING) -> DataFrame:
    """Zero or one alert listing every endpoint whose exact p95 exceeds the threshold."""
    slow = endpoint_p95(_window(logs, as_of, lookback_seconds), []).where(F.col("p95") > F.lit(threshold))
    listed = slow.agg(F.count(F.lit(1)).alias("n"), txt.ordered_endpoint_list(F.col("p95"), F.col("endpoint")).alias("items"))
    return listed.where(F.col("n") > 0).select(
        ntz_literal(as_of).alias("evaluated_at"),
        F.lit(level).alias("level"),
        F.lit(txt.HIGH_P95).alias("rule"),
        F.concat(F.lit(txt.p95_message_prefix(threshold)), F.col("items")).alias("message"),
    )


def alert_server_errors(logs: DataFrame, as_of, lookback_seconds: int = 900, threshold: float = 10,
                        level: str = txt.CRITICAL) -> DataFrame:
    """Zero or one alert: more server errors in the look-back than the threshold."""
    agg = _window(logs, as_of, lookback_seconds).agg(F.count(F.when(is_server_error(), 1)).alias("count"))
    return agg.where(F.col("count") > F.lit(threshold)).select(
        ntz_literal(as_of).alias("evaluated_at"),
        F.lit(level).alias("level"),
        F.lit(txt.SERVER_ERROR_SPIKE).alias("rule"),
        txt.server_errors_message(F.col("count"), threshold, lookback_seconds).alias("message"),
    )


_RULE_FUNCTIONS = {ERROR_RATE: alert_error_rate, P95_LATENCY: alert_p95_latency, SERVER_ERRORS: alert_server_errors}


def evaluate_alerts(logs: DataFrame, as_of, rules=DEFAULT_RULES) -> DataFrame:
    """Evaluate the rules at one moment; one row per firing rule, by position.

    All rules share one ``evaluated_at``. No rows means all clear.
    """
    parts = []
    for r in rules:
        fn = _RULE_FUNCTIONS[r.metric]
        alert = fn(logs, as_of, r.lookback_seconds, r.threshold, txt.LEVELS.get(r.level, r.level))
        parts.append(alert.select(F.col("evaluated_at"), F.lit(r.position).alias("position"), "level", "rule", "message"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("position")


def alert_log_lines(alerts: DataFrame, order: tuple[str, ...] = ("position", "rule")) -> DataFrame:
    """The two log lines of each alert, numbered from 1 in the given order.

    Line one is ``[yyyy-MM-dd HH:mm:ss] level | rule``; line two is two spaces,
    an arrow (U+2192), a space and the message. The numbering window runs over
    the alerts of one pass or a few (at most one per rule and pass).
    """
    header = F.concat(
        F.lit("["), F.date_format("evaluated_at", "yyyy-MM-dd HH:mm:ss"), F.lit("] "), F.col("level"), F.lit(" | "), F.col("rule")
    )
    body = F.concat(F.lit("  → "), F.col("message"))
    k = F.row_number().over(Window.orderBy(*order))
    pairs = alerts.select(k.alias("k"), F.array(header, body).alias("lines"))
    return pairs.select(F.posexplode("lines").alias("i", "line"), "k").select(
        ((F.col("k") - 1) * 2 + F.col("i") + 1).cast("long").alias("line_no"), "line"
    ).orderBy("line_no")


def append_alert_log(alerts: DataFrame, log_dir: str) -> int:
    """Append the log lines of one pass's alerts to the alert log folder.

    Each pass adds one text file holding its lines in order; all clear adds
    nothing. Returns the number of alerts written. The alerts of one pass are
    at most one per rule, so they are counted on the driver.
    """
    n = alerts.count()
    if n:
        lines = alert_log_lines(alerts)
        lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode("append").text(log_dir)
    return n


def rules_frame(spark, rules=DEFAULT_RULES, rule_set: str = "default") -> DataFrame:
    """Rules as a DataFrame shaped like the ``alert_rules`` table."""
    return spark.createDataFrame(
        [(rule_set, r.position, r.rule, r.metric, r.lookback_seconds, float(r.threshold), r.level) for r in rules],
        "rule_set string, position int, rule string, metric string, lookback_seconds long, threshold double, level string",
    )


def evaluate_rule_sets(logs: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Evaluate every configured rule at one moment; one row per firing rule.

    Each distinct look-back of the configuration (a handful of durations) is
    measured once over its own rows, selected by a literal time bound that
    reaches the Parquet scan. ``metric_value`` is the rounded error rate, the
    highest endpoint p95 or the server-error count; ``detail`` lists the slow
    endpoints of p95 rules.
    """
    at = ntz_literal(as_of)
    spans = sorted({int(r[0]) for r in rules.select("lookback_seconds").distinct().collect()})
    if not spans:
        return _empty_rule_set_result(rules)
    counts, p95 = None, None
    for span in spans:
        window = since(logs, at - seconds_interval(span))
        c = window.agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(is_error(), 1)).alias("e"),
            F.count(F.when(is_server_error(), 1)).alias("s"),
        ).withColumn("lookback_seconds", F.lit(span).cast("long"))
        p = endpoint_p95(window, []).withColumn("lookback_seconds", F.lit(span).cast("long"))
        counts = c if counts is None else counts.unionByName(c)
        p95 = p if p95 is None else p95.unionByName(p)
    p95_rules = rules.where(F.col("metric") == P95_LATENCY).select("rule_set", "position", "lookback_seconds", "threshold")
    p95_detail = (
        p95.join(bounded_broadcast(p95_rules, 10_000), "lookback_seconds")
        .groupBy("rule_set", "position")
        .agg(
            F.max("p95").alias("max_p95"),
            txt.ordered_endpoint_list(F.col("p95"), F.col("endpoint"), F.col("p95") > F.col("threshold")).alias("_items"),
        )
    )
    joined = rules.join(counts, "lookback_seconds", "left").join(p95_detail, ["rule_set", "position"], "left")
    rate = txt.float_round2(F.col("e") * F.lit(100.0) / F.col("n"))
    value = (
        F.when(F.col("metric") == ERROR_RATE, F.when(F.col("n") > 0, rate))
        .when(F.col("metric") == P95_LATENCY, F.col("max_p95"))
        .when(F.col("metric") == SERVER_ERRORS, F.coalesce(F.col("s"), F.lit(0)).cast("double"))
    )
    out = joined.select("*", value.alias("metric_value")).where(F.col("metric_value") > F.col("threshold"))
    detail = F.when(F.col("metric") == P95_LATENCY, F.col("_items"))
    return out.select(
        "rule_set", "position", "rule", "level", "metric_value", detail.alias("detail")
    ).orderBy("rule_set", "position")


def _empty_rule_set_result(rules: DataFrame) -> DataFrame:
    return rules.where(F.lit(False)).select(
        "rule_set", "position", "rule", "level", F.lit(None).cast("double").alias("metric_value"),
        F.lit(None).cast("string").alias("detail")
    )
