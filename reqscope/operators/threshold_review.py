"""How often configured alert rules would have fired, and which thresholds would keep them quiet.

Each rule is measured at every whole minute whose look-back holds requests, also where it
stays silent. Only the number of minutes per measured value is kept: a rule's firing minutes
and its quiet threshold follow from running totals over those values, highest first.

Exact p95 values are costly for endpoints that are never slow, and a quiet threshold lies
among the highest values. So only values above a floor are computed. The floor starts at the
lowest configured threshold and is halved until enough minutes lie above it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqscope.functions.alert_text import float_round2
from reqscope.functions.metrics import percent
from reqscope.operators.alerts import ERROR_RATE, P95_LATENCY, SERVER_ERRORS
from reqscope.operators.replay import history_ticks, minute_counts, running_totals, window_counts, window_slow_endpoints
from reqscope.sources.storage import written

RULE = "rule_set string, position int, rule string, metric string, lookback_seconds int, threshold double"
REVIEW = "rule_set string, position int, rule string, threshold double, ticks bigint, fired bigint, fired_pct double, quiet_threshold double"


def _minutes_per_value(values: DataFrame, metric: str) -> DataFrame:
    """``metric, lookback_seconds, value, minutes`` of ``lookback_seconds, value``."""
    counted = values.groupBy("lookback_seconds", "value").agg(F.count(F.lit(1)).alias("minutes"))
    return counted.select(F.lit(metric).alias("metric"), "*")


def _highest_p95s(counts: DataFrame, ticks: DataFrame, span: int, floor: float, enough: int, logs: DataFrame | None) -> DataFrame:
    """Minutes per highest p95 of an endpoint: all values above ``floor``, and at least the top ``enough`` minutes."""
    while True:
        slow = window_slow_endpoints(counts, ticks, ["t"], span, floor, logs)
        highest = slow.groupBy("t").agg(F.max("p95").alias("value")).select(F.lit(span).alias("lookback_seconds"), "value")
        found = written(_minutes_per_value(highest, P95_LATENCY), "review-p95")
        minutes = found.agg(F.coalesce(F.sum("minutes"), F.lit(0))).first()[0]
        if minutes >= enough or floor == float("-inf"):
            return found
        floor = floor / 2 if floor > 1 else float("-inf")


def threshold_review(logs: DataFrame, rules, quiet_pct: int = 1) -> DataFrame:
    """``rule_set, position, rule, threshold, ticks, fired, fired_pct, quiet_threshold`` of every rule.

    ``rules`` are records shaped like ``alert_rules`` rows. ``ticks`` counts the minutes whose
    look-back holds requests and ``fired`` those above the threshold. ``quiet_threshold`` is the
    smallest measured value that at most ``quiet_pct`` percent of the minutes exceed. Without
    minutes the counts are 0 and the other two NULL.
    """
    spark = logs.sparkSession
    rules = list(rules)
    if not rules:
        return spark.createDataFrame([], REVIEW)
    counts = written(minute_counts(logs), "minute-counts")
    spans = sorted({int(r.lookback_seconds) for r in rules})
    rows_for = {span: logs if span % 60 else None for span in spans}
    ticks = history_ticks(counts, spans[-1])
    totals = running_totals(counts, ticks, spans)
    measured = [window_counts(totals, ticks, ["t"], span, rows_for[span]).where("n > 0").select(
        F.lit(span).alias("lookback_seconds"), float_round2(F.col("e") * 100.0 / F.col("n")).alias("rate"), F.col("s").cast("double").alias("s"))
        for span in spans]
    seen = written(reduce(DataFrame.unionByName, measured), "review-minutes")
    # One row for each look-back that a rule names.
    sizes = seen.groupBy("lookback_seconds").agg(F.count(F.lit(1)).alias("ticks"))
    minutes = {r.lookback_seconds: r.ticks for r in sizes.collect()}

    parts = [_minutes_per_value(seen.select("lookback_seconds", F.col(c).alias("value")), m) for c, m in (("rate", ERROR_RATE), ("s", SERVER_ERRORS))]
    for span in minutes:
        thresholds = [float(r.threshold) for r in rules if r.metric == P95_LATENCY and r.lookback_seconds == span]
        if thresholds:
            parts.append(_highest_p95s(counts, ticks, span, min(thresholds), minutes[span] * quiet_pct // 100 + 1, rows_for[span]))
    higher = Window.partitionBy("metric", "lookback_seconds").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    values = reduce(DataFrame.unionByName, parts).withColumn("above", F.coalesce(F.sum("minutes").over(higher), F.lit(0)))

    names = [f.split()[0] for f in RULE.split(", ")]
    configured = spark.createDataFrame(
        [(r.rule_set, int(r.position), r.rule, r.metric, int(r.lookback_seconds), float(r.threshold)) for r in rules], RULE)
    joined = configured.join(sizes, "lookback_seconds", "left").join(values, ["metric", "lookback_seconds"], "left")
    review = joined.groupBy(*names, F.coalesce("ticks", F.lit(0)).alias("ticks")).agg(
        F.coalesce(F.sum(F.when(F.col("value") > F.col("threshold"), F.col("minutes"))), F.lit(0)).alias("fired"),
        F.min(F.when(F.col("above") * 100 <= F.col("ticks") * quiet_pct, F.col("value"))).alias("quiet_threshold"))
    return review.select("rule_set", "position", "rule", "threshold", "ticks", "fired", percent(F.col("fired"), F.col("ticks")).alias("fired_pct"),
                         "quiet_threshold").orderBy("rule_set", "position")
