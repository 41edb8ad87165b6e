"""Approximate dashboards: distinct visitors (HyperLogLog++) and quantiles (Greenwald-Khanna).

Both sketches merge map-side, so memory per group is fixed however many rows a
group has.  Group sets and exact counts stay exact; only the estimates vary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import utc_date
from clickpath.operators.timeline import USER

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct visitors per UTC date."""
    return events.groupBy(utc_date("ts").alias("event_date")).agg(
        F.approx_count_distinct(USER, rsd).cast("double").alias("approx_users")
    )


def approx_channel_users(sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct visitors per UTC start date and opening channel."""
    return sessions.groupBy("start_date", "opening_channel").agg(
        F.approx_count_distinct(USER, rsd).cast("double").alias("approx_visitors")
    )


def approx_session_duration_quantiles(
    sessions: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Sessions and approximate p50, p90, p99 of duration per opening channel."""
    sketch = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    agg = sessions.groupBy("opening_channel").agg(
        F.count(F.lit(1)).alias("sessions"), sketch.alias("_q")
    )
    return agg.select(
        "opening_channel",
        "sessions",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def approx_time_to_purchase_quantiles(
    trimmed: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Purchases and approximate median and p90 of minutes to purchase per reporting date."""
    sketch = F.percentile_approx("time_difference", [0.5, 0.9], accuracy)
    agg = trimmed.groupBy("event_date").agg(F.count(F.lit(1)).alias("purchases"), sketch.alias("_q"))
    return agg.select(
        "event_date",
        "purchases",
        F.col("_q")[0].cast("double").alias("median"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def approx_gap_quantiles(gaps: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Exact count and approximate p50, p90, p99, p99.9 of the timeout gaps.

    ``gaps`` has one ``gap`` column: the same-day, non-zero whole-second gaps.
    """
    sketch = F.percentile_approx("gap", [0.5, 0.9, 0.99, 0.999], accuracy)
    agg = gaps.agg(F.count(F.lit(1)).alias("gap_count"), sketch.alias("_q"))
    return agg.select(
        "gap_count",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99", "p999"))],
    )
