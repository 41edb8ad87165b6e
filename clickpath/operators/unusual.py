"""Days on which a figure of the daily report is out of line with its weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How many deviations from its weekday's median make a value unusual.
UNUSUAL_DEVIATIONS = 5
COUNTS = ("conversions", "user_count", "bounced_users")
MEANS = ("avg_purchase", "duration")


def unusual_days(report: DataFrame, deviations: float = UNUSUAL_DEVIATIONS) -> DataFrame:
    """One row per date and figure of ``engagement.daily_metrics``, dates without events included.

    ``usual`` is the median of the weekday's values and ``deviation`` the median of
    their distances from it.  Missing counts are 0; missing means stay NULL and
    are not judged.  The rows are dates, so medians over a weekday stay small.
    """
    span = report.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    dates = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("event_date"))
    figures = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in COUNTS]
    figures += [F.col(c).cast("double").alias(c) for c in MEANS]
    values = (
        dates.join(report, "event_date", "left")
        .select("event_date", *figures)
        .unpivot("event_date", [*COUNTS, *MEANS], "metric", "value")
    )
    alike = Window.partitionBy("metric", F.weekday("event_date"))
    apart = F.abs(F.col("value") - F.col("usual"))
    return (
        values.withColumn("usual", F.median("value").over(alike))
        .withColumn("deviation", F.median(apart).over(alike))
        .withColumn("unusual", apart > F.col("deviation") * F.lit(float(deviations)))
        .select("event_date", "metric", "value", "usual", "deviation", "unusual")
    )
