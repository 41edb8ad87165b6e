"""Active visitors over rolling windows, from one stored summary per date.

A date's summary is a sketch of its visitors.  Sketches merge without counting
anybody twice, so a window of any length comes from the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import utc_date
from clickpath.operators.timeline import USER

# Sketches of 2^15 registers: a standard error of 0.5%, in 32 KB a date.
SKETCH_BITS = 15
WINDOWS = (7, 28)


def daily_summaries(events: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """A sketch of the distinct visitors of every UTC date."""
    sketch = F.hll_sketch_agg(USER, F.lit(bits)).alias("visitors")
    return events.groupBy(utc_date("ts").alias("event_date")).agg(sketch)


def latest_summaries(stored: DataFrame) -> DataFrame:
    """The summary of each date from the last ``run`` that made one."""
    return stored.groupBy("event_date").agg(F.max_by("visitors", "run").alias("visitors"))


def rolling_visitors(summaries: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Estimated distinct visitors of each date and the days before it, for every date
    from the first to the last; a window of n days is named ``visitors_n``.

    Each summary goes to the dates whose windows hold it, at most as many as the
    longest window has days.
    """
    span = summaries.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    dates = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("event_date"), "last")
    reach = F.sequence("event_date", F.date_add("event_date", max(windows) - 1))
    spread = summaries.select(F.explode(reach).alias("on"), "event_date", "visitors").withColumn(
        "age", F.date_diff("on", "event_date")
    )

    def estimate(days: int):
        sketches = F.hll_union_agg(F.when(F.col("age") < days, F.col("visitors")))
        # Without any sketch the union is an empty one, which estimates 0.
        return F.coalesce(F.hll_sketch_estimate(sketches), F.lit(0)).cast("double").alias(f"visitors_{days}")

    found = spread.groupBy(F.col("on").alias("event_date")).agg(*[estimate(n) for n in windows])
    names = [f"visitors_{n}" for n in windows]
    return dates.join(found, "event_date", "left").select(
        "event_date", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in names]
    )
