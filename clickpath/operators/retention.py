"""How many visitors come back in the weeks after their first visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import utc_date
from clickpath.operators.events import USER


def visitor_retention(events: DataFrame) -> DataFrame:
    """Active visitors per weekly first-visit cohort and week; weeks start on Monday, UTC.

    A first visit is the earliest event or recorded first touch, so it can lie
    before the data.  Events are reduced to one row per visitor and week before
    anything is ordered.  A visitor is counted for the cohort in the first week
    it is active, so cohort sizes come from the same rows.
    """
    monday = lambda micros: F.trunc(utc_date(micros), "week")
    by_visitor = Window.partitionBy(USER)
    weeks = (
        events.groupBy(USER, monday("ts").alias("week"))
        .agg(F.least(F.min("ts"), F.min("user_first_touch_timestamp")).alias("first_us"))
        .select(
            "week",
            monday(F.min("first_us").over(by_visitor)).alias("cohort_week"),
            (F.col("week") == F.min("week").over(by_visitor)).alias("joins"),
        )
    )
    cohort_visitors = F.sum("joined").over(Window.partitionBy("cohort_week"))
    return (
        weeks.groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_visitors"), F.count_if("joins").alias("joined"))
        .select(
            "cohort_week",
            F.floor(F.datediff("week", "cohort_week") / 7).alias("week_no"),
            cohort_visitors.alias("cohort_visitors"),
            "active_visitors",
            (F.col("active_visitors") / cohort_visitors).alias("retention"),
        )
    )
