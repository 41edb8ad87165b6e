"""Sessions by channel, weekday, device class and country, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import cents, parse_event_date, weekday_label, whole_seconds
from clickpath.operators.sessions import SESSION

DIMENSIONS = {
    "channel": "all_channels",
    "week_day": "all_week_days",
    "category": "all_categories",
    "country": "all_countries",
}


def session_groups(sessioned: DataFrame) -> DataFrame:
    """Totals of the sessions that agree on all four dimensions.

    Device class and country come from the rows at the session's start; the least
    value, NULLs last, wins if these disagree.
    """
    opening = F.struct("ts", F.col("channel").isNull().alias("no_channel"), "channel", "event_name", "event_date")
    at_start = lambda c: F.min(F.struct("ts", F.col(c).isNull().alias("missing"), F.col(c).alias("value")))
    sessions = sessioned.groupBy(*SESSION).agg(
        F.min(opening).alias("opening"),
        F.max("ts").alias("end_us"),
        at_start("category").alias("category"),
        at_start("country").alias("country"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.sum(cents("purchase_revenue_in_usd")).alias("revenue_cents"),
    )
    return sessions.groupBy(
        F.col("opening.channel").alias("channel"),
        weekday_label(parse_event_date("opening.event_date")).alias("week_day"),
        F.col("category.value").alias("category"),
        F.col("country.value").alias("country"),
    ).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("purchases") > 0).alias("converting_sessions"),
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("revenue_cents"),
        F.sum(whole_seconds("opening.ts", "end_us")).alias("seconds"),
    )


def session_cube(groups: DataFrame) -> DataFrame:
    """Totals for every combination of the dimensions' values, and of any of them left out.

    The ``all_...`` columns tell a dimension that is left out, which is NULL, from a
    missing value.  The cube is made from :func:`session_groups`, so the sessions
    themselves are not repeated for each of its 16 groupings.
    """
    totals = ["sessions", "converting_sessions", "revenue_cents", "seconds"]
    cube = groups.cube(*DIMENSIONS).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in DIMENSIONS.items()],
        *[F.sum(c).alias(c) for c in totals],
    )
    # The grand total has a row even if there is no session.
    return cube.where("sessions > 0").select(
        *DIMENSIONS,
        *DIMENSIONS.values(),
        "sessions",
        "converting_sessions",
        (F.col("revenue_cents") / F.lit(100.0)).alias("revenue"),
        (F.col("seconds") / F.col("sessions")).alias("average_session_duration"),
    )
