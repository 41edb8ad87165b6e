"""Visitor ids behind which there is a machine, such as a monitoring client.

Purchases, pages and speed do not give a machine away: it may imitate a person in all
of them.  Two things a person cannot do: use one browser on several computers or in
several countries at once, hour after hour, and be there for many hours of every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.timeline import USER, with_bucket

# An id is a machine's if it acts from several places at once in this many hours, and in
# this share of all its hours; a person who travels or changes a setting stays below.
SPLIT_HOURS = 10
SPLIT_SHARE = 0.1
# It also is if it is active in this many hours a day on average, over this many days.
HOURS_A_DAY = 6
LEAST_DAYS = 14


def visitor_hours(events: DataFrame) -> DataFrame:
    """One row per visitor and hour with any events: their number, and whether they come
    from more than one operating system or country.  Unknown places do not count."""
    place = F.when(
        F.col("operating_system").isNotNull() & F.col("country").isNotNull(),
        F.struct("operating_system", "country"),
    )
    return (
        with_bucket(events, 3600)
        .groupBy(USER, F.col("_bucket").alias("hour"))
        .agg(F.count("*").alias("events"), F.coalesce(F.min(place) != F.max(place), F.lit(False)).alias("split"))
    )


def automated_visitors(hours: DataFrame) -> DataFrame:
    """The visitors that are machines, with the figures that show it.

    ``several_places`` and ``always_on`` say which of the two signs an id has.
    """
    active, split, days = F.col("active_hours"), F.col("split_hours"), F.col("days")
    return (
        hours.groupBy(USER)
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("active_hours"),
            F.count_if("split").alias("split_hours"),
            ((F.max("hour") - F.min("hour") + 1) / 24).alias("days"),
        )
        .withColumn("several_places", (split >= SPLIT_HOURS) & (split >= SPLIT_SHARE * active))
        .withColumn("always_on", (days >= LEAST_DAYS) & (active >= HOURS_A_DAY * days))
        .where("several_places OR always_on")
    )


def compared_reports(people: DataFrame, everyone: DataFrame) -> DataFrame:
    """The daily report of people, with the figures of all visitors beside it as ``all_...``.

    A date on which only machines were active stays, with NULL figures for people.
    """
    figures = [c for c in everyone.columns if c != "event_date"]
    with_all = everyone.select("event_date", *[F.col(c).alias(f"all_{c}") for c in figures])
    return (
        with_all.join(people, "event_date", "left")
        .select("event_date", *figures, *[f"all_{c}" for c in figures])
        .orderBy("event_date")
    )
