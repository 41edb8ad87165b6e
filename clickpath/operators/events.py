"""Preparing raw events: typing, visitor filter, channel grouping, weekday labels.

The prepared frame keeps the event time as epoch microseconds in ``ts`` (exact
integer arithmetic everywhere downstream) and carries the raw columns the
reports need.  Column pruning removes whatever a report does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import parse_event_date, to_timestamp_micros, weekday_label

USER = "user_pseudo_id"


def clean_events(raw: DataFrame) -> DataFrame:
    """Events with a known visitor, time as epoch microseconds in ``ts``.

    Rows without a visitor id cannot be placed on any visitor's timeline and are
    dropped here once, for every report.
    """
    return raw.filter(F.col(USER).isNotNull() & F.col("event_timestamp").isNotNull()).withColumn(
        "ts", F.col("event_timestamp").cast("long")
    )


def channel_grouping(df: DataFrame, channel_map: DataFrame, campaign: str = "campaign") -> DataFrame:
    """Adds ``channel``: the mapped channel of an exact campaign match, else NULL.

    The mapping has unique campaigns.  Spark broadcasts it by its known file size
    (a dozen rows in practice), so the events are not shuffled for it.
    """
    lookup = channel_map.select(
        F.col("campaign").alias("_map_campaign"), F.col("channel").alias("channel")
    )
    cols = [c for c in df.columns if c != "channel"]
    return df.select(*cols).join(lookup, F.col(campaign) == F.col("_map_campaign"), "left").drop(
        "_map_campaign"
    )


def prepare_events(raw: DataFrame, channel_map: DataFrame | None = None) -> DataFrame:
    """Clean events, with ``channel`` attached when a mapping is given."""
    events = clean_events(raw)
    if channel_map is not None:
        events = channel_grouping(events, channel_map)
    return events


def marketing_events(events: DataFrame) -> DataFrame:
    """Prepared marketing view: weekday label, UTC timestamp, visitor, revenue, channel."""
    return events.select(
        weekday_label(parse_event_date("event_date")).alias("week_day"),
        to_timestamp_micros("ts").alias("event_timestamp"),
        "event_name",
        F.col(USER).alias("user_id"),
        "purchase_revenue_in_usd",
        "channel",
    )
