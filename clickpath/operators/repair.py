"""Misspelt campaigns and the listed campaigns they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.operators.sessions import SESSION


def spelling(campaign: str | Column) -> Column:
    """The letters and digits of a campaign in lower case; NULL if it has none."""
    return F.nullif(F.lower(F.regexp_replace(campaign, r"[^\p{L}\p{Nd}]", "")), F.lit(""))


def repaired_campaigns(raw: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Unlisted campaigns that differ from a listed one only in case, spaces or punctuation.

    Returns the value as stored, the listed campaign, its channel and the number of
    events.  A value that fits listed campaigns of different channels is left out.
    """
    listed = (
        channel_map.groupBy(spelling("campaign").alias("spelling"))
        .agg(
            F.min("campaign").alias("listed_campaign"),
            F.min("channel").alias("channel"),
            F.max("channel").alias("other_channel"),
        )
        .where("spelling IS NOT NULL AND channel = other_channel")
        .drop("other_channel")
    )
    return (
        raw.groupBy("campaign")
        .agg(F.count("*").alias("events"))
        .join(channel_map.select("campaign"), "campaign", "left_anti")
        .withColumn("spelling", spelling("campaign"))
        .join(listed, "spelling")
        .select("campaign", "listed_campaign", "channel", "events")
    )


def with_sessions_gained(repaired: DataFrame, sessioned: DataFrame) -> DataFrame:
    """Adds the sessions without an opening channel that open with each repaired value.

    ``sessioned`` are the events with their session.  A session opens with every event at
    its first instant; only the different campaigns among these are kept.
    """
    opening = sessioned.where("ts = session_start_at_us").select(*SESSION, "campaign", "channel")
    gained = (
        opening.groupBy(*SESSION)
        .agg(F.max("channel").alias("channel"), F.collect_set("campaign").alias("campaigns"))
        .where("channel IS NULL")
        .select(F.explode("campaigns").alias("campaign"))
        .groupBy("campaign")
        .agg(F.count("*").alias("sessions_gained"))
    )
    return repaired.join(gained, "campaign", "left").fillna(0, ["sessions_gained"])


def repaired_channel_map(channel_map: DataFrame, repaired: DataFrame) -> DataFrame:
    """``channel_map`` with the repaired values added."""
    return channel_map.unionByName(repaired.select("campaign", "channel"))
