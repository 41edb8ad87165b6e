"""Channel attribution: touches, last touch per session, last touch before a purchase.

A touch is a sessionized event that has a channel.  Everything here is keyed by
(visitor, session); the ordered parts run per (visitor, session, time bucket)
and carry values across buckets through a small per-bucket table, so a session
holding a large share of all rows is never ordered inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import cents, to_timestamp_micros
from clickpath.operators.sessions import SESSION
from clickpath.operators.timeline import BUCKET, USER

# A session cut into time buckets: what ordered computations are keyed by.
PART = (*SESSION, BUCKET)



def session_touches(sessioned: DataFrame) -> DataFrame:
    """A session's events that carry a channel, ranked from the newest (``touch_rank``).

    Order: time, channel, event name, all descending.  The rank is the number of
    the session's touches in later buckets plus the rank inside the row's bucket.
    """
    touches = sessioned.filter(F.col("channel").isNotNull())
    local_w = Window.partitionBy(USER, "session_no", BUCKET).orderBy(
        F.col("ts").desc(), F.col("channel").desc(), F.col("event_name").desc()
    )
    ranked = touches.withColumn("_local_rank", F.row_number().over(local_w))
    per_bucket = ranked.groupBy(USER, "session_no", BUCKET).agg(F.count(F.lit(1)).alias("_cnt"))
    later = (
        Window.partitionBy(USER, "session_no")
        .orderBy(F.col(BUCKET).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_bucket = per_bucket.select(
        USER, "session_no", BUCKET, F.coalesce(F.sum("_cnt").over(later), F.lit(0)).alias("_later")
    )
    out = ranked.join(per_bucket, [USER, "session_no", BUCKET], "inner")
    return out.select(
        USER,
        "session_no",
        to_timestamp_micros("ts").alias("event_timestamp"),
        "event_name",
        "channel",
        (F.col("_later") + F.col("_local_rank")).cast("long").alias("touch_rank"),
    )


def last_touch(sessions: DataFrame) -> DataFrame:
    """Each session's latest touch: its time and channel.  Sessions without any are absent."""
    return sessions.where("last_channel IS NOT NULL").select(
        *SESSION, "session_id", "last_touch_at", F.col("last_channel").alias("channel")
    )


def attributed_events(sessioned: DataFrame) -> DataFrame:
    """Every sessionized row with ``attributed_channel``: its session's last touch, or NULL.

    ``sessioned`` is read twice, so it should be a stored table.  The channel
    comes from one row per session and time bucket, and is joined on the bucket
    too: a session holding a large share of all rows is spread over its buckets.
    """
    touch = F.when(F.col("channel").isNotNull(), F.struct("ts", "channel"))
    parts = sessioned.groupBy(*PART).agg(F.max(touch).alias("touch"))
    latest = F.max("touch").over(Window.partitionBy(*SESSION))
    channels = parts.select(*PART, latest["channel"].alias("attributed_channel"))
    return sessioned.join(channels, list(PART)).select(
        *SESSION,
        to_timestamp_micros("ts").alias("event_timestamp"),
        "event_name",
        "purchase_revenue_in_usd",
        "attributed_channel",
    )


def session_number_report(sessions: DataFrame, attributed: bool = True) -> DataFrame:
    """By session ordinal and last-touch channel: distinct visitors, mean revenue
    (unrounded, any event name) and purchase rows.

    A visitor has one session of each ordinal, so counting sessions counts
    visitors.  ``attributed=False`` reproduces the historical report whose
    attribution never matched: every channel is NULL.
    """
    channel = F.col("last_channel") if attributed else F.lit(None).cast("string")
    return sessions.groupBy(F.col("session_no").alias("session"), channel.alias("campaign")).agg(
        F.count("*").alias("total_count"),
        F.try_divide(
            F.sum("revenue_cents").cast("double"), (F.sum("revenue_rows") * 100).cast("double")
        ).alias("avg_purchase"),
        F.sum("purchases").alias("conversions"),
    )


def touches_and_purchases(sessioned: DataFrame) -> DataFrame:
    """The rows that decide what preceded a purchase, with the columns needed for it."""
    return sessioned.where((F.col("event_name") == "purchase") | F.col("channel").isNotNull()).select(
        *PART, "ts", "event_name", "channel", "purchase_revenue_in_usd", "transaction_id"
    )


def last_touch_before_conversion(rows: DataFrame) -> DataFrame:
    """For each purchase row, the channel of the latest touch in its session at or
    before the purchase time (greatest channel on a tie at that time), else NULL.

    ``rows`` is :func:`touches_and_purchases`, best as a stored table, since it is
    read twice.  Inside a bucket a running maximum over (time, channel) with a
    RANGE frame includes touches tied with the purchase; the maximum of the
    session's earlier buckets comes from a per-bucket table.
    """
    touch = F.when(F.col("channel").isNotNull(), F.struct("ts", "channel"))
    so_far = (
        Window.partitionBy(*PART).orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earlier = (
        Window.partitionBy(*SESSION).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    )
    before = (
        rows.groupBy(*PART)
        .agg(F.max(touch).alias("touch"))
        .select(*PART, F.max("touch").over(earlier).alias("touch_before"))
    )
    return (
        rows.withColumn("touch", F.max(touch).over(so_far))
        .where("event_name = 'purchase'")
        .join(before, list(PART))
        .select(
            *SESSION,
            to_timestamp_micros("ts").alias("event_timestamp"),
            "purchase_revenue_in_usd",
            "transaction_id",
            F.coalesce("touch", "touch_before")["channel"].alias("channel"),
        )
    )


def last_touch_revenue_by_channel(conversions: DataFrame) -> DataFrame:
    """Purchases, revenue, buyers and revenue share credited per last-touch channel.

    The share's total is summed over the finished rows, one per channel.
    """
    by_channel = conversions.groupBy("channel").agg(
        F.count("*").alias("purchases"),
        F.coalesce(F.sum(cents("purchase_revenue_in_usd")), F.lit(0)).alias("cents"),
        F.count_distinct(USER).alias("buyers"),
    )
    total = F.sum("cents").over(Window.partitionBy())
    return by_channel.select(
        "channel",
        "purchases",
        (F.col("cents").cast("double") / 100.0).alias("revenue"),
        "buyers",
        F.try_divide(F.col("cents").cast("double"), total.cast("double")).alias("revenue_share"),
    )
