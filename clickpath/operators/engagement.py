"""Engagement and marketing reports over events, sessions and session-days.

Daily figures use the UTC date of the event time; weekday labels use the
reporting date of the session's opening row.  Every report is an aggregation
with map-side partial aggregation; the daily report joins day-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import long_mean, money_mean_2dp, round_mean_2dp, utc_date, whole_seconds
from clickpath.operators.sessions import SESSION, session_day_activity
from clickpath.operators.timeline import USER, starts_session

# Timeout multipliers of the sensitivity sweep.
SWEEP_KS = (1.0, 1.5, 2.0, 3.0)


def daily_conversions(events: DataFrame, conversion: str = "purchase") -> DataFrame:
    """Per UTC date: purchase rows, mean revenue to cents (any event name, halves away
    from zero, from the exact mean) and distinct visitors."""
    return events.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count_if(F.col("event_name") == conversion).alias("conversions"),
        money_mean_2dp("purchase_revenue_in_usd").alias("avg_purchase"),
        F.count_distinct(USER).alias("user_count"),
    )


def daily_bounces(activity: DataFrame) -> DataFrame:
    """Bounced session-dates (exactly one page viewed) per UTC date; no row without bounces."""
    return (
        activity.filter(F.col("pages_viewed") == 1)
        .groupBy(F.col("activity_date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("bounced_users"))
    )


def daily_bounce_rate(activity: DataFrame) -> DataFrame:
    """Session-dates, bounced session-dates and their ratio per UTC date."""
    n = F.count(F.lit(1))
    bounced = F.count_if(F.col("pages_viewed") == 1)
    return activity.groupBy(F.col("activity_date").alias("event_date")).agg(
        n.alias("session_days"),
        bounced.alias("bounced"),
        (bounced.cast("double") / n.cast("double")).alias("bounce_rate"),
    )


def _daily_totals(days: DataFrame, *keys: str) -> DataFrame:
    """Purchases, mean revenue to cents, visitors and active sessions of session-days."""
    return days.withColumnRenamed("activity_date", "event_date").groupBy("event_date", *keys).agg(
        F.sum("purchases").alias("conversions"),
        round_mean_2dp(F.sum("revenue_cents"), F.sum("revenue_rows") * 100).alias("avg_purchase"),
        F.count_distinct(USER).alias("user_count"),
        F.count("*").alias("sessions"),
    )


def daily_metrics(days: DataFrame) -> DataFrame:
    """The daily marketing report: conversions, mean revenue and visitors per UTC date,
    with mean session duration by start date and bounced sessions attached.

    ``days`` are session-days, best as a stored table, since three aggregations
    read them.  ``duration`` is NULL on a day where no session starts and
    ``bounced_users`` NULL on a day without bounces.  The joins are between
    tables of one row per date.
    """
    durations = (
        days.groupBy(*SESSION)
        .agg(F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"))
        .withColumn("seconds", whole_seconds("start_us", "end_us"))
        .groupBy(utc_date("start_us").alias("event_date"))
        .agg(long_mean("seconds").alias("duration"))
    )
    return (
        _daily_totals(days)
        .join(durations, "event_date", "left")
        .join(daily_bounces(session_day_activity(days)), "event_date", "left")
        .select(
            "event_date", "conversions", "avg_purchase", "user_count", "duration", "bounced_users"
        )
        .orderBy("event_date")
    )


def campaign_weekday_report(sessions: DataFrame) -> DataFrame:
    """Sessions and mean duration by opening channel and weekday; NULL channel dropped."""
    return (
        sessions.filter(F.col("opening_channel").isNotNull())
        .groupBy(F.col("opening_channel").alias("campaign"), "week_day")
        .agg(
            F.count(F.lit(1)).alias("sessions_count"),
            long_mean("duration_seconds").alias("average_session_duration"),
        )
    )


def device_weekday_report(sessions: DataFrame) -> DataFrame:
    """Sessions and mean duration by the opening row's device class and weekday."""
    return sessions.groupBy(F.col("opening_category").alias("category"), "week_day").agg(
        F.count(F.lit(1)).alias("sessions_count"),
        long_mean("duration_seconds").alias("average_session_duration"),
    )


def _conversion_cols():
    """(session count, converting-session count) aggregates over a session frame."""
    n = F.count(F.lit(1))
    conv = F.count_if(F.col("purchases") > 0)
    return n, conv


def weekday_revenue_by_channel(sessions: DataFrame) -> DataFrame:
    """Sessions, converting sessions, revenue and conversion rate by opening channel
    and weekday, NULL channel included."""
    n, conv = _conversion_cols()
    return sessions.groupBy("opening_channel", "week_day").agg(
        n.alias("sessions"),
        conv.alias("converting_sessions"),
        (F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("double") / 100.0).alias("revenue"),
        (conv.cast("double") / n.cast("double")).alias("conversion_rate"),
    )


def channel_daily_conversion_rate(sessions: DataFrame) -> DataFrame:
    """Per UTC start date and opening channel: sessions, converting sessions, ratio."""
    n, conv = _conversion_cols()
    return sessions.groupBy("start_date", "opening_channel").agg(
        n.alias("sessions"),
        conv.alias("converting_sessions"),
        (conv.cast("double") / n.cast("double")).alias("conversion_rate"),
    )


def daily_metrics_by_channel(days: DataFrame) -> DataFrame:
    """Per UTC date and the session's last-touch channel: purchases, mean revenue to
    cents, visitors and active sessions."""
    latest = F.max("last_touch").over(Window.partitionBy(*SESSION))
    return _daily_totals(days.withColumn("channel", latest["channel"]), "channel")


def bounce_rate_by_channel(days: DataFrame) -> DataFrame:
    """Bounce rate of session-dates by the session's opening channel (NULL its own group)."""
    opening = F.min("opening").over(Window.partitionBy(*SESSION))
    n = F.count("*")
    bounced = F.count_if(F.col("pages_viewed") == 1)
    return (
        days.withColumn("opening_channel", opening["channel"])
        .where("pages_viewed > 0")
        .groupBy("opening_channel")
        .agg(
            n.alias("session_days"),
            bounced.alias("bounced"),
            (bounced.cast("double") / n.cast("double")).alias("bounce_rate"),
        )
    )


def session_threshold_sweep(
    pauses: DataFrame, stats: DataFrame, ks: tuple[float, ...] = SWEEP_KS
) -> DataFrame:
    """Threshold, session count and mean session duration for each multiplier k.

    ``stats`` is the one-row output of ``session_threshold``.  Sessions lie
    between the pauses that exceed a timeout, so all timeouts are tried on
    ``pauses`` at once and no event is tagged.
    """
    timeout = lambda k: F.col("average_inactivity_time") + F.lit(float(k)) * F.col("stdev")
    choices = F.array(*[F.struct(F.lit(float(k)).alias("k"), timeout(k).alias("threshold")) for k in ks])
    timeouts = stats.select(F.explode(choices).alias("choice")).select("choice.*")
    visitor = Window.partitionBy("k", USER)
    starts = (
        pauses.crossJoin(F.broadcast(timeouts))
        .where(starts_session(F.col("threshold")) | F.col("last").isNotNull())
        .withColumn("visitor_end", F.max("last").over(visitor))
        .where(starts_session(F.col("threshold")))
    )
    end = F.coalesce(F.lead("prev").over(visitor.orderBy("at")), F.col("visitor_end"))
    durations = starts.select("k", whole_seconds("at", end).alias("seconds"))
    found = durations.groupBy("k").agg(
        F.count("*").alias("sessions"), long_mean("seconds").alias("mean_duration_seconds")
    )
    return timeouts.join(found, "k", "left").select(
        "k", "threshold", F.coalesce("sessions", F.lit(0)).alias("sessions"), "mean_duration_seconds"
    )
