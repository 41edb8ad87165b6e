"""Sessionization: event gaps, the data-derived timeout, session ids and bounds.

Input is the prepared event frame of :mod:`clickpath.operators.events` (``ts``
in epoch microseconds, ``channel`` attached).  A session starts at a visitor's
first event and at every event whose whole-second gap from the visitor's
previous event exceeds the timeout.  The timeout is either fixed or derived as
mean + k * sample deviation of the same-day, non-zero gaps.

Reports do not go back to the events: :func:`session_days` reduces them to one
row per session and date, and everything else is an aggregation of those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import (
    cents,
    exact_mean,
    exact_stddev,
    long_mean,
    parse_event_date,
    to_timestamp_micros,
    utc_date,
    weekday_label,
    whole_seconds,
)
from clickpath.operators import timeline
from clickpath.operators.timeline import DEFAULT_BUCKET_SECONDS, USER
from clickpath.plans.storage import write_table

# Multiplier of the gap deviation in the derived timeout.
DEFAULT_K = 1.5
# Event names that open a visit rather than show a page; bounces ignore them.
IGNORED_FOR_BOUNCE = ("session_start", "first_visit")

SESSION = (USER, "session_no")

# How the columns of session-days combine, within a session or across parts.
DAY_TOTALS = {
    "start_us": F.min,
    "end_us": F.max,
    "event_count": F.sum,
    "pages_viewed": F.sum,
    "purchases": F.sum,
    "revenue_cents": F.sum,
    "revenue_rows": F.sum,
    "opening": F.min,
    "last_touch": F.max,
}


def event_gaps(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per event: whole seconds since the visitor's previous event and until the next.

    Both neighbours come from one ordering (time, channel NULLs last, name), so
    tied and repeated rows give 0.
    """
    nb = timeline.neighbours(events, bucket_seconds)
    return nb.select(
        USER,
        to_timestamp_micros("ts").alias("event_timestamp"),
        "event_name",
        "channel",
        whole_seconds("prev_ts", "ts").alias("inactivity_time"),
        to_timestamp_micros("next_ts").alias("next_event_timestamp"),
        whole_seconds("ts", "next_ts").alias("time_difference"),
    )


def session_threshold(pauses: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """One row: gap_count, average_inactivity_time, stdev and threshold = mean + k * stdev.

    ``pauses`` comes from :func:`timeline.visitor_pauses`.  Gaps are whole
    seconds between a visitor's consecutive events that fall on the same UTC
    date, zeros excluded.  Sums are exact integers, so the statistics do not
    depend on partitioning.
    """
    gap = F.col("gap")
    sums = timeline.timeout_gaps(pauses).agg(
        F.count(gap).alias("gap_count"),
        F.sum(gap).alias("s1"),
        F.sum((gap * gap).cast("decimal(38,0)")).alias("s2"),
    )
    n = F.col("gap_count")
    mean = F.when(n > 0, exact_mean(n, F.col("s1")))
    deviation = exact_stddev(n, F.col("s1"), F.col("s2"))
    return sums.select(
        "gap_count",
        mean.alias("average_inactivity_time"),
        deviation.alias("stdev"),
        (mean + F.lit(float(k)) * deviation).alias("threshold"),
    )


def sessionize(
    events: DataFrame,
    threshold: float | None = None,
    k: float = DEFAULT_K,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    run_dir: str | None = None,
) -> DataFrame:
    """Tags every event with its session.

    ``threshold`` is a fixed timeout in seconds; ``None`` derives it from the
    data with :func:`session_threshold`.  The derived timeout and the session
    starts both come from the pauses between events.  With a ``run_dir`` those
    are stored there, and ``events`` is scanned once to make them and once to be
    tagged; without one they are computed for each of the two uses.

    Adds ``session_no`` (1, 2, ... per visitor over the whole input),
    ``session_id`` (visitor-ordinal), and ``session_start_at_us`` /
    ``next_session_start_at_us`` in epoch microseconds.
    """
    pauses = timeline.visitor_pauses(events, bucket_seconds)
    if threshold is None:
        if run_dir is not None:
            pauses = write_table(pauses, f"{run_dir}/pauses")
        threshold = session_threshold(pauses, k).select("threshold")
    return timeline.assign_sessions(events, pauses, threshold, bucket_seconds).withColumn(
        "session_id", session_id()
    )


def session_id():
    """``<visitor>-<ordinal>``, the printed id of a session."""
    return F.concat(F.col(USER), F.lit("-"), F.col("session_no").cast("string"))


def sessionized_events(sessioned: DataFrame) -> DataFrame:
    """The public columns of a sessionized event frame."""
    return sessioned.select(
        USER,
        to_timestamp_micros("ts").alias("event_timestamp"),
        "event_name",
        "campaign",
        "channel",
        "purchase_revenue_in_usd",
        "session_no",
        "session_id",
        to_timestamp_micros("session_start_at_us").alias("session_start_at"),
        to_timestamp_micros("next_session_start_at_us").alias("next_session_start_at"),
    )


def session_days(
    sessioned: DataFrame, ignore: tuple[str, ...] = IGNORED_FOR_BOUNCE
) -> DataFrame:
    """One row per session and UTC date: bounds, counts, revenue, opening row, last touch.

    ``pages_viewed`` counts the events other than the names in ``ignore``.  The
    opening row is the first one ordered by time, channel (NULLs last) and event
    name.  ``last_touch`` is the latest event with a channel (greatest channel on
    a tie).  All of it is combined before the shuffle, so a session holding a
    large share of all rows stays small.
    """
    opening = F.struct(
        "ts", F.col("channel").isNull().alias("no_channel"), "channel", "event_name", "event_date", "category"
    )
    return sessioned.groupBy(*SESSION, utc_date("ts").alias("activity_date")).agg(
        F.min("ts").alias("start_us"),
        F.max("ts").alias("end_us"),
        F.count("*").alias("event_count"),
        F.count_if(~F.col("event_name").isin(list(ignore))).alias("pages_viewed"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.sum(cents("purchase_revenue_in_usd")).alias("revenue_cents"),
        F.count("purchase_revenue_in_usd").alias("revenue_rows"),
        F.min(opening).alias("opening"),
        F.max(F.when(F.col("channel").isNotNull(), F.struct("ts", "channel"))).alias("last_touch"),
    )


def combined_days(days: DataFrame, *keys: str) -> DataFrame:
    """Session-days combined into one row per ``keys``."""
    return days.groupBy(*keys).agg(*[how(c).alias(c) for c, how in DAY_TOTALS.items()])


def with_joined_numbers(parts: DataFrame, timeout_seconds: float) -> DataFrame:
    """Sessions or session-days of parts that were sessionized one by one, numbered as one whole.

    More events only shorten gaps, so events that share a session within a part
    share one in the whole.  Laid out by time, the parts' rows are therefore cut
    anew wherever the gap to all earlier ones exceeds the timeout.
    """
    in_order = Window.partitionBy(USER).orderBy("start_us", "end_us")
    reached = F.max("end_us").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (whole_seconds(reached, F.col("start_us")) > timeout_seconds)
    numbered = parts.withColumn("starts", starts.cast("long"))
    return numbered.withColumn("session_no", F.sum("starts").over(in_order))


def joined_sessions(days: DataFrame, timeout_seconds: float) -> DataFrame:
    """Session-days of the whole input, from those of its parts."""
    return combined_days(with_joined_numbers(days, timeout_seconds), *SESSION, "activity_date")


def session_summary(days: DataFrame) -> DataFrame:
    """One row per session with bounds, counts, revenue, opening row and last touch."""
    opening_date = parse_event_date("opening.event_date")
    return combined_days(days, *SESSION).select(
        *SESSION,
        session_id().alias("session_id"),
        to_timestamp_micros("start_us").alias("session_start_at"),
        to_timestamp_micros("end_us").alias("session_end_at"),
        whole_seconds("start_us", "end_us").alias("duration_seconds"),
        "event_count",
        "purchases",
        "revenue_cents",
        "revenue_rows",
        F.col("opening.channel").alias("opening_channel"),
        F.col("last_touch.channel").alias("last_channel"),
        to_timestamp_micros("last_touch.ts").alias("last_touch_at"),
        weekday_label(opening_date).alias("week_day"),
        opening_date.alias("opening_event_date"),
        F.col("opening.category").alias("opening_category"),
        utc_date("start_us").alias("start_date"),
        utc_date("end_us").alias("end_date"),
    )


def session_table(sessions: DataFrame) -> DataFrame:
    """Per session: start, end, whole-second duration, event count, opening channel,
    weekday of the opening row's reporting date, and UTC start date."""
    return sessions.select(
        USER,
        "session_no",
        "session_id",
        "session_start_at",
        "session_end_at",
        "duration_seconds",
        "event_count",
        "opening_channel",
        "week_day",
        "start_date",
    )


def session_starts(sessions: DataFrame) -> DataFrame:
    """One row per session start: id, start, the visitor's next start, weekday, channel."""
    by_visitor = Window.partitionBy(USER).orderBy("session_no")
    return sessions.select(
        "session_id",
        *SESSION,
        "session_start_at",
        F.lead("session_start_at").over(by_visitor).alias("next_session_start_at"),
        "week_day",
        F.col("opening_channel").alias("channel"),
    )


def session_day_activity(days: DataFrame) -> DataFrame:
    """Pages viewed per session and UTC date, for the dates with any."""
    return days.where("pages_viewed > 0").select(*SESSION, "activity_date", "pages_viewed")


def daily_session_duration(sessions: DataFrame) -> DataFrame:
    """Sessions and mean duration (zeros included) per UTC start date."""
    return sessions.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("sessions"), long_mean("duration_seconds").alias("duration")
    )


def sessions_per_visitor(sessions: DataFrame) -> DataFrame:
    """Per visitor: sessions, events, purchases, first/last session start, total duration."""
    return sessions.groupBy(USER).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("event_count").cast("long").alias("events"),
        F.sum("purchases").cast("long").alias("purchases"),
        F.min("session_start_at").alias("first_session_at"),
        F.max("session_start_at").alias("last_session_at"),
        F.sum("duration_seconds").cast("long").alias("total_duration_seconds"),
    )


def cross_midnight_sessions(sessions: DataFrame) -> DataFrame:
    """Per UTC start date: sessions, those ending on a later UTC date and their share,
    and sessions whose opening row's reporting date differs from the UTC date."""
    crossing = F.count_if(F.col("end_date") > F.col("start_date"))
    n = F.count(F.lit(1))
    return sessions.groupBy("start_date").agg(
        n.alias("sessions"),
        crossing.alias("crossing"),
        (crossing.cast("double") / n.cast("double")).alias("crossing_share"),
        F.count_if(F.col("opening_event_date") != F.col("start_date")).alias("local_date_differs"),
    )
