"""A visitor's events in time order, computed without sending a visitor to one task.

Ordered computations per visitor (previous and next event, session starts and
ordinals) would normally use ``Window.partitionBy(visitor).orderBy(time)``.
That puts every event of a visitor into one task, and one monitoring client can
hold a large share of all rows.  Instead the timeline is cut into fixed time
buckets: windows run per (visitor, bucket), and a small per-bucket table, whose
size per visitor is bounded by the covered time span rather than by the number
of events, stitches neighbouring buckets together.

Sessions depend on times alone.  :func:`visitor_pauses` reduces the events to
the pauses between them; the timeout, the session starts and the sweep over
several timeouts all come from that narrow table, and the events themselves are
only read to be tagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import MICROS_PER_SECOND, utc_date, whole_seconds

USER = "user_pseudo_id"
TS = "ts"
BUCKET = "_bucket"

# Width of a timeline bucket.  Narrower buckets spread a heavy visitor over more
# tasks; wider ones make the per-bucket table smaller.
DEFAULT_BUCKET_SECONDS = 3600


def event_order(df: DataFrame) -> list[Column]:
    """Deterministic order of a visitor's rows: time, channel (NULLs last), name."""
    order = [F.col(TS).asc()]
    if "channel" in df.columns:
        order.append(F.col("channel").asc_nulls_last())
    order.append(F.col("event_name").asc())
    return order


def with_bucket(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Adds ``_bucket``: the index of the fixed time bucket holding each row."""
    if bucket_seconds <= 0:
        raise ValueError("bucket_seconds must be positive")
    width = bucket_seconds * MICROS_PER_SECOND
    ts = F.col(TS)
    start = ts - F.pmod(ts, F.lit(width))
    return events.withColumn(BUCKET, F.call_function("div", start, F.lit(width)))


def neighbours(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every row with ``prev_ts`` and ``next_ts``: the times of the visitor's
    previous and next row in event order (NULL at the ends of the timeline)."""
    rows = with_bucket(events, bucket_seconds)
    by_visitor = Window.partitionBy(USER).orderBy(BUCKET)
    edges = (
        rows.groupBy(USER, BUCKET)
        .agg(F.min(TS).alias("_first"), F.max(TS).alias("_last"))
        .select(
            USER,
            BUCKET,
            F.lag("_last").over(by_visitor).alias("_prev_last"),
            F.lead("_first").over(by_visitor).alias("_next_first"),
        )
    )
    inside = Window.partitionBy(USER, BUCKET).orderBy(*event_order(events))
    return (
        rows.withColumn("prev_ts", F.lag(TS).over(inside))
        .withColumn("next_ts", F.lead(TS).over(inside))
        .join(edges, [USER, BUCKET])
        .withColumn("prev_ts", F.coalesce("prev_ts", "_prev_last"))
        .withColumn("next_ts", F.coalesce("next_ts", "_next_first"))
        .drop("_prev_last", "_next_first", BUCKET)
    )


def visitor_pauses(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The pauses between a visitor's events, one row for each: visitor, bucket, ``prev``, ``at``.

    ``at`` is an event's time and ``prev`` the time of the event before it, for every
    event at least one whole second after its predecessor, so a bucket has at most one
    row per second.  The bucket's first event always has a row, whose ``prev`` lies in
    an earlier bucket or is NULL for the visitor's very first event.  That row alone
    has ``last``, the time of the bucket's last event.
    """
    # Dealt out here, so that both uses below read one shuffle.
    rows = with_bucket(events.select(USER, TS), bucket_seconds).repartition(USER, BUCKET)
    before = F.lag(TS).over(Window.partitionBy(USER, BUCKET).orderBy(TS))
    inside = rows.withColumn("prev", before).where(whole_seconds("prev", TS) > 0)
    buckets = rows.groupBy(USER, BUCKET).agg(F.min(TS).alias("at"), F.max(TS).alias("last"))
    by_visitor = Window.partitionBy(USER).orderBy(BUCKET)
    entries = buckets.withColumn("prev", F.lag("last").over(by_visitor))
    others = inside.withColumn("last", F.lit(None).cast("long")).withColumnRenamed(TS, "at")
    # A union keeps the columns of its first part as they were read; under new names
    # here, both parts are planned alike down to the shuffle, and Spark runs it once.
    columns = [F.col(c).alias(c) for c in (USER, BUCKET, "prev", "at", "last")]
    return entries.select(*columns).unionAll(others.select(*columns))


def timeout_gaps(pauses: DataFrame) -> DataFrame:
    """One ``gap`` per pair of consecutive events of a visitor on the same UTC date
    with a non-zero whole-second gap: the sample behind the derived timeout."""
    return pauses.where(utc_date("prev") == utc_date("at")).select(
        whole_seconds("prev", "at").alias("gap")
    ).where("gap <> 0")


def starts_session(timeout: Column) -> Column:
    """Whether a row of :func:`visitor_pauses` ends in a session start.

    A visitor's first event starts a session, and so does every event whose
    whole seconds since the one before exceed ``timeout``.  Under a NULL timeout
    each visitor has one session.
    """
    return F.col("prev").isNull() | F.coalesce(whole_seconds("prev", "at") > timeout, F.lit(False))


def assign_sessions(
    events: DataFrame,
    pauses: DataFrame,
    timeout: float | DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Tags every row with ``session_no``, ``session_start_at_us`` and
    ``next_session_start_at_us`` (epoch microseconds).

    ``pauses`` is :func:`visitor_pauses` of the same events and bucket width;
    ``timeout`` is a number of seconds or a frame of one row and column.

    Rows are joined on (visitor, bucket) to the bucket's session starts, without
    being sorted.  A task holds one narrow row per visitor and bucket for that, and
    none of the events.  Starts are more than ``timeout`` apart, so a bucket has
    very few of them.
    """
    if isinstance(timeout, DataFrame):
        pauses = pauses.crossJoin(F.broadcast(timeout.toDF("_timeout")))
    else:
        pauses = pauses.withColumn("_timeout", F.lit(float(timeout)))
    # Sessions start in few of the pauses, and every bucket has one row with ``last``.
    starts = F.when(starts_session(F.col("_timeout")), F.col("at"))
    buckets = (
        pauses.select(USER, BUCKET, "last", starts.alias("start"))
        .where("start IS NOT NULL OR last IS NOT NULL")
        .repartition(USER)
        .groupBy(USER, BUCKET)
        .agg(F.array_sort(F.collect_list("start")).alias("_starts"))
    )
    earlier = Window.partitionBy(USER).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(USER).orderBy(BUCKET).rowsBetween(1, Window.unboundedFollowing)
    offsets = buckets.select(
        USER,
        BUCKET,
        "_starts",
        F.coalesce(F.sum(F.size("_starts")).over(earlier), F.lit(0)).alias("_before"),
        F.max(F.array_max("_starts")).over(earlier).alias("_start_before"),
        F.min(F.array_min("_starts")).over(later).alias("_start_after"),
    )
    ts = F.col(TS)
    position = F.size(F.filter("_starts", lambda x: x <= ts))
    return (
        with_bucket(events, bucket_seconds)
        .join(offsets.hint("shuffle_hash"), [USER, BUCKET])
        .withColumn("_position", position)
        .withColumn("session_no", F.col("_before") + F.col("_position"))
        .withColumn(
            "session_start_at_us",
            F.coalesce(F.get("_starts", F.col("_position") - 1), F.col("_start_before")),
        )
        .withColumn(
            "next_session_start_at_us",
            F.coalesce(F.get("_starts", F.col("_position")), F.col("_start_after")),
        )
        .drop("_starts", "_before", "_start_before", "_start_after", "_position")
    )
