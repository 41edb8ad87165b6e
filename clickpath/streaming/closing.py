"""Visitor sessions handed out once, when nothing can change them any more.

Events come in daily exports, in which rows may be some days late.  After each
export, the watermark stands that many days before the latest event so far.  Rows
older than the watermark of their export are too late and are set aside.  So a
session whose timeout has passed at the watermark is final: it is handed out and
forgotten.  Only sessions that are still open are kept for the next export.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions import MICROS_PER_DAY, to_timestamp_micros, whole_seconds
from clickpath.operators.events import prepare_events
from clickpath.operators.sessions import SESSION, with_joined_numbers
from clickpath.operators.timeline import BUCKET, DEFAULT_BUCKET_SECONDS, USER, with_bucket
from clickpath.plans.storage import is_written

DAYS_LATE = 3
PROGRESS = "run long, last_export string, latest_us long, part string"
OPENING = "struct<ts:bigint,no_channel:boolean,channel:string,event_name:string>"
SESSIONS = f"{USER} string, start_us long, end_us long, event_count long, opening {OPENING}, closed boolean"


def split_late_rows(
    exports: DataFrame, latest_us: int | None, days_late: int = DAYS_LATE
) -> tuple[DataFrame, DataFrame]:
    """The rows that count, and those older than the watermark of their export.

    ``latest_us`` is the latest event time before these exports.  An export's
    watermark comes from all exports before it, of which there is one a day.
    """
    before = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = (
        exports.groupBy("event_date")
        .agg(F.max("event_timestamp").alias("latest"))
        .select(
            F.col("event_date").alias("export"),
            F.greatest(F.max("latest").over(before), F.lit(latest_us).cast("long")).alias("latest_before"),
        )
    )
    rows = exports.join(F.broadcast(watermarks), F.col("event_date") == F.col("export"))
    late = F.coalesce(
        F.col("event_timestamp") < F.col("latest_before") - days_late * MICROS_PER_DAY, F.lit(False)
    )
    return rows.where(~late).select(*exports.columns), rows.where(late).select(*exports.columns)


def session_parts(events: DataFrame, timeout_seconds: float, bucket_seconds: int) -> DataFrame:
    """Events summed up by visitor and time bucket.

    No bucket is wider than the timeout, so its events belong to one session.
    """
    opening = F.struct("ts", F.col("channel").isNull().alias("no_channel"), "channel", "event_name")
    return (
        with_bucket(events, max(1, min(bucket_seconds, int(timeout_seconds))))
        .groupBy(USER, BUCKET)
        .agg(
            F.min("ts").alias("start_us"),
            F.max("ts").alias("end_us"),
            F.count("*").alias("event_count"),
            F.min(opening).alias("opening"),
        )
        .drop(BUCKET)
    )


def sessions_so_far(
    events: DataFrame, still_open: DataFrame, timeout_seconds: float, bucket_seconds: int
) -> DataFrame:
    """Sessions of new events, joined with the open ones that they continue."""
    parts = session_parts(events, timeout_seconds, bucket_seconds)
    return (
        with_joined_numbers(parts.unionByName(still_open), timeout_seconds)
        .groupBy(*SESSION)
        .agg(
            F.min("start_us").alias("start_us"),
            F.max("end_us").alias("end_us"),
            F.sum("event_count").alias("event_count"),
            F.min("opening").alias("opening"),
        )
        .drop("session_no")
    )


def closed_sessions(
    exports: DataFrame,
    channel_map: DataFrame,
    state_dir: str,
    timeout_seconds: float,
    days_late: int = DAYS_LATE,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Take in the exports that came since the last run; return all sessions closed so far.

    ``exports`` is the raw event table, in which an ``event_date`` is complete once it
    appears; only dates after the last one taken in are read.  Several at once give
    the same sessions as one after the other.

    Below ``state_dir``, each run adds a part with the sessions that it closed and
    those it leaves open, and one with its late rows.  A part counts once
    ``progress`` names it, so a run that was cut off is simply done again.
    """
    spark = exports.sparkSession
    done = _last_run(spark, state_dir)
    if done is not None:
        exports = exports.where(F.col("event_date") > done.last_export)
    newest = exports.agg(F.max("event_date").alias("export"), F.max("event_timestamp").alias("latest")).first()
    if newest.export is not None:
        latest_us = max(newest.latest, done.latest_us if done else newest.latest)
        part = uuid.uuid4().hex[:12]
        on_time, late = split_late_rows(exports, done and done.latest_us, days_late)
        late.write.parquet(f"{state_dir}/late/{part}")
        still_open = _part(spark, state_dir, [done.part]).where("NOT closed") if done else _part(spark, state_dir, [])
        sessions = sessions_so_far(
            prepare_events(on_time, channel_map), still_open.drop("closed"), timeout_seconds, bucket_seconds
        )
        silence = whole_seconds(F.col("end_us"), F.lit(latest_us - days_late * MICROS_PER_DAY))
        sessions.withColumn("closed", silence > timeout_seconds).write.parquet(f"{state_dir}/sessions/{part}")
        progress = [((done.run if done else 0) + 1, newest.export, latest_us, part)]
        spark.createDataFrame(progress, PROGRESS).coalesce(1).write.mode("append").parquet(f"{state_dir}/progress")
    return _part(spark, state_dir, _parts(spark, state_dir)).where("closed").select(
        USER,
        to_timestamp_micros("start_us").alias("session_start_at"),
        to_timestamp_micros("end_us").alias("session_end_at"),
        whole_seconds("start_us", "end_us").alias("duration_seconds"),
        "event_count",
        F.col("opening.channel").alias("opening_channel"),
    )


def late_rows(spark: SparkSession, state_dir: str, schema) -> DataFrame:
    """The rows that came too late to count, of all runs."""
    paths = [f"{state_dir}/late/{part}" for part in _parts(spark, state_dir)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _progress(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/progress"
    return spark.read.schema(PROGRESS).parquet(path) if is_written(spark, path) else spark.createDataFrame([], PROGRESS)


def _last_run(spark: SparkSession, state_dir: str):
    return _progress(spark, state_dir).orderBy(F.desc("run")).first()


def _parts(spark: SparkSession, state_dir: str) -> list[str]:
    return [r.part for r in _progress(spark, state_dir).orderBy("run").select("part").collect()]


def _part(spark: SparkSession, state_dir: str, parts: list[str]) -> DataFrame:
    paths = [f"{state_dir}/sessions/{part}" for part in parts]
    return spark.read.schema(SESSIONS).parquet(*paths) if paths else spark.createDataFrame([], SESSIONS)
