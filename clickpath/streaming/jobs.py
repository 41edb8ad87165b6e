"""The reports that are kept current over the event stream.

Late rows need no watermark: they arrive in a later batch and are combined with
what earlier ones left of the same visitor and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions import cents, round_mean_2dp, utc_date, whole_minutes
from clickpath.operators import funnel, ingest, purchase, sessions
from clickpath.operators.events import clean_events, prepare_events
from clickpath.operators.timeline import USER
from clickpath.plans.storage import new_run_dir, write_table
from clickpath.streaming.partials import drain, event_stream


def daily_conversions(spark: SparkSession, events: str, state_dir: str, **options) -> DataFrame:
    """Purchases, mean revenue and exact distinct visitors per UTC date.

    A part has one row per visitor and date.
    """
    totals = ["conversions", "revenue_cents", "revenue_rows"]

    def reduce(batch: DataFrame) -> DataFrame:
        return clean_events(batch).groupBy(utc_date("ts").alias("event_date"), USER).agg(
            F.count_if(F.col("event_name") == "purchase").alias("conversions"),
            F.sum(cents("purchase_revenue_in_usd")).alias("revenue_cents"),
            F.count("purchase_revenue_in_usd").alias("revenue_rows"),
        )

    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy("event_date", USER).agg(*[F.sum(c).alias(c) for c in totals])

    visitor_days = drain(event_stream(spark, events), state_dir, reduce, combine, **options)
    return visitor_days.groupBy("event_date").agg(
        F.sum("conversions").alias("conversions"),
        round_mean_2dp(F.sum("revenue_cents"), F.sum("revenue_rows") * 100).alias("avg_purchase"),
        F.count("*").alias("user_count"),
    )


def checkout_funnel(
    spark: SparkSession, events: str, state_dir: str, steps: tuple[str, str, str], **options
) -> DataFrame:
    """The checkout funnel per reporting date.  A part has each visitor-day's first step times."""
    times = ["ship_us", "pay_us", "buy_us"]

    def reduce(batch: DataFrame) -> DataFrame:
        return funnel.step_times(clean_events(batch), steps)

    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy("event_date", USER).agg(*[F.min(c).alias(c) for c in times])

    visitor_days = drain(event_stream(spark, events), state_dir, reduce, combine, **options)
    return funnel.funnel_by_date(visitor_days.where("ship_us IS NOT NULL"))


def session_days(
    spark: SparkSession,
    events: str,
    state_dir: str,
    channel_map: DataFrame,
    timeout_seconds: float,
    **options,
) -> DataFrame:
    """Session-days under a fixed timeout.

    A batch is sessionized by itself; where its sessions meet those of other
    batches, they are joined.  So a late row costs no second look at old events.
    """

    def reduce(batch: DataFrame) -> DataFrame:
        rows = prepare_events(batch, channel_map)
        return sessions.session_days(sessions.sessionize(rows, timeout_seconds))

    def combine(parts: DataFrame) -> DataFrame:
        return sessions.joined_sessions(parts, timeout_seconds)

    return drain(event_stream(spark, events), state_dir, reduce, combine, **options)


def time_to_purchase(spark: SparkSession, events: str, state_dir: str, **options) -> DataFrame:
    """Trimmed time from first event to first purchase per reporting date.

    A part has one row per visitor, date and instant, since an event that shares
    its instant with a purchase may come in another batch.  The events at first
    purchases are counted by date and minutes once and stored, since the cut-off and
    the report both come from that small table.
    """
    keys = ["event_date", USER, "ts"]
    totals = ["candidates", "valued", "bought"]

    def reduce(batch: DataFrame) -> DataFrame:
        return clean_events(batch).groupBy(*keys).agg(
            F.count("*").alias("candidates"),
            F.count_if(F.col("event_value_in_usd") > 0).alias("valued"),
            F.count_if(F.col("event_name") == "purchase").alias("bought"),
        )

    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals])

    instants = drain(event_stream(spark, events), state_dir, reduce, combine, **options)
    name = F.when(F.col("bought") > 0, "purchase").otherwise("other")
    buyers = purchase.visit_and_purchase(instants.withColumn("event_name", name))
    found = (
        instants.drop("event_date")
        .join(buyers.withColumnRenamed("purchase_us", "ts"), [USER, "ts"])
        .groupBy("event_date", whole_minutes("visit_us", "ts").alias("time_difference"))
        .agg(F.sum("candidates").alias("candidates"), F.sum("valued").alias("valued"))
    )
    found = write_table(found, new_run_dir(spark, "purchase_minutes"))
    stats = purchase.duration_stats(found, rows="candidates")
    cut = F.col("average") + F.lit(purchase.DEFAULT_OUTLIER_K) * F.col("standard_deviation")
    minutes = F.sum(F.col("time_difference") * F.col("valued")).cast("double")
    return (
        found.crossJoin(F.broadcast(stats.select(cut.alias("cut"))))
        .where((F.col("time_difference") < F.col("cut")) & (F.col("valued") > 0))
        .groupBy("event_date")
        .agg(F.sum("valued").alias("purchases"), (minutes / F.sum("valued")).alias("avg_time_to_purchase"))
    )


def ingest_events(spark: SparkSession, events: str, state_dir: str) -> DataFrame:
    """Append valid rows to ``events`` and the others, with the reason, to ``quarantine``.

    Spark's file sink commits each batch once, so a restart neither loses nor
    repeats rows.
    """
    checked = ingest.with_reject_reason(event_stream(spark, events))
    clean = ingest.typed_events(checked)
    for name, rows in (("events", clean), ("quarantine", ingest.quarantined_events(checked))):
        writer = rows.writeStream.format("parquet").option("path", f"{state_dir}/{name}")
        writer = writer.option("checkpointLocation", f"{state_dir}/{name}-checkpoint")
        writer = writer.partitionBy("event_date") if name == "events" else writer
        writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(clean.schema).parquet(f"{state_dir}/events").select(*clean.columns)
