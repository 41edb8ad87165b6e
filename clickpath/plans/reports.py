"""Reports and jobs over a folder of tables: one function per report.

Each function takes a Spark session and the folder holding the shop's tables
(``raw_events``, ``channel_map``, ``funnel_steps``, ``intraday_events`` as
Parquet), reads them with declared schemas and returns the report.  What a
report reads more than once is first written under the shared folder named by
``spark.checkpoint.dir``, so calling the function may run jobs.  Functions
documented as jobs also write their result there (or to ``output_dir``) and
return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions import MICROS_PER_DAY
from clickpath.operators import approx, attribution, cube, engagement, funnel, identities, ingest, intervals
from clickpath.operators import journeys, machines, navigation, ordered_funnel, orders, pause_mixture, propensity
from clickpath.operators import purchase, quality, repair, retention, rolling, sequences, survival, unusual
from clickpath.operators import sessions as S
from clickpath.operators import timeline, weekdays
from clickpath.operators.events import marketing_events as _marketing_events
from clickpath.operators.events import prepare_events
from clickpath.plans.storage import has_parts, is_written, new_run_dir, write_table, write_version
from clickpath.sources import (
    event_scan,
    read_raw_events,
    read_channel_map,
    read_funnel_steps,
    read_intraday_events,
    table_path,
)
from clickpath.streaming import closing
from clickpath.streaming import jobs as streams

# The fixed inactivity timeout, in seconds, of the fixed-timeout session reports.
FIXED_TIMEOUT_SECONDS = 4000
# Seconds per timeline bucket; set it lower when a visitor's hour outgrows a task.
BUCKET_CONF = "spark.clickpath.bucketSeconds"


def use_utc(spark: SparkSession) -> None:
    """Report timestamps in UTC, the time zone of the event clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return event_scan(spark, tables_dir)


def channel_map_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_channel_map(spark, table_path(tables_dir, "channel_map"))


def events_table(spark: SparkSession, tables_dir: str, channels: bool = True) -> DataFrame:
    """Events with a visitor id, ``ts`` in micros, and ``channel`` when asked."""
    raw = raw_table(spark, tables_dir)
    return prepare_events(raw, channel_map_table(spark, tables_dir) if channels else None)


def bucket_seconds(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_CONF, str(timeline.DEFAULT_BUCKET_SECONDS)))


def pauses_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pauses between each visitor's events."""
    events = events_table(spark, tables_dir, channels=False)
    return timeline.visitor_pauses(events, bucket_seconds(spark))


def sessioned_table(
    spark: SparkSession, tables_dir: str, threshold: float | None = None
) -> DataFrame:
    """Events with their session; the pauses behind a derived timeout are stored."""
    events = events_table(spark, tables_dir)
    run_dir = new_run_dir(spark, "sessionize")
    return S.sessionize(events, threshold, bucket_seconds=bucket_seconds(spark), run_dir=run_dir)


def session_days_table(
    spark: SparkSession, tables_dir: str, threshold: float | None = None
) -> DataFrame:
    return S.session_days(sessioned_table(spark, tables_dir, threshold))


def sessions_table(
    spark: SparkSession, tables_dir: str, threshold: float | None = None
) -> DataFrame:
    return S.session_summary(session_days_table(spark, tables_dir, threshold))


# Preparation and sessionization ------------------------------------------------


def marketing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _marketing_events(events_table(spark, tables_dir))


def event_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.event_gaps(events_table(spark, tables_dir), bucket_seconds(spark))


def session_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_threshold(pauses_table(spark, tables_dir))


def sessionized_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sessionized_events(sessioned_table(spark, tables_dir))


def session_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_starts(sessions_table(spark, tables_dir))


def session_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_table(sessions_table(spark, tables_dir))


def sessions_fixed_timeout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_table(sessions_table(spark, tables_dir, FIXED_TIMEOUT_SECONDS))


def session_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_day_activity(session_days_table(spark, tables_dir))


def daily_session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_session_duration(sessions_table(spark, tables_dir))


def daily_bounces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.daily_bounces(session_day_activity(spark, tables_dir))


def daily_bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.daily_bounce_rate(session_day_activity(spark, tables_dir))


def daily_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.daily_conversions(events_table(spark, tables_dir, channels=False))


def sessions_per_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sessions_per_visitor(sessions_table(spark, tables_dir))


def cross_midnight_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.cross_midnight_sessions(sessions_table(spark, tables_dir))


def session_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    pauses = write_table(pauses_table(spark, tables_dir), new_run_dir(spark, "threshold_sweep"))
    return engagement.session_threshold_sweep(pauses, S.session_threshold(pauses))


def session_timeout_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A timeout between the pauses within a visit and those between visits."""
    gaps = timeline.timeout_gaps(pauses_table(spark, tables_dir))
    return pause_mixture.session_timeout_mixture(pause_mixture.counted_gaps(gaps))


# Marketing reports ---------------------------------------------------------------


def marketing_daily_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Job: sessionize with the derived timeout and write the daily marketing report."""
    days = write_table(session_days_table(spark, tables_dir), new_run_dir(spark, "session_days"))
    out = output_dir or new_run_dir(spark, "marketing_daily_report")
    return write_table(engagement.daily_metrics(days), out).orderBy("event_date")


def marketing_reports_batch(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Job: sessionize once, write the session table and the weekday, session-ordinal
    and daily reports from that one assignment; return the daily report.

    One row per session and date is written first and every report reads it
    back, so all outputs rest on one session assignment and a lost executor
    never re-runs the sessionization.
    """
    out = output_dir or new_run_dir(spark, "marketing_reports")
    days = write_table(session_days_table(spark, tables_dir), f"{out}/session_days")
    sessions = write_table(S.session_summary(days), f"{out}/sessions")
    write_table(S.session_table(sessions), f"{out}/session_table")
    write_table(engagement.campaign_weekday_report(sessions), f"{out}/campaign_weekday_report")
    write_table(attribution.session_number_report(sessions), f"{out}/session_number_report")
    return write_table(engagement.daily_metrics(days), f"{out}/daily_report").orderBy("event_date")


def campaign_weekday_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.campaign_weekday_report(sessions_table(spark, tables_dir))


def campaign_weekday_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday report with the bounds between which each mean duration lies."""
    durations = intervals.sessions_per_duration(sessions_table(spark, tables_dir))
    return intervals.mean_duration_intervals(
        write_table(durations, new_run_dir(spark, "campaign_weekday_intervals"))
    )


def device_weekday_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.device_weekday_report(sessions_table(spark, tables_dir))


def weekday_revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.weekday_revenue_by_channel(sessions_table(spark, tables_dir))


def channel_daily_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.channel_daily_conversion_rate(sessions_table(spark, tables_dir))


def bounce_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.bounce_rate_by_channel(session_days_table(spark, tables_dir))


def session_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    touches = sessioned_table(spark, tables_dir).where(F.col("channel").isNotNull()).select(
        *attribution.PART, "ts", "event_name", "channel"
    )
    return attribution.session_touches(write_table(touches, new_run_dir(spark, "session_touches")))


def last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.last_touch(sessions_table(spark, tables_dir))


def attributed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessioned = sessioned_table(spark, tables_dir).select(
        *attribution.PART, "ts", "event_name", "channel", "purchase_revenue_in_usd"
    )
    return attribution.attributed_events(
        write_table(sessioned, new_run_dir(spark, "attributed_events"))
    )


def session_number_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.session_number_report(sessions_table(spark, tables_dir))


def session_number_report_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.session_number_report(sessions_table(spark, tables_dir), attributed=False)


def daily_metrics_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.daily_metrics_by_channel(session_days_table(spark, tables_dir))


def last_touch_before_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = attribution.touches_and_purchases(sessioned_table(spark, tables_dir))
    return attribution.last_touch_before_conversion(
        write_table(rows, new_run_dir(spark, "touches_and_purchases"))
    )


def last_touch_revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.last_touch_revenue_by_channel(
        last_touch_before_conversion(spark, tables_dir)
    )


def channel_removal_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.channel_removal_effect(sessions_table(spark, tables_dir))


def weekday_duration_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = sessions_table(spark, tables_dir).select("opening_channel", "duration_seconds", "week_day")
    return weekdays.weekday_duration_test(write_table(sessions, new_run_dir(spark, "session_durations")))


def session_cube(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Job: sessions by channel, weekday, device class and country, with all subtotals."""
    groups = cube.session_groups(sessioned_table(spark, tables_dir))
    return write_table(cube.session_cube(groups), output_dir or new_run_dir(spark, "session_cube"))


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of the daily report that are out of line with their weekday."""
    return unusual.unusual_days(marketing_daily_report(spark, tables_dir))


# Visitors, pages and orders --------------------------------------------------------


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.visitor_retention(events_table(spark, tables_dir, channels=False))


def rolling_visitors(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, since: str | None = None
) -> DataFrame:
    """Job: estimated visitors of 7 and 28 days up to every date.

    ``store_dir`` keeps one summary per UTC date.  Given it again, a run reads the
    events from the last stored date on, since that one may have been incomplete.
    ``since``, a date like 2024-03-01, makes the summaries from then on anew, for
    rows that arrived late.
    """
    path = f"{store_dir or new_run_dir(spark, 'rolling_visitors')}/summaries"
    events, run = events_table(spark, tables_dir, channels=False), 1
    if is_written(spark, path):
        last = spark.read.parquet(path).agg(
            F.max("run").alias("run"), F.unix_date(F.least(F.max("event_date"), F.lit(since).cast("date"))).alias("day")
        ).first()
        run = last.run + 1
        events = events.where(F.col("ts") >= last.day * MICROS_PER_DAY)
    rolling.daily_summaries(events).withColumn("run", F.lit(run)).write.mode("append").parquet(path)
    return rolling.rolling_visitors(rolling.latest_summaries(spark.read.parquet(path)))


def buyer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor ids that belong to one buyer, because they share orders."""
    out = new_run_dir(spark, "buyer_identities")
    pairs = identities.ordering_visitors(orders.purchase_rows(raw_table(spark, tables_dir)))
    pairs = write_table(pairs, f"{out}/pairs")
    return identities.buyer_identities(pairs, identities.buyer_of_each_visitor(pairs, out))


def page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "page_flow")
    views = write_table(navigation.page_views(sessioned_table(spark, tables_dir)), f"{out}/views")
    return navigation.page_flow(write_table(navigation.page_transitions(views), f"{out}/transitions"))


def frequent_page_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of pages that at least 1% of the sessions follow."""
    out = new_run_dir(spark, "frequent_page_sequences")
    views = write_table(navigation.page_views(sessioned_table(spark, tables_dir)), f"{out}/views")
    return sequences.frequent_page_sequences(views, out)


def order_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Job: write one row per sound order, and the other purchase rows with a reason
    to ``quarantine``; return the orders."""
    out = output_dir or new_run_dir(spark, "order_table")
    purchases = orders.purchase_rows(raw_table(spark, tables_dir))
    checked = write_table(orders.orders(purchases), f"{out}/checked")
    write_table(orders.doubtful_purchases(purchases, checked), f"{out}/quarantine")
    return write_table(checked.where("sound").drop("sound"), f"{out}/orders")


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = propensity.early_sessions(sessioned_table(spark, tables_dir))
    return propensity.purchase_propensity(write_table(sessions, new_run_dir(spark, "early_sessions")))


# Data quality --------------------------------------------------------------------


def unmapped_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmapped_campaigns(
        raw_table(spark, tables_dir), channel_map_table(spark, tables_dir)
    )


def event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_quality_report(
        raw_table(spark, tables_dir), channel_map_table(spark, tables_dir)
    )


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_events(raw_table(spark, tables_dir))


def campaign_repair(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Job: write the channel map with misspelt campaigns added to ``channel_map``; return
    these campaigns with their events and the sessions that the channel reports gain."""
    out = output_dir or new_run_dir(spark, "campaign_repair")
    channel_map = channel_map_table(spark, tables_dir)
    repaired = repair.repaired_campaigns(raw_table(spark, tables_dir), channel_map)
    repaired = write_table(repaired, f"{out}/campaigns")
    write_table(repair.repaired_channel_map(channel_map, repaired), f"{out}/channel_map")
    gained = repair.with_sessions_gained(repaired, sessioned_table(spark, tables_dir))
    return write_table(gained, f"{out}/report")


def automated_visitors(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Job: write the visitor ids that are machines to ``visitors``; return the daily
    marketing report without them, beside the one with everyone.

    The session timeout is derived anew from people's pauses alone.
    """
    out = output_dir or new_run_dir(spark, "automated_visitors")
    events = events_table(spark, tables_dir)
    found = write_table(machines.automated_visitors(machines.visitor_hours(events)), f"{out}/visitors")
    people = S.sessionize(
        events.join(found.select(timeline.USER), timeline.USER, "left_anti"),
        bucket_seconds=bucket_seconds(spark),
        run_dir=out,
    )
    report = engagement.daily_metrics(write_table(S.session_days(people), f"{out}/session_days"))
    compared = machines.compared_reports(report, marketing_daily_report(spark, tables_dir))
    return write_table(compared, f"{out}/report").orderBy("event_date")


# Checkout funnel -----------------------------------------------------------------


def _funnel(spark: SparkSession, tables_dir: str, dims: tuple[str, ...] = ()) -> DataFrame:
    steps = funnel.funnel_step_names(
        read_funnel_steps(spark, table_path(tables_dir, "funnel_steps"))
    )
    return funnel.funnel_table(events_table(spark, tables_dir, channels=False), steps, dims)


def checkout_user_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.checkout_user_days(_funnel(spark, tables_dir))


def checkout_funnel_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Job: the one-row checkout funnel report, written as a table."""
    report = funnel.funnel_summary(_funnel(spark, tables_dir))
    return write_table(report, output_dir or new_run_dir(spark, "checkout_funnel_report"))


def funnel_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_by_date(_funnel(spark, tables_dir))


def funnel_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_summary(_funnel(spark, tables_dir, ("category",)), by=("category",))


def funnel_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_summary(_funnel(spark, tables_dir, ("country",)), by=("country",))


def ordered_checkout_funnel(
    spark: SparkSession, tables_dir: str, limit_seconds: int = ordered_funnel.LIMIT_SECONDS
) -> DataFrame:
    """Visitors who take the checkout steps in order and within the time limit."""
    steps = funnel.funnel_step_names(read_funnel_steps(spark, table_path(tables_dir, "funnel_steps")))
    events = events_table(spark, tables_dir, channels=False)
    attempts = ordered_funnel.checkout_attempts(events, steps, limit_seconds)
    return ordered_funnel.ordered_checkout_funnel(attempts)


# Time to purchase ----------------------------------------------------------------


def first_visit_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    fv = purchase.first_visit(events_table(spark, tables_dir, channels=False))
    return fv.select(
        "event_date",
        "user_pseudo_id",
        F.timestamp_micros("visit_us").alias("visit_timestamp"),
        "events",
    )


def first_purchase_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase.first_purchase_view(
        purchase.first_purchase_details(events_table(spark, tables_dir, channels=False))
    )


def time_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase.time_to_purchase(events_table(spark, tables_dir, channels=False))


def time_to_purchase_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase.time_to_purchase_stats(time_to_purchase(spark, tables_dir))


def _trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    candidates = time_to_purchase(spark, tables_dir)
    return purchase.trim_outliers(write_table(candidates, new_run_dir(spark, "time_to_purchase")))


def time_to_purchase_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Job: valued, trimmed time-to-purchase rows, written as a table."""
    return write_table(
        _trimmed(spark, tables_dir), output_dir or new_run_dir(spark, "time_to_purchase_report")
    )


def daily_time_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase.daily_time_to_purchase(_trimmed(spark, tables_dir))


def time_to_purchase_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase.daily_time_to_purchase(
        _trimmed(spark, tables_dir), by=("category", "operating_system", "browser")
    )


def time_to_purchase_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase.time_to_purchase_by_country(_trimmed(spark, tables_dir))


def iterative_outlier_trim(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Job: time to purchase trimmed round after round.  The rounds run over the number
    of candidates per duration, a small table written once."""
    out = output_dir or new_run_dir(spark, "iterative_outlier_trim")
    candidates = write_table(time_to_purchase(spark, tables_dir), f"{out}/candidates")
    durations = write_table(purchase.rows_per_duration(candidates), f"{out}/durations")
    return purchase.iterative_outlier_trim(candidates, durations)


def user_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase.user_day_summary(events_table(spark, tables_dir, channels=False))


def purchase_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of visitors who have not bought yet over time, per first channel."""
    out = new_run_dir(spark, "purchase_survival")
    waits = write_table(survival.visitor_waits(events_table(spark, tables_dir)), f"{out}/visitors")
    return survival.purchase_survival(write_table(survival.visitors_per_wait(waits), f"{out}/waits"))


# Approximate dashboards ----------------------------------------------------------


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_users(events_table(spark, tables_dir, channels=False))


def approx_channel_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_channel_users(sessions_table(spark, tables_dir))


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_session_duration_quantiles(sessions_table(spark, tables_dir))


def approx_time_to_purchase_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_time_to_purchase_quantiles(_trimmed(spark, tables_dir))


def approx_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_gap_quantiles(timeline.timeout_gaps(pauses_table(spark, tables_dir)))


# Ingestion and the intraday merge ----------------------------------------------


def intraday_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_intraday_events(spark, table_path(tables_dir, "intraday_events"))


def event_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Job: validate the raw export, write quarantined rows with their reason and the
    clean typed table partitioned by ``event_date``; return the clean table.

    The schema is checked before anything is read, so a missing column fails the
    job before it writes.  Both outputs are filtered from the source.  Rows are
    gathered by date before the write, large dates over several tasks, so that a
    date does not end up in one small file per task.
    """
    checked = ingest.with_reject_reason(raw_table(spark, tables_dir))
    out = output_dir or new_run_dir(spark, "event_ingest")
    write_table(ingest.quarantined_events(checked), f"{out}/quarantine")
    clean = ingest.typed_events(checked).hint("rebalance", "event_date")
    return write_table(clean, f"{out}/events", ("event_date",))


def intraday_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Job: upsert the intraday feed into the stored event table; return that table.

    ``store_dir`` keeps the merged ``events`` and, in ``merges``, the last
    ``exported_at`` of each run.  The first run on a new store fills it with the
    daily export.  Later runs take the feed from the last recorded time on,
    that batch included, and append only rows that are not there yet: a run that
    is repeated, or was stopped before it recorded its time, adds nothing twice.
    A first fill that was stopped is done again.
    """
    store = store_dir or new_run_dir(spark, "intraday_merge")
    events_path, merges_path = f"{store}/events", f"{store}/merges"
    feed = intraday_table(spark, tables_dir)
    if not is_written(spark, events_path):
        if has_parts(spark, events_path):
            raise RuntimeError(f"{events_path} was left half filled: start with a new folder")
        raw_table(spark, tables_dir).write.mode("append").parquet(events_path)
    if is_written(spark, merges_path):
        last = spark.read.parquet(merges_path).agg(F.max("last_exported_at")).first()[0]
        if last is not None:
            feed = feed.where(F.col("exported_at") >= F.lit(last))
    stored = read_raw_events(spark, events_path)
    ingest.new_intraday_rows(stored, feed).write.mode("append").parquet(events_path)
    feed.agg(F.max("exported_at").alias("last_exported_at")).write.mode("append").parquet(merges_path)
    return read_raw_events(spark, events_path)


def daily_conversions_after_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = ingest.merge_intraday(raw_table(spark, tables_dir), intraday_table(spark, tables_dir))
    return engagement.daily_conversions(prepare_events(merged))


# Streaming -----------------------------------------------------------------------
# Each job reads the export as a stream until nothing is left and returns the report
# over all batches so far.  Given the same ``state_dir`` again, it goes on from there.


def streaming_daily_conversions(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Job: running daily purchases, mean revenue and distinct visitors."""
    use_utc(spark)
    out = state_dir or new_run_dir(spark, "streaming_daily_conversions")
    return streams.daily_conversions(spark, table_path(tables_dir, "raw_events"), out)


def streaming_checkout_funnel(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Job: running checkout funnel of every reporting date."""
    use_utc(spark)
    steps = funnel.funnel_step_names(read_funnel_steps(spark, table_path(tables_dir, "funnel_steps")))
    out = state_dir or new_run_dir(spark, "streaming_checkout_funnel")
    return streams.checkout_funnel(spark, table_path(tables_dir, "raw_events"), out, steps)


def streaming_time_to_purchase(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Job: running daily time to first purchase, trimmed with the cut-off of all rows."""
    use_utc(spark)
    out = state_dir or new_run_dir(spark, "streaming_time_to_purchase")
    return streams.time_to_purchase(spark, table_path(tables_dir, "raw_events"), out)


def _streamed_days(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    use_utc(spark)
    channel_map = channel_map_table(spark, tables_dir)
    events = table_path(tables_dir, "raw_events")
    return streams.session_days(spark, events, state_dir, channel_map, FIXED_TIMEOUT_SECONDS)


def streaming_sessions(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Job: the session table under the fixed timeout, late rows included.

    Its latest version stays in ``session_table`` below ``state_dir``.
    """
    out = state_dir or new_run_dir(spark, "streaming_sessions")
    sessions = S.session_table(S.session_summary(_streamed_days(spark, tables_dir, out)))
    return write_version(sessions, f"{out}/session_table")


def streaming_closed_sessions(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Job: take in new daily exports and hand out every session once, when it is final."""
    raw, channel_map = raw_table(spark, tables_dir), channel_map_table(spark, tables_dir)
    out = state_dir or new_run_dir(spark, "streaming_closed_sessions")
    return closing.closed_sessions(
        raw, channel_map, out, FIXED_TIMEOUT_SECONDS, bucket_seconds=bucket_seconds(spark)
    )


def daily_metrics_incremental(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Job: the daily marketing report under the fixed timeout, kept current batch by batch.

    Its latest version stays in ``daily_report`` below ``state_dir``.
    """
    out = state_dir or new_run_dir(spark, "daily_metrics_incremental")
    days = write_table(_streamed_days(spark, tables_dir, out), new_run_dir(spark, "session_days"))
    return write_version(engagement.daily_metrics(days), f"{out}/daily_report")


def streaming_event_ingest(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Job: append valid, typed rows to the clean table and the others to the quarantine."""
    use_utc(spark)
    raw_table(spark, tables_dir)  # fails on a wrong schema before the stream starts
    out = state_dir or new_run_dir(spark, "streaming_event_ingest")
    return streams.ingest_events(spark, table_path(tables_dir, "raw_events"), out)
