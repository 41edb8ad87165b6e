"""Time from a visitor-day's first event to its first purchase, with outliers trimmed.

A visitor-day is (reporting date, visitor).  One aggregation yields both the
first event and the first purchase of each visitor-day.  The purchase details
come from every event of that visitor at the purchase instant, whatever its
name, so simultaneous events each give a row and weight the statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import (
    exact_mean,
    exact_stddev,
    long_mean,
    parse_event_date,
    to_timestamp_micros,
    whole_minutes,
)
from clickpath.operators.timeline import USER

DIMENSIONS = ("category", "operating_system", "browser", "browser_version", "country")
# Multiplier of the deviation in the outlier cut-off.
DEFAULT_OUTLIER_K = 2.0


def first_visit(events: DataFrame) -> DataFrame:
    """Earliest event of any name and the event count per visitor-day."""
    return events.groupBy(parse_event_date("event_date").alias("event_date"), USER).agg(
        F.min("ts").alias("visit_us"), F.count(F.lit(1)).alias("events")
    )


def visit_and_purchase(events: DataFrame, conversion: str = "purchase") -> DataFrame:
    """Visitor-days with a purchase: first event time and first purchase time (micros)."""
    return (
        events.groupBy(parse_event_date("event_date").alias("event_date"), USER)
        .agg(
            F.min("ts").alias("visit_us"),
            F.min(F.when(F.col("event_name") == conversion, F.col("ts"))).alias("purchase_us"),
        )
        .filter(F.col("purchase_us").isNotNull())
    )


def first_purchase_details(events: DataFrame, conversion: str = "purchase") -> DataFrame:
    """A visitor-day's first purchase with details from every event at that instant.

    Buyer-days are joined to the events on (visitor, time), which spreads even a
    heavy visitor over many tasks.  Events are first cut down to the instants at which
    their visitor buys anything.  Those come straight from a filtered scan, so Spark can
    broadcast them or, if they are many, drop most events before the shuffle with a
    Bloom filter.  Columns: ``event_date``, visitor, ``visit_us``, ``purchase_us``, the
    event's name, value and dimensions.
    """
    vp = visit_and_purchase(events, conversion).select(
        F.col(USER).alias("_u"), F.col("purchase_us"), "event_date", "visit_us"
    )
    instants = events.where(F.col("event_name") == conversion).select(USER, "ts")
    detail = events.select(USER, "ts", "event_name", "event_value_in_usd", *DIMENSIONS).join(
        instants, [USER, "ts"], "left_semi"
    )
    cond = (F.col(USER) == F.col("_u")) & (F.col("ts") == F.col("purchase_us"))
    return detail.join(vp, cond, "inner").select(
        "event_date", USER, "visit_us", "purchase_us", "event_name", "event_value_in_usd", *DIMENSIONS
    )


def first_purchase_view(details: DataFrame) -> DataFrame:
    """Public columns of :func:`first_purchase_details`."""
    return details.select(
        "event_date",
        USER,
        to_timestamp_micros("purchase_us").alias("purchase_timestamp"),
        "event_name",
        "event_value_in_usd",
        *DIMENSIONS,
    )


def time_to_purchase(events: DataFrame, conversion: str = "purchase") -> DataFrame:
    """Whole minutes from first event to first purchase, per purchase-instant row."""
    details = first_purchase_details(events, conversion)
    return details.select(
        "event_date",
        USER,
        to_timestamp_micros("visit_us").alias("visit_timestamp"),
        to_timestamp_micros("purchase_us").alias("purchase_timestamp"),
        "event_value_in_usd",
        *DIMENSIONS,
        whole_minutes("visit_us", "purchase_us").alias("time_difference"),
    )


def duration_stats(df: DataFrame, col: str = "time_difference", rows: str | None = None) -> DataFrame:
    """One row: row count, mean, sample deviation (from exact sums) and maximum of an
    integer column.  ``rows`` names a column that says how many rows each row stands for."""
    x = F.col(col).cast("decimal(38,0)")
    n = F.lit(1).cast("long") if rows is None else F.col(rows)
    g = df.where(F.col(col).isNotNull()).agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.sum(x * n).cast("decimal(38,0)").alias("_s1"),
        F.sum(x * x * n).cast("decimal(38,0)").alias("_s2"),
        F.max(col).alias("longest"),
    )
    n = F.col("rows")
    return g.select(
        "rows",
        F.when(n > 0, exact_mean(n, F.col("_s1"))).alias("average"),
        exact_stddev(n, F.col("_s1"), F.col("_s2")).alias("standard_deviation"),
        "longest",
    )


def time_to_purchase_stats(candidates: DataFrame, k: float = DEFAULT_OUTLIER_K) -> DataFrame:
    """Rows, mean, sample deviation and cut-off (mean + k * deviation) of the minutes."""
    return duration_stats(candidates).drop("longest").withColumn(
        "cutoff", F.col("average") + F.lit(float(k)) * F.col("standard_deviation")
    )


def trim_outliers(
    df: DataFrame,
    col: str = "time_difference",
    k: float = DEFAULT_OUTLIER_K,
    positive: str = "event_value_in_usd",
) -> DataFrame:
    """Rows with a positive ``positive`` value and ``col`` below mean + k * deviation.

    Statistics are taken over all rows before the value filter; both are
    appended.  ``df`` is read twice, so it should be a stored table.
    """
    stats = duration_stats(df, col).select("average", "standard_deviation")
    cut = F.col("average") + F.lit(float(k)) * F.col("standard_deviation")
    return (
        df.crossJoin(F.broadcast(stats))
        .filter((F.col(positive) > 0) & (F.col(col) < cut))
    )


def daily_time_to_purchase(trimmed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Purchases and mean minutes per reporting date, optionally split by dimensions."""
    return trimmed.groupBy("event_date", *by).agg(
        F.count(F.lit(1)).alias("purchases"),
        long_mean("time_difference").alias("avg_time_to_purchase"),
    )


def time_to_purchase_by_country(trimmed: DataFrame) -> DataFrame:
    """Per country over the whole period: purchases, mean and longest kept wait, days."""
    return trimmed.groupBy("country").agg(
        F.count(F.lit(1)).alias("purchases"),
        long_mean("time_difference").alias("avg_time_to_purchase"),
        F.max("time_difference").cast("long").alias("max_time_to_purchase"),
        F.count_distinct("event_date").alias("days"),
    )


def user_day_summary(events: DataFrame) -> DataFrame:
    """One row per visitor-day: activity, checkout steps, purchases, revenue and
    whole minutes from the first event to the first purchase."""
    is_purchase = F.col("event_name") == "purchase"
    cents = F.round(F.col("purchase_revenue_in_usd") * 100).cast("long")
    agg = events.groupBy(parse_event_date("event_date").alias("event_date"), USER).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        (F.count_if(F.col("event_name") == "add_shipping_info") > 0).alias("has_shipping"),
        (F.count_if(F.col("event_name") == "add_payment_info") > 0).alias("has_payment"),
        F.count_if(is_purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(is_purchase, cents)), F.lit(0)).alias("_cents"),
        F.min(F.when(is_purchase, F.col("ts"))).alias("_buy"),
    )
    return agg.select(
        "event_date",
        USER,
        "events",
        "page_views",
        to_timestamp_micros("_first").alias("first_event_at"),
        to_timestamp_micros("_last").alias("last_event_at"),
        "has_shipping",
        "has_payment",
        "purchases",
        (F.col("_cents").cast("double") / 100.0).alias("revenue"),
        whole_minutes("_first", "_buy").alias("minutes_to_first_purchase"),
    )


def rows_per_duration(candidates: DataFrame, col: str = "time_difference") -> DataFrame:
    """How many candidates have each duration: all that repeated trimming looks at."""
    return candidates.groupBy(col).agg(F.count("*").alias("candidates"))


def iterative_outlier_trim(
    candidates: DataFrame,
    durations: DataFrame,
    k: float = DEFAULT_OUTLIER_K,
    col: str = "time_difference",
    positive: str = "event_value_in_usd",
) -> DataFrame:
    """Trim high outliers repeatedly until none remains, then keep positive values.

    Each round computes the mean m and sample deviation s of the current rows and
    drops those with ``col >= m + k * s``; it stops when s is NULL or nothing is
    at or above the cut.  Every round drops at least one distinct duration, so
    the rounds come to an end.  Output rows carry the final m, s and ``rounds``,
    the number of rounds that dropped rows.

    ``durations`` is :func:`rows_per_duration`, best as a stored table: rounds run
    over it alone, and the candidates are filtered once at the end.
    """
    current, kept, rounds = durations, F.lit(True), 0
    while True:
        stats = duration_stats(current, col, rows="candidates").first()
        m, s = stats["average"], stats["standard_deviation"]
        if s is None or stats["longest"] < m + k * s:
            break
        kept = F.col(col) < F.lit(m + k * s)
        current = current.where(kept)
        rounds += 1
    return candidates.where(kept & (F.col(positive) > 0)).select(
        *candidates.columns,
        F.lit(m).cast("double").alias("average"),
        F.lit(s).cast("double").alias("standard_deviation"),
        F.lit(rounds).cast("long").alias("rounds"),
    )
