"""The checkout funnel: earliest shipping, payment and purchase time per visitor-day.

One aggregation keyed by (reporting date, visitor) replaces three filtered
aggregates and two joins: each step's earliest time is a conditional minimum.
The step filter is a literal ``IN`` list, so it reaches the Parquet scan.
Steps are unordered: payment or purchase may come before shipping, and a step
on another reporting date does not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions import parse_event_date, round_mean_2dp, to_timestamp_micros, whole_minutes
from clickpath.operators.timeline import USER

# The checkout steps in funnel order; the first anchors the funnel.
CHECKOUT = ("add_shipping_info", "add_payment_info", "purchase")


def funnel_step_names(funnel_steps: DataFrame) -> tuple[str, str, str]:
    """Event names of the three funnel steps, ordered by ``step_no``."""
    rows = funnel_steps.orderBy("step_no").select("event_name").take(4)
    if len(rows) != 3:
        raise ValueError("the funnel needs exactly three steps")
    return tuple(r.event_name for r in rows)


def _first_at(name: str, ts: Column) -> Column:
    return F.min(F.when(F.col("event_name") == name, ts))


def step_times(
    events: DataFrame,
    steps: tuple[str, str, str] = CHECKOUT,
    with_dimensions: tuple[str, ...] = (),
) -> DataFrame:
    """One row per visitor-day with any step: each step's earliest time in epoch
    microseconds (``ship_us``, ``pay_us``, ``buy_us``; NULL if absent).

    A visitor-day is a visitor and the text of ``event_date``, as given.
    ``with_dimensions`` adds, per named column, its value on the first-step rows
    at the first-step time; when those rows disagree the least non-NULL value
    (binary string order) wins.
    """
    ship, pay, buy = steps
    ts = F.col("ts")
    aggs = [
        _first_at(ship, ts).alias("ship_us"),
        _first_at(pay, ts).alias("pay_us"),
        _first_at(buy, ts).alias("buy_us"),
    ]
    for dim in with_dimensions:
        key = F.struct(ts.alias("t"), F.col(dim).isNull().alias("n"), F.col(dim).alias("v"))
        aggs.append(F.min(F.when(F.col("event_name") == ship, key))["v"].alias(dim))
    return (
        events.filter(F.col("event_name").isin(list(steps))).groupBy("event_date", USER).agg(*aggs)
    )


def funnel_table(
    events: DataFrame,
    steps: tuple[str, str, str] = CHECKOUT,
    with_dimensions: tuple[str, ...] = (),
) -> DataFrame:
    """The visitor-days of :func:`step_times` that reached the first step."""
    return step_times(events, steps, with_dimensions).where("ship_us IS NOT NULL")


def checkout_user_days(funnel: DataFrame) -> DataFrame:
    """Public view of :func:`funnel_table`: step times as timestamps."""
    return funnel.select(
        parse_event_date("event_date").alias("event_date"),
        USER,
        to_timestamp_micros("ship_us").alias("shipping_at"),
        to_timestamp_micros("pay_us").alias("payment_at"),
        to_timestamp_micros("buy_us").alias("purchase_at"),
    )


def funnel_summary(funnel: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Step counts and mean whole minutes between neighbouring steps.

    Means are over visitor-days having both steps, truncated minutes (so -90 s
    is -1), rounded to 2 places with halves away from zero from the exact
    mean; NULL when nothing to average.  Grouped by ``by`` when given; a global
    summary of an empty funnel is (0, NULL, 0, NULL, 0).
    """
    ship_pay = whole_minutes("ship_us", "pay_us")
    pay_buy = whole_minutes("pay_us", "buy_us")
    aggs = [
        F.count("ship_us").alias("shipping_users_count"),
        round_mean_2dp(F.sum(ship_pay), F.count(ship_pay)).alias("shipping_and_payment_difference"),
        F.count("pay_us").alias("payment_users_count"),
        round_mean_2dp(F.sum(pay_buy), F.count(pay_buy)).alias("payment_and_purchase_difference"),
        F.count("buy_us").alias("purchase_users_count"),
    ]
    if by:
        return funnel.groupBy(*by).agg(*aggs)
    return funnel.agg(*aggs)


def funnel_by_date(funnel: DataFrame) -> DataFrame:
    """:func:`funnel_summary` of every reporting date."""
    return funnel_summary(funnel.withColumn("event_date", parse_event_date("event_date")), ("event_date",))
