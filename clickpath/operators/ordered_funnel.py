"""The checkout funnel with its steps in order and within a time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import MICROS_PER_SECOND, round_mean_2dp, whole_minutes
from clickpath.operators.funnel import CHECKOUT
from clickpath.operators.timeline import USER

LIMIT_SECONDS = 4000


def checkout_attempts(
    events: DataFrame, steps: tuple[str, str, str] = CHECKOUT, limit_seconds: int = LIMIT_SECONDS
) -> DataFrame:
    """One row per visitor, date text and time at which the first step was taken.

    ``pay_us`` is the visitor's earliest second step at or after ``ship_us``, and
    ``buy_us`` the earliest third step at or after that one; each is NULL if it
    comes later than the limit after the start.

    A visitor's time is cut into pieces as long as the limit, and each piece also
    gets the steps of the next one.  So all that an attempt can reach lies in its
    own piece, and no task needs a visitor's whole history.
    """
    ship, pay, buy = steps
    limit = limit_seconds * MICROS_PER_SECOND
    piece = F.floor(F.col("ts") / F.lit(limit)).cast("long")
    rows = (
        events.where(F.col("event_name").isin(list(steps)))
        .select(USER, "event_date", "event_name", "ts", piece.alias("own"))
        .distinct()
        .withColumn("piece", F.explode(F.array("own", F.col("own") - 1)))
    )
    onwards = Window.partitionBy(USER, "piece").orderBy("ts").rangeBetween(0, limit)
    step_at = lambda name: F.when(F.col("event_name") == name, F.col("ts"))
    payment = F.when(F.col("event_name") == pay, F.struct("ts", "next_buy"))
    in_time = lambda c: F.when(c <= F.col("ts") + limit, c)
    return (
        rows.withColumn("next_buy", F.min(step_at(buy)).over(onwards))
        .withColumn("payment", F.min(payment).over(onwards))
        .where((F.col("event_name") == ship) & (F.col("own") == F.col("piece")))
        .select(
            "event_date",
            USER,
            F.col("ts").alias("ship_us"),
            F.col("payment.ts").alias("pay_us"),
            in_time(F.col("payment.next_buy")).alias("buy_us"),
        )
    )


def ordered_checkout_funnel(attempts: DataFrame) -> DataFrame:
    """Per date text: visitors with an attempt, those reaching each step, and the mean
    whole minutes of the quickest attempt of those who buy."""
    minutes = F.min(whole_minutes("ship_us", "buy_us"))
    visitors = attempts.groupBy("event_date", USER).agg(
        F.count("pay_us").alias("payments"), minutes.alias("minutes")
    )
    return visitors.groupBy("event_date").agg(
        F.count("*").alias("shipping_users_count"),
        F.count_if(F.col("payments") > 0).alias("payment_users_count"),
        F.count("minutes").alias("purchase_users_count"),
        round_mean_2dp(F.sum("minutes"), F.count("minutes")).alias("checkout_minutes"),
    )
