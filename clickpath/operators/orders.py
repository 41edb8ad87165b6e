"""Shop orders from purchase events, with doubtful purchase rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import to_timestamp_micros

REASON_NO_ORDER = "names no order"
REASON_CONTRADICTORY = "rows of the order disagree on visitor or revenue"


def purchase_rows(raw: DataFrame) -> DataFrame:
    """Purchase events, those without a visitor included, with ``names_order``.

    An order id that is NULL, ``(not set)``, empty or made of spaces names none.
    """
    order = F.col("transaction_id")
    named = order.isNotNull() & (order != "(not set)") & (F.trim(order) != "")
    return raw.where("event_name = 'purchase'").withColumn("names_order", named)


def orders(purchases: DataFrame) -> DataFrame:
    """One row per named order; ``sound`` tells whether its rows agree.

    They agree on a column if all are NULL, or none is and all are equal.
    Minimum, maximum and count say so, and combine before the shuffle, so an
    order repeated very often does not weigh on one task.
    """

    def agreed(c: str):
        return (F.count(c) == 0) | ((F.count(c) == F.count("*")) & (F.min(c) == F.max(c)))

    return (
        purchases.where("names_order")
        .groupBy("transaction_id")
        .agg(
            F.max("user_pseudo_id").alias("user_pseudo_id"),
            to_timestamp_micros(F.min("event_timestamp")).alias("ordered_at"),
            F.max("purchase_revenue_in_usd").alias("revenue"),
            F.count("*").alias("purchase_events"),
            (agreed("user_pseudo_id") & agreed("purchase_revenue_in_usd")).alias("sound"),
        )
    )


def doubtful_purchases(purchases: DataFrame, checked: DataFrame) -> DataFrame:
    """Purchase rows that belong to no sound order, with the reason.

    ``checked`` is :func:`orders` over the same rows.
    """
    unnamed = purchases.where("NOT names_order").withColumn("reason", F.lit(REASON_NO_ORDER))
    contradictory = (
        purchases.where("names_order")
        .join(checked.where("NOT sound"), "transaction_id", "left_semi")
        .withColumn("reason", F.lit(REASON_CONTRADICTORY))
    )
    return unnamed.unionByName(contradictory).drop("names_order")
