"""Time to the first purchase, counting visitors who have not bought yet."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import whole_minutes
from clickpath.operators.timeline import USER
from clickpath.operators.weekdays import chi_square_tail


def visitor_waits(events: DataFrame) -> DataFrame:
    """One row per visitor: first channel, first and last event, and first purchase.

    The channel is the least one, NULLs last, among the visitor's earliest rows.
    """
    first = F.struct("ts", F.col("channel").isNull().alias("no_channel"), "channel")
    return events.groupBy(USER).agg(
        F.min(first).alias("first"),
        F.max("ts").alias("last_us"),
        F.min(F.when(F.col("event_name") == "purchase", F.col("ts"))).alias("purchase_us"),
    )


def visitors_per_wait(waits: DataFrame) -> DataFrame:
    """Visitors and purchases by channel and whole minutes waited.

    Those without a purchase have waited until the latest event of all visitors.
    ``waits`` is :func:`visitor_waits`, best as a stored table, since it is read twice.
    """
    latest = waits.agg(F.max("last_us").alias("latest_us"))
    minutes = whole_minutes(F.col("first.ts"), F.coalesce("purchase_us", "latest_us"))
    return (
        waits.crossJoin(F.broadcast(latest))
        .groupBy(F.col("first.channel").alias("channel"), minutes.alias("minutes"))
        .agg(F.count("*").alias("visitors"), F.count("purchase_us").alias("purchases"))
    )


def log_rank(counted: DataFrame) -> tuple[float | None, float | None]:
    """Log-rank statistic between all channels, and its p-value.

    At every minute with purchases, each channel's purchases are compared with its
    share of all visitors still at risk.  Differences and their covariances are
    summed by Spark, over the distinct minutes; only the sums come here.  Both are
    None with fewer than two channels, or if the covariances leave a channel
    undetermined.
    """
    channels = [r.channel for r in counted.select("channel").distinct().orderBy("channel").collect()]
    others = range(len(channels) - 1)
    if not others:
        return None, None
    own = lambda i, c: F.sum(F.when(F.col("channel").eqNullSafe(F.lit(channels[i])), F.col(c)).otherwise(0))
    later = Window.orderBy(F.desc("minutes"))
    moments = counted.groupBy("minutes").agg(
        F.sum("visitors").alias("n"),
        F.sum("purchases").alias("d"),
        *[own(i, "visitors").alias(f"n{i}") for i in others],
        *[own(i, "purchases").alias(f"d{i}") for i in others],
    )
    at_risk = moments.select("d", *[f"d{i}" for i in others], *[F.sum(c).over(later).cast("double").alias(c) for c in ("n", *[f"n{i}" for i in others])])
    share = lambda i: F.col(f"n{i}") / F.col("n")
    spread = F.when(F.col("n") > 1, F.col("d") * (F.col("n") - F.col("d")) / (F.col("n") - 1)).otherwise(0.0)
    sums = (
        at_risk.where("d > 0")
        .agg(
            *[F.sum(F.col(f"d{i}") - F.col("d") * share(i)) for i in others],
            *[F.sum(spread * share(i) * (F.lit(float(i == j)) - share(j))) for i in others for j in others],
        )
        .first()
    )
    if sums[0] is None:
        return None, None
    apart, covariance = np.array(sums[: len(others)]), np.array(sums[len(others) :]).reshape(len(others), -1)
    if np.linalg.matrix_rank(covariance, hermitian=True) < len(others):
        return None, None
    statistic = float(apart @ np.linalg.solve(covariance, apart))
    return statistic, chi_square_tail(statistic, len(others))


def purchase_survival(counted: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of each channel: a row for every minute with purchases.

    ``counted`` is :func:`visitors_per_wait`, best as a stored table.  What is
    ordered grows with the different waits, not with the visitors.
    """
    longer = Window.partitionBy("channel").orderBy(F.desc("minutes"))
    so_far = Window.partitionBy("channel").orderBy("minutes")
    statistic, p_value = log_rank(counted)
    return (
        counted.withColumn("at_risk", F.sum("visitors").over(longer))
        .where("purchases > 0")
        .withColumn("still_waiting", F.product(1 - F.col("purchases") / F.col("at_risk")).over(so_far))
        .select(
            "channel",
            "minutes",
            "at_risk",
            "purchases",
            "still_waiting",
            F.lit(statistic).cast("double").alias("log_rank"),
            F.lit(p_value).cast("double").alias("p_value"),
        )
    )
