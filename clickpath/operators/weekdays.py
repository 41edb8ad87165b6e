"""Whether session durations differ between weekdays beyond chance."""

from __future__ import annotations

from math import erfc, exp, pi, sqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chi_square_tail(x: float, freedom: int) -> float:
    """Chance that a chi-squared variable with ``freedom`` degrees of freedom is at least ``x``."""
    half = x / 2
    if freedom % 2:
        tail, term, a = erfc(sqrt(half)), 2 * sqrt(half / pi) * exp(-half), 1.5
    else:
        tail, term, a = exp(-half), half * exp(-half), 2.0
    for _ in range((freedom - 1) // 2):
        tail += term
        term *= half / a
        a += 1
    return min(tail, 1.0)


def weekday_duration_test(sessions: DataFrame) -> DataFrame:
    """Kruskal-Wallis test of session duration between weekdays, per channel and overall.

    The overall row has channel NULL and covers sessions without a channel too.
    Sessions are first counted per duration and weekday; ranks follow from those
    counts, so what is ordered grows with the number of different durations and
    not with the sessions.  ``h`` and ``p_value`` are NULL when only one weekday
    occurs or all durations are equal.
    """
    counted = sessions.groupBy("opening_channel", "duration_seconds", "week_day").count()
    own = counted.where("opening_channel IS NOT NULL").withColumnRenamed("opening_channel", "channel")
    overall = counted.groupBy("duration_seconds", "week_day").agg(F.sum("count").alias("count"))
    counted = own.unionByName(overall.withColumn("channel", F.lit(None).cast("string")))

    shorter = Window.partitionBy("channel").orderBy("duration_seconds")
    ranked = (
        counted.groupBy("channel", "duration_seconds")
        .agg(F.sum("count").alias("tied"), F.collect_list(F.struct("week_day", "count")).alias("days"))
        .withColumn("up_to", F.sum("tied").over(shorter))
        # Twice the mean rank is a whole number.
        .withColumn("rank2", 2 * F.col("up_to") - F.col("tied") + 1)
    )
    tied = F.col("tied").cast("double")
    ties = ranked.groupBy(F.col("channel").alias("of")).agg(
        F.sum("tied").alias("sessions"), F.sum(tied * tied * tied - tied).alias("ties")
    )
    days = (
        ranked.select("channel", "rank2", F.inline("days"))
        .groupBy("channel", "week_day")
        .agg(F.sum("count").alias("n"), F.sum(F.col("rank2").cast("decimal(20,0)") * F.col("count")).alias("ranks2"))
        .withColumn("mean_rank", F.col("ranks2").cast("double") / F.col("n") / 2)
    )
    n = F.col("sessions").cast("double")
    apart = F.col("mean_rank") - (n + 1) / 2

    @F.pandas_udf("double")
    def tail(h: pd.Series, freedom: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(x) else chi_square_tail(x, int(k)) for x, k in zip(h, freedom)], dtype="float64")

    cube = n * n * n - n
    h = F.when(
        (F.col("weekdays") > 1) & (F.col("ties") < cube),
        12 * F.col("spread") / (n * (n + 1)) / (1 - F.col("ties") / cube),
    )
    return (
        days.join(ties, F.col("channel").eqNullSafe(F.col("of")))
        .groupBy("channel", "sessions", "ties")
        .agg(
            F.count("*").alias("weekdays"),
            F.sum(F.col("n") * apart * apart).alias("spread"),
            F.min(F.struct(-F.col("mean_rank"), "week_day"))["week_day"].alias("longest_week_day"),
        )
        .withColumn("h", h)
        .withColumn("p", tail("h", F.col("weekdays") - 1))
        .select("channel", "sessions", "h", F.when(F.col("h").isNotNull(), F.col("p")).alias("p_value"), "longest_week_day")
    )
