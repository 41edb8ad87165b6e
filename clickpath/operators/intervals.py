"""How sure the mean session durations are: bootstrap intervals in one pass."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import exact_mean

GROUP = ("campaign", "week_day")
# Resamples drawn per group.  With 4,000, a bound meant to leave out 2.5% of all
# resamples leaves out 1.8% to 3.2% in 99.5 of 100 cases.
RESAMPLES = 4000
# The share of resamples left out on either side.
TAIL = 0.025


def sessions_per_duration(sessions: DataFrame) -> DataFrame:
    """Sessions per opening channel, weekday and duration; NULL channel dropped."""
    return (
        sessions.where("opening_channel IS NOT NULL")
        .groupBy(F.col("opening_channel").alias("campaign"), "week_day", "duration_seconds")
        .agg(F.count("*").alias("sessions"))
    )


def resampled_totals(durations: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Sessions and seconds of every random resample of each group.

    In a resample a session occurs as often as a Poisson variable with mean 1 says, so
    ``n`` sessions of one duration together occur as one with mean ``n`` says: the work
    grows with the distinct durations and not with the sessions.  The draws are
    seeded by a hash of group and duration, so a rerun repeats them.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = defaultdict(lambda: np.zeros((2, resamples), dtype=np.int64))
        for batch in batches:
            for row in batch.itertuples(index=False):
                times = np.random.default_rng(row.seed % 2**64).poisson(row.sessions, resamples)
                totals[row.campaign, row.week_day] += np.stack([times, times * row.duration_seconds])
        for (campaign, week_day), (drawn, seconds) in totals.items():
            yield pd.DataFrame(
                {
                    "campaign": campaign,
                    "week_day": week_day,
                    "resample": np.arange(resamples),
                    "drawn": drawn,
                    "seconds": seconds,
                }
            )

    seeded = durations.withColumn("seed", F.xxhash64(*GROUP, "duration_seconds"))
    parts = seeded.mapInPandas(
        draw, "campaign string, week_day string, resample long, drawn long, seconds long"
    )
    return parts.groupBy(*GROUP, "resample").agg(F.sum("drawn").alias("drawn"), F.sum("seconds").alias("seconds"))


def mean_duration_intervals(durations: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Mean duration by channel and weekday, and the bounds of the middle 95% of its resamples.

    ``durations`` is :func:`sessions_per_duration`, best as a stored table, since it is
    read twice.  Resamples that happen to be empty have no mean and are left out.
    """
    bound = "percentile_disc({}) WITHIN GROUP (ORDER BY seconds / drawn)"
    bounds = (
        resampled_totals(durations, resamples)
        .where("drawn > 0")
        .groupBy(*GROUP)
        .agg(F.expr(bound.format(TAIL)).alias("low"), F.expr(bound.format(1 - TAIL)).alias("high"))
    )
    seconds = F.sum(F.col("sessions") * F.col("duration_seconds"))
    means = durations.groupBy(*GROUP).agg(
        F.sum("sessions").alias("sessions_count"),
        exact_mean(F.sum("sessions"), seconds).alias("average_session_duration"),
    )
    return means.join(bounds, list(GROUP))
