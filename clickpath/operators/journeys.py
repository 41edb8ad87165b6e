"""Credit for conversions by what would be lost without a channel.

A visitor's sessions up to and including one with a purchase are a converted
journey; those after the last purchase are an unconverted one.  The opening
channels on the way are its touches.  Sessions lie more than a timeout apart, so
a visitor has few of them over a given span, however many events it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.timeline import USER

EFFECT_SCHEMA = "channel string, journeys long, removal_effect double, conversions double"


def journey_steps(sessions: DataFrame) -> DataFrame:
    """Counted steps between channels over all journeys that have a touch.

    Returns ``source`` (NULL: the start), ``target`` (NULL: the end),
    ``converted`` (how a journey ends; false elsewhere), ``steps``, and
    ``journeys``: how many of the steps are their journey's first from
    ``source``.  There is at most one row per pair of channels, plus the ends.
    """
    by_visitor = Window.partitionBy(USER).orderBy("session_no")
    journey = Window.partitionBy(USER, "journey")
    bought = F.col("purchases") > 0
    earlier = F.count_if(bought).over(by_visitor.rowsBetween(Window.unboundedPreceding, -1))
    touches = (
        sessions.select(USER, "session_no", "purchases", F.col("opening_channel").alias("source"))
        .withColumn("journey", earlier)
        .withColumn("sold", F.max(bought).over(journey))
        .where("source IS NOT NULL")
        .withColumn("target", F.lead("source").over(journey.orderBy("session_no")))
        .withColumn("touch", F.row_number().over(journey.orderBy("session_no")))
        .withColumn(
            "visit", F.row_number().over(Window.partitionBy(USER, "journey", "source").orderBy("session_no"))
        )
    )
    onward = F.struct(
        "source", "target", (F.col("target").isNull() & F.col("sold")).alias("converted"), (F.col("visit") == 1).alias("first")
    )
    entry = F.struct(
        F.lit(None).cast("string").alias("source"),
        F.col("source").alias("target"),
        F.lit(False).alias("converted"),
        F.lit(True).alias("first"),
    )
    steps = F.when(F.col("touch") == 1, F.array(entry, onward)).otherwise(F.array(onward))
    return (
        touches.select(F.inline(steps))
        .groupBy("source", "target", "converted")
        .agg(F.count("*").alias("steps"), F.count_if("first").alias("journeys"))
    )


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Solve the Markov chain of ``journey_steps``, whole and without each channel."""
    channels = sorted(steps["source"].dropna().unique())
    place = {c: i + 1 for i, c in enumerate(channels)}
    n = len(channels) + 1
    moves, sales, journeys = np.zeros((n, n)), np.zeros(n), np.zeros(n, np.int64)
    lost = np.zeros(n)
    for s in steps.itertuples():
        at = 0 if pd.isna(s.source) else place[s.source]
        journeys[at] += s.journeys
        if not pd.isna(s.target):
            moves[at, place[s.target]] += s.steps
        elif s.converted:
            sales[at] += s.steps
        else:
            lost[at] += s.steps
    total = moves.sum(axis=1) + sales + lost
    chance, sale = moves / total[:, None], sales / total

    def conversion(without: int | None = None) -> float:
        left = chance.copy()
        if without is not None:
            left[:, without] = 0
        return float(np.linalg.solve(np.eye(n) - left, sale)[0])

    out = pd.DataFrame({"channel": channels, "journeys": journeys[1:], "removal_effect": None, "conversions": None})
    if sales.sum():
        whole = conversion()
        effect = np.array([1 - conversion(i) / whole for i in range(1, n)])
        out["removal_effect"], out["conversions"] = effect, sales.sum() * effect / effect.sum()
    return out.astype({"removal_effect": "float64", "conversions": "float64"})


def channel_removal_effect(sessions: DataFrame) -> DataFrame:
    """Per touched channel: journeys with it, the share of conversions lost without it,
    and its part of all conversions.  The last two are NULL if nothing converted.

    The chain has one state per channel, so it is solved in a single small task.
    """
    effects = journey_steps(sessions).groupBy().applyInPandas(removal_effects, EFFECT_SCHEMA)
    known = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return effects.select("channel", "journeys", known("removal_effect"), known("conversions"))
