"""Predict early in a session whether it will end in a purchase."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import MICROS_PER_SECOND, to_timestamp_micros, utc_date
from clickpath.operators.sessions import SESSION, session_id

# What a visitor does early on that tells most about buying.
EARLY_ACTIONS = (
    "page_view", "scroll", "view_item", "select_item", "add_to_cart", "begin_checkout", "add_shipping_info", "add_payment_info",
)
EARLY_SECONDS = 180
TRAINING_SHARE = 0.7


def early_sessions(sessioned: DataFrame, early_seconds: int = EARLY_SECONDS) -> DataFrame:
    """One row per session with what is known ``early_seconds`` after its start, and
    ``purchased``: whether a purchase follows later.

    Sessions that have a purchase by then are left out: there is nothing to predict.
    """
    early = F.col("ts") <= F.col("session_start_at_us") + early_seconds * MICROS_PER_SECOND
    buys = F.col("event_name") == "purchase"
    opening = F.min(F.struct("ts", F.col("channel").isNull().alias("no_channel"), "channel", "event_name", "category"))
    start = to_timestamp_micros("session_start_at_us")
    return (
        sessioned.groupBy(*SESSION, "session_start_at_us")
        .agg(
            opening.alias("opening"),
            F.count_if(buys & early).alias("bought_early"),
            F.max(buys).cast("int").alias("purchased"),
            *[F.log1p(F.count_if(early & (F.col("event_name") == a))).alias(a) for a in EARLY_ACTIONS],
        )
        .where("bought_early = 0")
        .select(
            *SESSION,
            session_id().alias("session_id"),
            utc_date("session_start_at_us").alias("start_date"),
            F.coalesce("opening.channel", F.lit("(none)")).alias("channel"),
            F.coalesce("opening.category", F.lit("(none)")).alias("device"),
            F.hour(start).cast("string").alias("hour"),
            F.weekday(start).cast("string").alias("day"),
            *EARLY_ACTIONS,
            "purchased",
        )
    )


def purchase_propensity(sessions: DataFrame, training_share: float = TRAINING_SHARE) -> DataFrame:
    """Chance of a purchase for the later sessions, learnt from the earlier ones.

    ``sessions`` is :func:`early_sessions` as a stored table.  The first
    ``training_share`` of the span of dates trains a logistic regression; every
    session after it is returned with ``propensity`` beside what happened, so the
    model is measured on dates it has not seen.
    """
    span = sessions.agg(F.min("start_date").alias("first"), F.max("start_date").alias("last")).first()
    result = ["session_id", "start_date", "channel", "device", "purchased"]
    if span["first"] is None:
        return sessions.select(*result, F.lit(None).cast("double").alias("propensity"))
    last_training_day = F.lit(span["first"] + (span["last"] - span["first"]) * training_share)
    inputs = " + ".join(["channel", "device", "hour", "day", *EARLY_ACTIONS])
    model = Pipeline(
        stages=[
            RFormula(formula=f"purchased ~ {inputs}", handleInvalid="keep"),
            LogisticRegression(regParam=0.001),
        ]
    ).fit(sessions.where(F.col("start_date") <= last_training_day))
    later = sessions.where(F.col("start_date") > last_training_day)
    return model.transform(later).select(*result, vector_to_array("probability")[1].alias("propensity"))
