"""Loading the event export: validation with quarantine, and the intraday merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import to_timestamp_micros
from clickpath.sources.tables import EVENT_COLUMNS

USER = "user_pseudo_id"

# Quarantine reasons, checked in this order; a row gets the first that applies.
REASON_NO_VISITOR = "missing user_pseudo_id"
REASON_NO_TIME = "missing event_timestamp"
REASON_BAD_DATE = "event_date is not a yyyyMMdd calendar date"


def _valid_date(col: str = "event_date") -> tuple:
    """(is a real yyyyMMdd date, the parsed date) without failing on bad text."""
    text = F.col(col)
    parsed = F.try_to_date(text, "yyyyMMdd")
    ok = text.rlike(r"^[0-9]{8}$") & parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == text)
    return F.coalesce(ok, F.lit(False)), parsed


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: NULL for a valid row, else why it is quarantined."""
    ok_date, _ = _valid_date()
    reason = (
        F.when(F.col(USER).isNull(), F.lit(REASON_NO_VISITOR))
        .when(F.col("event_timestamp").isNull(), F.lit(REASON_NO_TIME))
        .when(~ok_date, F.lit(REASON_BAD_DATE))
    )
    return raw.withColumn("reject_reason", reason)


def typed_events(checked: DataFrame) -> DataFrame:
    """Valid rows of a :func:`with_reject_reason` frame with typed date and times."""
    _, parsed = _valid_date()
    cols = []
    for c in EVENT_COLUMNS:
        if c == "event_date":
            cols.append(parsed.alias("event_date"))
        elif c == "event_timestamp":
            cols.append(to_timestamp_micros(c).alias("event_ts"))
        elif c == "user_first_touch_timestamp":
            cols.append(to_timestamp_micros(c).alias("user_first_touch_ts"))
        else:
            cols.append(F.col(c))
    return checked.filter(F.col("reject_reason").isNull()).select(*cols)


def quarantined_events(checked: DataFrame) -> DataFrame:
    """Invalid rows as stored, with their ``reject_reason``."""
    return checked.filter(F.col("reject_reason").isNotNull())


def new_intraday_rows(events: DataFrame, intraday: DataFrame) -> DataFrame:
    """One copy of each distinct feed row (``exported_at`` ignored) that matches no
    event row on all sixteen columns, NULL matching NULL.

    Only event rows within the feed's span of reporting dates can match, so the
    event table is first cut to that span, a single row joined by broadcast; the
    rest of the table is never shuffled.  EXCEPT DISTINCT then compares whole
    rows null-safely, de-duplicating both sides map-side first.
    """
    feed = intraday.select(*EVENT_COLUMNS)
    span = feed.agg(F.min("event_date").alias("_from"), F.max("event_date").alias("_to"))
    nearby = events.select(*EVENT_COLUMNS).crossJoin(F.broadcast(span)).where(
        F.col("event_date").isNull() | F.col("event_date").between(F.col("_from"), F.col("_to"))
    )
    return feed.subtract(nearby.drop("_from", "_to"))


def merge_intraday(events: DataFrame, intraday: DataFrame) -> DataFrame:
    """The event table with the feed's new rows appended; re-running adds nothing."""
    base = events.select(*EVENT_COLUMNS)
    return base.unionByName(new_intraday_rows(base, intraday))
