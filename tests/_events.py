"""Builders of small raw-event tables for the operator tests."""

from __future__ import annotations

import datetime as dt

from clickpath.sources.tables import EVENT_COLUMNS, RAW_EVENTS_SCHEMA

DAY0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)  # a Monday


def micros(day: int, seconds: float) -> int:
    """Epoch microseconds of ``seconds`` after midnight UTC of day ``day``."""
    return int((DAY0 + dt.timedelta(days=day, seconds=seconds)).timestamp() * 1_000_000)


def event(user, ts, name="page_view", **extra):
    day = dt.datetime.fromtimestamp(ts / 1_000_000, dt.timezone.utc).strftime("%Y%m%d")
    row = dict.fromkeys(EVENT_COLUMNS)
    row.update(event_date=day, event_timestamp=ts, event_name=name, user_pseudo_id=user)
    row.update(extra)
    return tuple(row[c] for c in EVENT_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_EVENTS_SCHEMA)
