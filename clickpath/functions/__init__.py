"""Column expressions shared by the operators: time arithmetic, dates, money."""

from clickpath.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    WEEKDAY_LABELS,
    cents,
    exact_mean,
    exact_stddev,
    long_mean,
    money_mean_2dp,
    parse_event_date,
    round_mean_2dp,
    to_timestamp_micros,
    utc_date,
    weekday_label,
    whole_minutes,
    whole_seconds,
)

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_MINUTE",
    "MICROS_PER_SECOND",
    "WEEKDAY_LABELS",
    "cents",
    "exact_mean",
    "exact_stddev",
    "long_mean",
    "money_mean_2dp",
    "parse_event_date",
    "round_mean_2dp",
    "to_timestamp_micros",
    "utc_date",
    "weekday_label",
    "whole_minutes",
    "whole_seconds",
]
