"""Column expressions with exact, engine-independent semantics.

Event times are kept as epoch microseconds (``bigint``) for as long as possible:
integer arithmetic is exact, cheap inside whole-stage codegen and independent of
the session time zone.  They become ``timestamp`` only on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Weekday labels of the marketing reports, Monday first; the leading digit makes
# them sort in calendar order.
WEEKDAY_LABELS = (
    "1 Monday",
    "2 Tuesday",
    "3 Wednesday",
    "4 Thursday",
    "5 Friday",
    "6 Saturday",
    "7 Sunday",
)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_timestamp_micros(col: str | Column) -> Column:
    """Epoch microseconds (UTC) as a ``timestamp``."""
    return F.timestamp_micros(_c(col))


def utc_date(micros: str | Column) -> Column:
    """UTC calendar date of an epoch-microsecond value, whatever the session zone."""
    m = _c(micros).cast("long")
    days = _int_div(m - F.pmod(m, F.lit(MICROS_PER_DAY)), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def parse_event_date(col: str | Column = "event_date") -> Column:
    """The ``yyyyMMdd`` reporting-date text as a ``date`` (raises on bad text under ANSI)."""
    return F.to_date(_c(col), "yyyyMMdd")


def weekday_label(date_col: str | Column) -> Column:
    """'1 Monday' .. '7 Sunday' for a ``date`` column, locale-independent."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.element_at(labels, F.weekday(_c(date_col)) + 1)


def whole_seconds(start_micros: str | Column, end_micros: str | Column) -> Column:
    """Whole seconds from start to end, truncated toward zero; NULL if either is NULL."""
    diff = _c(end_micros) - _c(start_micros)
    return _int_div(diff, MICROS_PER_SECOND)


def whole_minutes(start_micros: str | Column, end_micros: str | Column) -> Column:
    """Whole minutes from start to end, truncated toward zero (-90 s is -1)."""
    diff = _c(end_micros) - _c(start_micros)
    return _int_div(diff, MICROS_PER_MINUTE)


def _int_div(numerator: Column, denominator: int | Column) -> Column:
    """Integral ``numerator div denominator`` on longs, truncating toward zero."""
    d = denominator if isinstance(denominator, Column) else F.lit(denominator).cast("long")
    return F.call_function("div", numerator.cast("long"), d)


def cents(amount: str | Column) -> Column:
    """A two-decimal money amount as integer cents (exact for two-decimal inputs)."""
    return F.round(_c(amount) * 100).cast("long")


def _rounded_quotient(total: Column, n: Column, scale: int) -> Column:
    """total / n rounded to ``scale`` decimals, halves away from zero, as a double.

    ``total`` and ``n`` are exact integers.  The rounded value is formed as
    sign(total) * ((2 * 10^scale * |total| + n) div 2n) / 10^scale, so no
    floating-point rounding happens before the single final division.  NULL
    when n is 0 or total is NULL.
    """
    factor = 10**scale
    t = total.cast("long")
    nn = n.cast("long")
    q = _int_div(F.abs(t) * (2 * factor) + nn, F.when(nn > 0, nn * 2))
    return (F.signum(t) * q.cast("double")) / float(factor)


def round_mean_2dp(total: Column, n: Column) -> Column:
    """round(total / n, 2), halves away from zero, for an integer total and count."""
    return _rounded_quotient(total, n, 2)


def money_mean_2dp(amount: str | Column) -> Column:
    """Aggregate: mean of a two-decimal amount rounded to cents, halves away from zero."""
    return _rounded_quotient(F.sum(cents(amount)), F.count(_c(amount)), 0) / 100.0


def long_mean(col: str | Column) -> Column:
    """Aggregate: mean of an integer column as exact sum / count; NULL when empty."""
    return F.try_divide(F.sum(_c(col)).cast("double"), F.count(_c(col)).cast("double"))


def exact_mean(n: Column, s1: Column) -> Column:
    """Mean from a count and an exact integer sum."""
    return F.try_divide(s1.cast("double"), n.cast("double"))


def exact_stddev(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares of integers.

    The numerator n*s2 - s1^2 is formed exactly in decimal(38,0); NULL for n < 2.
    """
    nn = n.cast("decimal(20,0)")
    num = nn * s2.cast("decimal(38,0)") - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)")
    den = n.cast("double") * (n - 1).cast("double")
    return F.when(n >= 2, F.sqrt(num.cast("double") / den))
