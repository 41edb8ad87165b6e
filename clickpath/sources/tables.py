"""Declared schemas of the shop's analytics export and schema-checked readers.

Every reader takes an explicit location, checks the stored schema against the
declared one before any data is read (a missing or mistyped column fails fast), and projects the declared columns in declared order.  Nothing is
inferred from the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The sixteen columns of one tracked event, as the daily export delivers them.
RAW_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("event_value_in_usd", T.DoubleType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("browser_version", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("page_location", T.StringType()),
        T.StructField("page_title", T.StringType()),
    ]
)
EVENT_COLUMNS = tuple(f.name for f in RAW_EVENTS_SCHEMA.fields)

# The hourly intraday feed: the event columns plus the delivery time of its batch.
INTRADAY_EVENTS_SCHEMA = T.StructType(
    list(RAW_EVENTS_SCHEMA.fields) + [T.StructField("exported_at", T.TimestampType())]
)

CHANNEL_MAP_SCHEMA = T.StructType(
    [T.StructField("campaign", T.StringType()), T.StructField("channel", T.StringType())]
)

FUNNEL_STEPS_SCHEMA = T.StructType(
    [
        T.StructField("step_no", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("step_label", T.StringType()),
    ]
)

class SchemaMismatch(ValueError):
    """The stored table lacks a required column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(stored: T.StructType, declared: T.StructType) -> None:
    """Fail unless every declared column is stored with a compatible type.

    Integers may widen (int to bigint) and timestamps may be stored with or
    without a zone; anything else must match exactly.
    """
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name!r}")
            continue
        got = by_name[field.name]
        if not _compatible(got, field.dataType):
            problems.append(
                f"column {field.name!r} is {got.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def _compatible(got: T.DataType, want: T.DataType) -> bool:
    if got == want:
        return True
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(want, T.LongType) and isinstance(got, ints):
        return True
    if isinstance(want, T.IntegerType) and isinstance(got, (T.ByteType, T.ShortType)):
        return True
    times = (T.TimestampType, T.TimestampNTZType)
    return isinstance(want, times) and isinstance(got, times)


def _read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    stored = spark.read.parquet(path)
    check_schema(stored.schema, declared)
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The daily event export at ``path``, checked against and projected to its schema.

    All columns must be there: a lost one would otherwise turn into a report
    without revenue or devices.
    """
    return _read_declared(spark, path, RAW_EVENTS_SCHEMA)


def event_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``raw_events`` table of a folder of tables, with no date filter."""
    return read_raw_events(spark, table_path(tables_dir, "raw_events"))


def read_intraday_events(spark: SparkSession, path: str) -> DataFrame:
    """The hourly intraday feed at ``path``: event columns plus ``exported_at``."""
    return _read_declared(spark, path, INTRADAY_EVENTS_SCHEMA)


def read_channel_map(spark: SparkSession, path: str) -> DataFrame:
    """The campaign-to-channel lookup table at ``path``."""
    return _read_declared(spark, path, CHANNEL_MAP_SCHEMA)


def read_funnel_steps(spark: SparkSession, path: str) -> DataFrame:
    """The checkout-funnel step table at ``path``."""
    return _read_declared(spark, path, FUNNEL_STEPS_SCHEMA)
