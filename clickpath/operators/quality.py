"""Data-quality audits of the raw export: repeated rows, unmapped campaigns, daily counts.

Repeated rows are found by grouping on all sixteen columns (NULL equals NULL in
grouping).  Most rows occur once, so only a hash of every row is shuffled; whole
rows are shuffled only if their hash may have come up twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions import to_timestamp_micros, utc_date
from clickpath.sources.tables import EVENT_COLUMNS


# Size of the table that marks repeated hashes, 64 to a row.  It is sent to every
# executor, so its size is fixed.
MARK_ROWS = 1 << 20


def possibly_repeated(raw: DataFrame) -> DataFrame:
    """All rows that occur at least twice, and a few others.

    Hashes that come up twice are marked in a table of bits.  The more there are, the
    more single rows share a bit with one and pass too.
    """
    rows = (
        raw.select(*EVENT_COLUMNS, F.xxhash64(*EVENT_COLUMNS).alias("_hash"))
        .withColumn("_mark_row", F.pmod("_hash", F.lit(MARK_ROWS)))
        .withColumn("_bit", F.shiftrightunsigned("_hash", 58).cast("int"))
    )
    marks = (
        rows.groupBy("_hash", "_mark_row", "_bit")
        .count()
        .where("count >= 2")
        .groupBy("_mark_row")
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    )
    marked = rows.join(F.broadcast(marks), "_mark_row").where(F.getbit("_marks", F.col("_bit")) == 1)
    return marked.select(*EVENT_COLUMNS)


def duplicate_events(raw: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of ``copies``."""
    return (
        possibly_repeated(raw)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def _mapped_flag(raw: DataFrame, channel_map: DataFrame) -> DataFrame:
    keys = channel_map.select(F.col("campaign").alias("_mc"), F.lit(True).alias("_mapped"))
    return raw.join(keys, raw["campaign"] == keys["_mc"], "left").drop("_mc")


def unmapped_campaigns(raw: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Non-NULL campaign values with no exact match in the mapping, shown as stored,
    with events, distinct visitors and first/last UTC time seen."""
    flagged = _mapped_flag(raw.filter(F.col("campaign").isNotNull()), channel_map)
    return (
        flagged.filter(F.col("_mapped").isNull())
        .groupBy("campaign")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_pseudo_id").alias("visitors"),
            to_timestamp_micros(F.min("event_timestamp")).alias("first_seen"),
            to_timestamp_micros(F.max("event_timestamp")).alias("last_seen"),
        )
    )


def event_quality_report(raw: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Per stored reporting date: rows, rows without visitor, repeated rows, rows whose
    reporting date is not the UTC date, unmapped campaigns and purchases without revenue.

    All but the repeated rows are counted in one pass; those come from
    :func:`duplicate_events`.
    """
    flagged = _mapped_flag(raw, channel_map)
    utc_text = F.date_format(utc_date("event_timestamp"), "yyyyMMdd")
    unmapped = F.col("campaign").isNotNull() & F.col("_mapped").isNull()
    no_revenue = (F.col("event_name") == "purchase") & (
        F.col("purchase_revenue_in_usd").isNull() | (F.col("purchase_revenue_in_usd") == 0)
    )
    counts = flagged.groupBy("event_date").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("user_pseudo_id").isNull()).alias("null_visitor_rows"),
        F.lit(0).cast("long").alias("repeated_rows"),
        F.count_if(F.col("event_date") != utc_text).alias("utc_date_mismatch_rows"),
        F.count_if(unmapped).alias("unmapped_campaign_rows"),
        F.count_if(no_revenue).alias("purchases_without_revenue"),
    )
    repeated = duplicate_events(raw).select("event_date", (F.col("copies") - 1).alias("repeated_rows"))
    names = counts.columns[1:]
    return (
        counts.unionByName(repeated, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(*[F.sum(name).alias(name) for name in names])
    )
