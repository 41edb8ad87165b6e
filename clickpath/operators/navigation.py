"""Where visitors go from each page, and where they leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.attribution import PART
from clickpath.operators.sessions import SESSION
from clickpath.operators.timeline import BUCKET


def page_views(sessioned: DataFrame) -> DataFrame:
    """Distinct page views: session, time bucket, ``ts`` and the page without query and fragment."""
    page = F.substring_index(F.substring_index("page_location", "?", 1), "#", 1)
    return (
        sessioned.where("event_name = 'page_view' AND page_location IS NOT NULL")
        .select(*PART, "ts", page.alias("page"))
        .distinct()
    )


def page_transitions(views: DataFrame) -> DataFrame:
    """Transitions between pages, and the number of sessions that have them.

    Each view leads to the session's next one, or to NULL.  ``views`` is
    :func:`page_views`, best as a stored table, since it is read twice: views
    are ordered within a time bucket, and the last of a bucket takes the first
    of the next one from a table with one row per bucket.
    """
    following = F.lead("page").over(Window.partitionBy(*PART).orderBy("ts", "page"))
    first = views.groupBy(*PART).agg(F.min(F.struct("ts", "page")).alias("first"))
    after = first.select(
        *PART, F.lead("first.page").over(Window.partitionBy(*SESSION).orderBy(BUCKET)).alias("page_after")
    )
    return (
        views.withColumn("following", following)
        .join(after, list(PART))
        .groupBy(
            F.col("page").alias("from_page"),
            F.coalesce("following", "page_after").alias("to_page"),
            *SESSION,
        )
        .count()
        .groupBy("from_page", "to_page")
        .agg(F.sum("count").alias("transitions"), F.count("*").alias("sessions"))
    )


def page_flow(transitions: DataFrame) -> DataFrame:
    """``transitions`` with each one's share of all that leave the same page."""
    leaving = transitions.groupBy("from_page").agg(F.sum("transitions").alias("leaving"))
    return transitions.join(leaving, "from_page").select(
        "from_page",
        "to_page",
        "transitions",
        "sessions",
        (F.col("transitions") / F.col("leaving")).alias("share"),
    )
