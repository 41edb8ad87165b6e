"""Page sequences that many sessions follow, with other pages in between or not.

A session can hold any number of views, but only few of them decide which short
sequences it follows.  Matching a sequence as early as possible ends at the first
view of a page after the previous match; all other views can go.  They are left
out within each time bucket first, so that a long session is reduced in many
tasks, and only what remains is laid out per session for the pattern search.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.attribution import PART
from clickpath.operators.sessions import SESSION
from clickpath.plans.storage import write_table

# Pages in the longest sequence, and the share of sessions that must follow one.
LONGEST = 4
LEAST_SHARE = 0.01


def deciding_views(views: DataFrame, keys: tuple[str, ...], longest: int = LONGEST) -> DataFrame:
    """The views at which a sequence of up to ``longest`` pages can first be complete.

    Within ``keys``, a view completes a one-page sequence if its page was not viewed
    before.  It completes a longer one if its page was not viewed since the last view
    that completes a sequence one page shorter.
    """
    place = F.struct("ts", "page")
    before = Window.partitionBy(*keys).orderBy("ts", "page").rowsBetween(Window.unboundedPreceding, -1)
    # Looked up first, so that after one shuffle the views are sorted by page once and
    # by time once.
    same_before = F.lag("ts").over(Window.partitionBy(*keys, "page").orderBy("ts"))
    completes = F.col("same_before").isNull()
    rows = views.repartition(*keys).withColumn("same_before", same_before).withColumn("completes", completes)
    for _ in range(longest - 1):
        shorter = F.max(F.when(F.col("completes"), place)).over(before)
        since = F.struct(F.col("same_before").alias("ts"), "page") <= F.col("shorter")
        rows = rows.withColumn("shorter", shorter).withColumn("completes", completes | since)
    return rows.where("completes").select(*views.columns)


def one_page_longer(followed: DataFrame) -> DataFrame:
    """Every sequence of ``followed`` with each page that the session views later.

    ``followed`` has a session's ``views`` in order, a sequence of ``pages`` that it
    follows, and ``end``, how many views it takes to complete that at the earliest.
    """
    later = followed.withColumn("later", F.slice("views", F.col("end") + 1, F.size("views")))
    return later.select("*", F.explode(F.array_distinct("later")).alias("page")).select(
        "views",
        F.concat("pages", F.array("page")).alias("pages"),
        (F.col("end") + F.array_position("later", F.col("page"))).cast("int").alias("end"),
    )


def frequent_page_sequences(
    views: DataFrame, out: str, least_share: float = LEAST_SHARE, longest: int = LONGEST
) -> DataFrame:
    """Sequences of 2 to ``longest`` pages followed by at least ``least_share`` of the sessions.

    ``views`` is :func:`navigation.page_views`, best as a stored table, since it is read
    three times.  A page of a frequent sequence is frequent itself, so views of all other
    pages are dropped before anything is ordered.  The others are numbered, in the order
    of their names, so that no address is carried along.  What is left of each session
    is written under ``out``, since the search goes over it once for each length.

    Only frequent sequences are made longer.  Sessions stay where they are and are
    counted there, so no task holds all that follow one sequence.
    """
    sessions = views.select(*SESSION).distinct().count()
    needed = max(1, math.ceil(Fraction(str(least_share)) * sessions))
    # Few rows repeat, so they are spread first: a scan would hold nearly all it reads.
    viewed = views.select(*SESSION, "page").repartition(*SESSION, "page").distinct()
    pages = viewed.groupBy("page").count()
    frequent = pages.where(F.col("count") >= needed)
    names = write_table(frequent.agg(F.array_sort(F.collect_list("page")).alias("names")), f"{out}/pages")
    numbered = views.join(names.select(F.posexplode("names").alias("number", "page")), "page")
    kept = deciding_views(numbered.select(*PART, "ts", F.col("number").alias("page")), PART, longest)
    in_order = F.array_sort(F.collect_list(F.struct("ts", "page")))
    visits = write_table(
        deciding_views(kept, SESSION, longest)
        .groupBy(*SESSION)
        .agg(in_order.alias("views"))
        .select(F.col("views.page").alias("views")),
        f"{out}/visits",
    )
    followed = visits.select("views", F.array().cast("array<int>").alias("pages"), F.lit(0).alias("end"))
    found = []
    for length in range(1, longest + 1):
        followed = one_page_longer(followed)
        counts = followed.groupBy("pages").agg(F.count("*").alias("sessions"))
        found.append(write_table(counts.where(F.col("sessions") >= needed), f"{out}/length-{length}"))
        followed = followed.join(F.broadcast(found[-1].select("pages")), "pages", "left_semi")
    longer = reduce(DataFrame.unionAll, found).where(F.size("pages") >= 2)
    return longer.crossJoin(F.broadcast(names)).select(
        F.transform("pages", lambda number: F.get("names", number)).alias("pages"),
        "sessions",
        (F.col("sessions") / F.lit(sessions)).alias("share"),
    )
