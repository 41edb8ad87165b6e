"""Mix document sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.plans.storage import write_table

MAX_REPEATS = 3.0


def word_count(text):
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How many words the mix should take from each source.

    ``sizes`` has ``source`` and ``size`` per document.  Sources in code point
    order, null last, weigh 1, 2, 3, 1, 2, 3, ... and share the total size by
    weight.  A target stops at ``max_repeats`` times its source's size; what
    that leaves over is shared again by weight until no target is above.

    Returns ``source, source_size, target``.  The table has one row per source,
    so numbering and sharing handle names, not documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    )
    # Sources reach their limit in order of size per weight.  With the first k
    # of them at the limit, the others get (total - their limits) / other weights.
    ratio = F.col("source_size") * F.lit(max_repeats) / F.col("weight")
    filling = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = (
        F.sum("source_size").over(everything)
        - F.lit(max_repeats) * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    open_share = F.max(F.when(F.col("share") <= F.col("ratio"), F.col("share"))).over(everything)
    return (
        sources.withColumn("ratio", ratio)
        .withColumn("share", share)
        .withColumn("open_share", open_share)
        .select(
            "source",
            "source_size",
            F.least(
                F.col("source_size") * F.lit(max_repeats), F.col("open_share") * F.col("weight")
            ).alias("target"),
        )
    )


def repetitions(docs: DataFrame, run_dir: str, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``docs`` with the number of times that the mix takes each document.

    The repetition rate of a source is its target over its size.  A document is
    taken floor(rate) times, plus once more when a number drawn from a hash of
    its ``doc_id`` falls below the fraction that is left, so reruns agree.

    Adds ``size``, ``source_size``, ``target`` and ``copies``, replacing columns
    of those names.  A null text has size 0, and a null source is a source of
    its own.  In a corpus without words every document is taken once.  The
    targets are kept below ``run_dir``.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    targets = write_table(source_targets(sizes, max_repeats), f"{run_dir}/targets").select(
        F.col("source").alias("mix_source"), "source_size", "target"
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (
        docs.drop("size", "source_size", "target", "copies")
        .withColumn("size", word_count(F.col("text")))
        .join(targets, F.col("source").eqNullSafe(F.col("mix_source")))
        .drop("mix_source")
        .withColumn("copies", F.floor(rate) + (draw < rate - F.floor(rate)).cast("long"))
    )


def mixed_documents(docs: DataFrame, run_dir: str, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``repetitions`` says, columns kept."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    times = F.array_repeat("row", F.col("copies").cast("int"))
    return repetitions(rows, run_dir, max_repeats).select(F.inline(times)).select(*docs.columns)
