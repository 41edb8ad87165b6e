"""Reports over a stream, kept as small tables that can be combined.

Every micro-batch is reduced to a table of partial results and stored as a part.
A report combines the parts.  Every ``MERGE_EVERY`` batches their parts are combined
into one, every ``MERGE_EVERY`` of these again into one, and so on.  So a report reads
few parts, and each row is written again only once per level: over n batches the work
grows with n log n.

A part counts once it is listed in the manifest, by name and batch numbers.
Parts are never changed or removed.  A batch that is replayed after a failure
lists a second part with the same number, and only one of them is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpath.sources.tables import RAW_EVENTS_SCHEMA

MERGE_EVERY = 32
FILES_PER_BATCH = 64


def event_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The event export at ``path``, a file or a folder of files, as a stream."""
    # As a pattern, which only this path matches, since Spark streams plain paths
    # of folders only.
    path = path.rstrip("/")
    pattern = path if set(path) & set("*?[{") else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(RAW_EVENTS_SCHEMA)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def _listed(spark: SparkSession, state_dir: str, since: int = 0) -> list[str]:
    """Paths of the parts that cover every batch from ``since`` on once, the widest first."""
    rows = spark.read.parquet(f"{state_dir}/manifest").where(f"first >= {since}").collect()
    chosen, covered = [], since - 1
    for row in sorted(rows, key=lambda r: (r.first, -r.last, r.part)):
        if row.first > covered:
            chosen.append(f"{state_dir}/parts/{row.part}")
            covered = row.last
    return chosen


def combined(
    spark: SparkSession, state_dir: str, combine: Callable[[DataFrame], DataFrame], since: int = 0
) -> DataFrame:
    """The parts stored below ``state_dir``, from batch ``since`` on, as one."""
    return combine(spark.read.parquet(*_listed(spark, state_dir, since)))


def drain(
    events: DataFrame,
    state_dir: str,
    reduce: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Take in all that the stream holds beyond the last run, then combine the parts.

    ``reduce`` makes partial results of a batch of events; ``combine`` makes one
    table of the union of several, with the same columns.
    """
    if merge_every < 2:
        raise ValueError("merge_every must be 2 or more")
    spark = events.sparkSession

    def store(part: DataFrame, first: int, last: int) -> None:
        name = f"{first}-{last}-{uuid.uuid4().hex[:12]}"
        part.write.parquet(f"{state_dir}/parts/{name}")
        entry = spark.createDataFrame([(first, last, name)], "first long, last long, part string")
        entry.coalesce(1).write.mode("append").parquet(f"{state_dir}/manifest")

    def take_in(batch: DataFrame, number: int) -> None:
        store(reduce(batch), number, number)
        width = merge_every
        while (number + 1) % width == 0:
            first = number + 1 - width
            store(combined(spark, state_dir, combine, first), first, number)
            width *= merge_every

    writer = events.writeStream.foreachBatch(take_in).trigger(availableNow=True)
    writer.option("checkpointLocation", f"{state_dir}/checkpoint").start().awaitTermination()
    return combined(spark, state_dir, combine)
