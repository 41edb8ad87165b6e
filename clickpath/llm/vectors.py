"""Shared preparation of embedding tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be compared.

    Left out are null vectors, those that hold null or non-finite components,
    and zero vectors.  Where lengths differ, the commonest one counts.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = embeddings.select("vec_id", F.col("embedding").cast("array<double>")).where(
        F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    )
    lengths = sound.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    return sound.where(F.size("embedding") == (common["length"] if common else 0))


def bounded_sample(vectors: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``vectors``, picked by a hash of ``vec_id``."""
    return vectors.orderBy(F.xxhash64(F.lit("sample"), "vec_id"), "vec_id").limit(most)
