"""Near-duplicate embeddings: spherical k-means cells, compared in blocks.

Vectors are stored once, in blocks of vectors from one cell.  A block knows the
direction of its cell's centre and the widest angle between that and its vectors,
so two blocks that are too far apart for any link are left out.  All others are
compared by matrix products.  Spark brings each two blocks together from the
stored table, so the vectors are not copied once for every comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components
from clickpath.llm.vectors import bounded_sample, usable_vectors
from clickpath.plans.storage import write_table

ROWS_PER_CELL = 2_048
MOST_CELLS = 1_024
SAMPLE_PER_CELL = 32
BLOCK_ROWS = 4_096
ROWS_AT_ONCE = 512
# Added to angles, as an allowance for rounding.
ANGLE_MARGIN = 1e-6
BLOCK = "block long, centre array<double>, radius double, vec_ids binary, copies binary, vectors binary"
LINKS = "vec_id long, n_links long, root long"


def unit(column: pd.Series) -> np.ndarray:
    """The vectors of ``column`` as rows, scaled to unit length."""
    return unit_rows(np.stack(column))


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x.astype("f8")
    return x / np.linalg.norm(x, axis=1)[:, None]


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit ``vectors``, started from evenly spaced rows."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 1e-9] = sums[norms > 1e-9] / norms[norms > 1e-9, None]
    return np.unique(centroids, axis=0)


class Block(NamedTuple):
    """Some vectors of one cell, as unit vectors, each standing for all its copies."""

    number: int
    centre: np.ndarray
    radius: float
    ids: np.ndarray
    copies: np.ndarray
    x: np.ndarray

    def within_reach_of(self, other: Block, angle: float) -> Block:
        """Only the vectors that can lie within ``angle`` of one in ``other``."""
        reach = min(np.pi, other.radius + angle + ANGLE_MARGIN)
        near = self.x @ other.centre >= np.cos(reach) - 1e-12
        return self._replace(ids=self.ids[near], copies=self.copies[near], x=self.x[near])


def near_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``x``, rows of ``y``, and for these whether their cosine is ``threshold`` or more.

    ``x`` and ``y`` hold unit vectors.  Single precision is enough to leave out most
    rows; what it can't tell for sure is decided in double precision.
    """
    least = np.float32(threshold - (x.shape[1] + 4) * np.finfo("f4").eps)
    a, b = np.zeros(len(x), bool), np.zeros(len(y), bool)
    x4, y4 = x.astype("f4"), y.astype("f4").T
    for at in range(0, len(x) if len(y) else 0, ROWS_AT_ONCE):
        closeness = x4[at : at + ROWS_AT_ONCE] @ y4
        if closeness.max() >= least:
            maybe = closeness >= least
            a[at : at + ROWS_AT_ONCE] = maybe.any(axis=1)
            b |= maybe.any(axis=0)
    a, b = np.flatnonzero(a), np.flatnonzero(b)
    near = np.zeros((len(a), len(b)), bool)
    for at in range(0, len(a), ROWS_AT_ONCE):
        near[at : at + ROWS_AT_ONCE] = x[a[at : at + ROWS_AT_ONCE]] @ y[b].T >= threshold
    return a, b, near


def local_links(own: Block, other: Block, threshold: float) -> pd.DataFrame:
    """Links between two blocks, or within one that is given twice.

    Returns ``vec_id, n_links, root``: how many vectors each linked row links to,
    copies included, and the smallest id that it reaches within the two blocks.
    """
    same = own.number == other.number
    angle = np.arccos(np.clip(threshold, -1, 1))
    own, other = own.within_reach_of(other, angle), other.within_reach_of(own, angle)
    a, b, near = near_pairs(own.x, other.x, threshold)
    if same:
        near &= a[:, None] != b
    linked_a, linked_b = near.any(axis=1), near.any(axis=0)
    a, b, near = a[linked_a], b[linked_b], near[np.ix_(linked_a, linked_b)]
    own_ids, other_ids = own.ids[a], other.ids[b]
    own_root, other_root = own_ids.copy(), other_ids.copy()
    far = np.iinfo(np.int64).max
    while len(own_ids):
        before = own_root.copy(), other_root.copy()
        for at in range(0, len(own_ids), ROWS_AT_ONCE):
            rows = slice(at, at + ROWS_AT_ONCE)
            reached = np.where(near[rows], other_root, far).min(axis=1)
            own_root[rows] = np.minimum(own_root[rows], reached)
            reached = np.where(near[rows], own_root[rows, None], far).min(axis=0)
            other_root = np.minimum(other_root, reached)
        if (before[0] == own_root).all() and (before[1] == other_root).all():
            break
    found = [pd.DataFrame({"vec_id": own_ids, "n_links": near @ other.copies[b], "root": own_root})]
    if not same:
        found.append(pd.DataFrame({"vec_id": other_ids, "n_links": own.copies[a] @ near, "root": other_root}))
    return pd.concat(found)


def near_duplicate_vectors(
    embeddings: DataFrame, run_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Group vectors whose cosine is ``threshold`` or more, directly or through others.

    Returns one row per ``vec_id``: ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` of the group) and ``kept``, true for
    that one representative.  Vectors that ``usable_vectors`` leaves out link
    with nothing and are kept.  Equal vectors are merged before the comparison
    and counted as links of each other.

    Centroids are fitted on at most ``SAMPLE_PER_CELL * MOST_CELLS`` rows.  They
    only decide which vectors share a block, of about ``BLOCK_ROWS`` at most.
    """
    # Components keep their type, so that single precision takes half the room.
    kind = embeddings.schema["embedding"].dataType
    usable = usable_vectors(embeddings).withColumn("embedding", F.col("embedding").cast(kind))
    n = usable.count()
    cells = max(1, min(MOST_CELLS, n // ROWS_PER_CELL))
    sample = bounded_sample(usable, cells * SAMPLE_PER_CELL).toPandas()
    if n:
        picked = np.unique(unit(sample["embedding"]), axis=0)
        # Sorted rows would start neighbouring centroids side by side.
        picked = np.random.default_rng(0).permutation(picked)
        centroids = spherical_kmeans(picked, min(cells, len(picked)))

    @F.pandas_udf("int")
    def cell_of(embedding: pd.Series) -> pd.Series:
        return pd.Series((unit(embedding) @ centroids.T).argmax(axis=1))

    vectors = write_table(
        usable.groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("cell", cell_of("embedding")),
        f"{run_dir}/distinct",
    )
    parts = vectors.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))

    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cell, part = (int(k) for k in key)
        x = np.stack(rows["embedding"])
        widest = np.arccos(np.clip(unit_rows(x) @ centroids[cell], -1, 1)).max()
        columns = rows["vec_id"].to_numpy("i8"), rows["copies"].to_numpy("i8"), x.astype(stored)
        row = (cell << 32) + part, centroids[cell], widest, *(c.tobytes() for c in columns)
        return pd.DataFrame([row])

    stored = "f4" if kind.simpleString() == "array<float>" else "f8"
    blocks = write_table(
        vectors.join(F.broadcast(parts), "cell")
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        .groupBy("cell", "part")
        .applyInPandas(block, BLOCK),
        f"{run_dir}/blocks",
        rows_per_file=1,
    )
    named = lambda side: blocks.select([F.col(c).alias(f"{side}_{c}") for c in blocks.columns])
    between = F.aggregate(F.zip_with("a_centre", "b_centre", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), between)))
    reach = F.col("a_radius") + F.col("b_radius") + float(np.arccos(np.clip(threshold, -1, 1))) + ANGLE_MARGIN
    pairs = named("a").hint("shuffle_replicate_nl").join(
        named("b"), (F.col("a_block") <= F.col("b_block")) & (angle <= reach)
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(batch: pa.RecordBatch, side: str, row: int) -> Block:
            value = lambda name: batch[f"{side}_{name}"][row]
            numbers = lambda name, kind: np.frombuffer(value(name).as_buffer(), kind)
            ids = numbers("vec_ids", "i8")
            x = unit_rows(numbers("vectors", stored).reshape(len(ids), -1))
            centre, radius = np.array(value("centre").as_py()), value("radius").as_py()
            return Block(value("block").as_py(), centre, radius, ids, numbers("copies", "i8"), x)

        for batch in batches:
            for row in range(batch.num_rows):
                found = local_links(read(batch, "a", row), read(batch, "b", row), threshold)
                if len(found):
                    yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    links = write_table(pairs.mapInArrow(compare, LINKS), f"{run_dir}/links-by-block")
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), run_dir)
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    # Only vectors that occur several times are looked up by value.
    several = write_table(vectors.where("copies > 1").select("embedding", "copies", "vec_id"), f"{run_dir}/several")
    copies = write_table(
        usable.join(several.withColumnRenamed("vec_id", "first_id"), "embedding").select("vec_id", "first_id", "copies"),
        f"{run_dir}/copies",
    )
    first = F.coalesce("first_id", "vec_id")
    component = F.coalesce("component", "first_id")
    return (
        embeddings.select("vec_id")
        .join(copies, "vec_id", "left")
        .select("vec_id", first.alias("first_id"), F.coalesce("copies", F.lit(1)).alias("copies"))
        .join(counts.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "vec_id",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )
