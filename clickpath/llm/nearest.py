"""Approximate nearest neighbours through low-dimensional stable projections.

Vectors are projected onto a few random Gaussian directions.  Distances there
follow the true ones: their squared ratio has a chi-square distribution.  A
kd-tree over the projections hands a query its projected neighbours leaf by leaf,
the nearest leaf first; they are verified on the original vectors.  A vector closer than
those found has a projected distance below a certain bound with probability
``confidence``.  Rows beyond that bound are not verified, and the search stops at the
first leaf beyond it.

Nearness is the inner product.  Scaled by the largest norm and given one more
coordinate that completes them to unit length, vectors have distances that
decrease with their inner product with the query.
"""

from __future__ import annotations

from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.vectors import bounded_sample, usable_vectors
from clickpath.plans.storage import write_table

PROJECTIONS = 24
CONFIDENCE = 0.95
SAMPLE_ROWS = 16_384
BLOCK_ROWS = 4_096
QUERY_ROWS = 16_384
MOST_CELLS = 1_024
LEAF_ROWS = 128


def chi_square_quantile(share: float, freedom: int) -> float:
    """Where the chi-square distribution of an even ``freedom`` reaches ``share``."""

    def below(x: float) -> float:
        term = total = 1.0
        for i in range(1, freedom // 2):
            term *= x / 2 / i
            total += term
        return 1 - exp(-x / 2) * total

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


class KdTree:
    """Equal splits at the median of the widest dimension, down to ``leaf_rows``.

    ``order`` lists the points leaf by leaf; ``low`` and ``high`` are the leaves'
    boxes.  ``outer`` boxes also cover the space between and around the leaves.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.splits: list[tuple[int, float, int, int] | None] = []
        everywhere = np.full(points.shape[1], np.inf)
        self.leaves, self.outer = [], []
        self._grow(points, np.arange(len(points)), leaf_rows, -everywhere, everywhere)
        self.order = np.concatenate(self.leaves)
        self.starts = np.concatenate([[0], np.cumsum([len(x) for x in self.leaves])])
        self.low = np.array([points[x].min(axis=0) for x in self.leaves])
        self.high = np.array([points[x].max(axis=0) for x in self.leaves])

    def _grow(self, points, rows, leaf_rows, low, high) -> int:
        own = points[rows]
        node = len(self.splits)
        self.splits.append(None)
        axis = int(np.argmax(np.ptp(own, axis=0)))
        value = float(np.median(own[:, axis]))
        left = own[:, axis] < value
        if len(rows) <= leaf_rows or not left.any():
            self.splits[node] = (-1, 0.0, len(self.leaves), 0)
            self.leaves.append(rows)
            self.outer.append((low, high))
            return node
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = value
        a = self._grow(points, rows[left], leaf_rows, low, below)
        b = self._grow(points, rows[~left], leaf_rows, above, high)
        self.splits[node] = (axis, value, a, b)
        return node

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf whose part of the space holds each point."""
        found = np.zeros(len(points), np.int64)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            axis, value, a, b = self.splits[node]
            if axis < 0:
                found[rows] = a
            elif len(rows):
                left = points[rows, axis] < value
                waiting += [(a, rows[left]), (b, rows[~left])]
        return found


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from ``point`` to each box."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=-1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= edge)
        return some[np.lexsort((ids[some], -scores[some]))][:k]
    return np.lexsort((ids, -scores))


class Projection:
    """The reduction to distances and the random directions, shared by all tasks."""

    def __init__(self, dimension: int, largest_norm: float, confidence: float):
        rng = np.random.default_rng(7)
        self.directions = rng.standard_normal((dimension + 1, PROJECTIONS))
        self.largest_norm = largest_norm
        self.stretch = chi_square_quantile(confidence, PROJECTIONS)

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.largest_norm
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return np.column_stack([scaled, rest]) @ self.directions

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return queries / np.linalg.norm(queries, axis=1)[:, None] @ self.directions[:-1]

    def reach(self, score, norm):
        """Squared projected distance beyond which nothing better than ``score`` is expected."""
        return self.stretch * np.maximum(0, 2 - 2 * score / (self.largest_norm * norm))


def search_block(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    floors: np.ndarray,
    k: int,
    projection: Projection,
) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each query, if above the query's floor."""
    points = projection.of_vectors(vectors)
    tree = KdTree(points, LEAF_ROWS)
    ids, vectors, points = ids[tree.order], vectors[tree.order], points[tree.order]
    projected, norms = projection.of_queries(queries), np.linalg.norm(queries, axis=1)
    lengths = (points**2).sum(axis=1)
    found = []
    for query_id, query, point, norm, floor in zip(query_ids, queries, projected, norms, floors):
        distance = box_distances(point, tree.low, tree.high)
        nearest = np.argsort(distance)
        score, where, worst = np.empty(0), np.empty(0, np.int64), floor
        at, leaves = 0, 4
        while at < len(nearest):
            reach = projection.reach(worst, norm)
            if distance[nearest[at]] > reach:
                break
            rows = np.concatenate(
                [np.arange(tree.starts[n], tree.starts[n + 1]) for n in nearest[at : at + leaves]]
            )
            at, leaves = at + leaves, 2 * leaves
            rows = rows[lengths[rows] - 2 * (points[rows] @ point) + point @ point <= reach + 1e-9]
            new = vectors[rows] @ query
            keep = (new >= worst - 1e-9) & (ids[rows] != query_id)
            # Row by row, equal vectors get equal scores; a matrix product may round apart.
            score = np.concatenate([score, (vectors[rows[keep]] * query).sum(axis=1)])
            where = np.concatenate([where, rows[keep]])
            top = best(score, ids[where], k)
            score, where = score[top], where[top]
            if len(top) == k:
                worst = max(worst, score[-1])
        found.append((np.full(len(where), query_id), ids[where], score))
    query_id, vec_id, score = (np.concatenate(column) for column in zip(*found))
    return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})


def nearest_vectors(
    embeddings: DataFrame,
    query_ids: DataFrame,
    run_dir: str,
    k: int = 20,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product found.

    ``embeddings`` has ``vec_id, embedding``; ``query_ids`` has the ``vec_id`` of
    the rows to use as queries.  A row is no neighbour of its own.  Vectors that
    ``usable_vectors`` leaves out take no part on either side.

    Returns ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``.

    A kd-tree fitted on ``SAMPLE_ROWS`` vectors cuts the projected space into
    cells, which hold all vectors in blocks of about ``BLOCK_ROWS``.  The sample's vectors
    around each query give it a first score to beat, and the stopping test then leaves
    out the cells that lie too far away.  They stay candidates themselves, so a query
    gets ``k`` rows wherever the search ends.
    """
    vectors = write_table(usable_vectors(embeddings), f"{run_dir}/vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    size = vectors.agg(F.count("*").alias("rows"), F.max(norm).alias("norm")).first()
    schema = "query_id long, vec_id long, score double"
    if not size["rows"]:
        return embeddings.sparkSession.createDataFrame([], schema).selectExpr(
            "query_id", "int(0) AS rank", "vec_id", "score"
        )
    sample = bounded_sample(vectors, SAMPLE_ROWS).toPandas()
    sample_ids, sample_vectors = sample["vec_id"].to_numpy(), np.stack(sample["embedding"])
    projection = Projection(sample_vectors.shape[1], size["norm"] * (1 + 1e-12), confidence)
    cells = min(MOST_CELLS, -(-size["rows"] // BLOCK_ROWS))
    sample_points = projection.of_vectors(sample_vectors)
    tree = KdTree(sample_points, -(-len(sample) // cells))
    around = KdTree(sample_points, max(LEAF_ROWS, 4 * k))
    outer_low, outer_high = (np.array(x) for x in zip(*tree.outer))

    @F.pandas_udf("int")
    def cell_of(embedding: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(projection.of_vectors(np.stack(embedding))).astype("i4"))

    @F.pandas_udf("floor double, cells array<int>, ids array<long>, scores array<double>")
    def cells_for(vec_id: pd.Series, embedding: pd.Series) -> pd.DataFrame:
        queries = np.stack(embedding)
        points, norms = projection.of_queries(queries), np.linalg.norm(queries, axis=1)
        rows = []
        for query_id, query, point, norm, leaf in zip(vec_id, queries, points, norms, around.leaf_of(points)):
            others = around.leaves[leaf]
            others = others[sample_ids[others] != query_id]
            top = others[best(sample_vectors[others] @ query, sample_ids[others], k)]
            # Summed row by row like the scores of the search, so that both are equal.
            top_scores = (sample_vectors[top] * query).sum(axis=1)
            floor = top_scores.min() - 1e-9 if len(top) == k else -np.inf
            near = box_distances(point, outer_low, outer_high) <= projection.reach(floor, norm)
            rows.append((floor, np.flatnonzero(near).astype("i4"), sample_ids[top], top_scores))
        return pd.DataFrame(rows, columns=["floor", "cells", "ids", "scores"])

    placed = write_table(
        vectors.withColumn("cell", cell_of("embedding")), f"{run_dir}/placed"
    )
    blocks = write_table(
        placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")),
        f"{run_dir}/blocks",
    )
    routed = write_table(
        vectors.join(query_ids.select("vec_id").distinct(), "vec_id")
        .withColumn("route", cells_for("vec_id", "embedding"))
        .select("vec_id", "embedding", "route.*"),
        f"{run_dir}/asked",
    )
    asked = routed.select("vec_id", "embedding", "floor", F.explode("cells").alias("cell"))
    sampled = routed.select(F.col("vec_id").alias("query_id"), F.inline(F.arrays_zip("ids", "scores")))
    parts = write_table(
        asked.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("parts")),
        f"{run_dir}/parts",
    )
    # Every block of a cell meets every part of the queries routed there.
    grid = blocks.join(parts, "cell")
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    index = placed.join(grid, "cell").select(
        "cell", spread("blocks").alias("block"), every("parts").alias("part"), "vec_id", "embedding"
    )
    queries = asked.join(grid, "cell").select(
        "cell", every("blocks").alias("block"), spread("parts").alias("part"), "vec_id", "embedding", "floor"
    )

    def search(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if block.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(
            block["vec_id"].to_numpy(),
            np.stack(block["embedding"]),
            asking["vec_id"].to_numpy(),
            np.stack(asking["embedding"]),
            asking["floor"].to_numpy(),
            k,
            projection,
        )

    keys = ["cell", "block", "part"]
    found = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.union(sampled)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
