"""Vector searches against brute force, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clickpath.llm import nearest, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int"


def _rows(seed: int, n: int, copies: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((n, 16)).astype("f4")
    near = base[:copies] + 0.05 * rng.standard_normal((copies, 16)).astype("f4")
    family = base[0] + 0.05 * rng.standard_normal((40, 16)).astype("f4")
    rows = np.concatenate([base, near, family, base[5:8], base[5:6]])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(rows)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] + [1.0] * 15, [], [1.0]]
    return rows + [(len(rows) + i, v, 0) for i, v in enumerate(odd)]


def _usable(rows):
    ids = [i for i, v, _ in rows if v and len(v) == len(rows[0][1]) and None not in v and np.isfinite(v).all() and any(v)]
    return np.array(ids), np.array([rows[i][1] for i in ids], "f4").astype("f8")


def _flat_rows(seed: int, n: int) -> list[tuple]:
    """Vectors of 64 dimensions that differ in three of them only."""
    rng = np.random.default_rng(seed)
    x = np.zeros((n, 64), "f4")
    x[:, :3] = rng.standard_normal((n, 3))
    return [(i, v.tolist(), 0) for i, v in enumerate(x)]


@pytest.mark.parametrize("rows", [_rows(1, 300, 80), _flat_rows(3, 600)])
def test_near_duplicates_match_brute_force(spark, run_dir, monkeypatch, rows):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_CELL", 60)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 50)
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), run_dir)
    found = {r.vec_id: r for r in found.collect()}
    assert sorted(found) == [r[0] for r in rows]
    ids, x = _usable(rows)
    x /= np.linalg.norm(x, axis=1)[:, None]
    link = x @ x.T >= 0.9
    np.fill_diagonal(link, False)
    roots = ids.copy()
    while True:
        new = np.minimum(roots, np.where(link, roots, len(rows)).min(axis=1))
        if (new == roots).all():
            break
        roots = new
    links = dict(zip(ids.tolist(), link.sum(axis=1).tolist()))
    assert {i: r.n_links for i, r in found.items()} == {i: links.get(i, 0) for i in found}
    expected = dict(zip(ids.tolist(), roots.tolist()))
    assert {i: r.component_id for i, r in found.items()} == {i: expected.get(i, i) for i in found}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_vectors_are_not_copied_for_every_comparison(spark, run_dir, monkeypatch):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_CELL", 60)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 50)
    table = spark.createDataFrame(_rows(4, 600, 0), SCHEMA)
    vector_dedup.near_duplicate_vectors(table, run_dir)
    blocks = spark.read.parquet(f"{run_dir}/blocks").collect()
    stored = np.concatenate([np.frombuffer(b.vec_ids, "i8") for b in blocks])
    assert len(blocks) > 10
    assert sorted(stored) == sorted(r.vec_id for r in spark.read.parquet(f"{run_dir}/distinct").collect())


@pytest.mark.parametrize("confidence, least", [(0.98, 0.95), (1 - 1e-12, 1.0)])
def test_nearest_finds_the_largest_inner_products(spark, run_dir, monkeypatch, confidence, least):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    monkeypatch.setattr(nearest, "SAMPLE_ROWS", 64)
    rows = _rows(2, 400, 50)
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest.nearest_vectors(table, table.where("vec_id % 5 = 0"), run_dir, 10, confidence)
    found = found.toPandas()
    ids, x = _usable(rows)
    hits = 0
    asked = [i for i in ids if i % 5 == 0]
    assert sorted(set(found.query_id)) == asked
    for i in asked:
        score = (x * x[ids == i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:10]
        own = found[found.query_id == i].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], [score[ids == j][0] for j in own.vec_id], rtol=1e-12)
        hits += len(set(own.vec_id) & set(ids[order]))
        if least == 1:
            assert own.vec_id.tolist() == ids[order].tolist()
    assert hits >= least * 10 * len(asked)


def test_every_query_gets_all_its_rows_however_early_the_search_ends(spark, run_dir, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 20)
    table = spark.createDataFrame(_rows(2, 400, 50), SCHEMA)
    found = nearest.nearest_vectors(table, table.where("vec_id % 5 = 0"), run_dir, 10, 1e-9).toPandas()
    assert not found.duplicated(["query_id", "vec_id"]).any()
    assert set(found.groupby("query_id").size()) == {10}


def test_few_and_no_vectors(spark, run_dir):
    table = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [2.0, 1.0], 0), (2, None, 0)], SCHEMA)
    found = nearest.nearest_vectors(table, table, f"{run_dir}/a").collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(0, 1, 1, 4.0), (1, 1, 0, 4.0)]
    none = table.where("vec_id = 2")
    assert nearest.nearest_vectors(none, none, f"{run_dir}/b").count() == 0
    assert [tuple(r) for r in vector_dedup.near_duplicate_vectors(none, f"{run_dir}/c").collect()] == [(2, 0, 2, True)]
    assert vector_dedup.near_duplicate_vectors(none.limit(0), f"{run_dir}/d").count() == 0
