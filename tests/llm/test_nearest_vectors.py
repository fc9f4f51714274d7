"""Nearest vectors against brute force, over vectors made up for the test."""

import numpy as np
import pytest

from windfleet.llm import nearest_vectors as near

SCHEMA = "vec_id long, embedding array<float>, rank int"


def _frame(spark, ids, vectors):
    return spark.createDataFrame([(int(i), [float(x) for x in v], 1) for i, v in zip(ids, vectors, strict=True)], SCHEMA)


def _brute(ids, vectors, asked, k):
    vectors = vectors.astype(np.float32).astype(np.float64)
    out = {}
    for q in asked:
        score = near.inner_products(np.repeat(vectors[ids == q][:1], len(ids), axis=0), vectors)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[int(q)] = [(int(ids[i]), float(score[i])) for i in order]
    return out


def _found(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank
    return out


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_recall_against_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    groups = rng.normal(size=(60, 24))
    vectors = groups[rng.integers(0, 60, 6000)] + rng.normal(size=(6000, 24)) * 0.6
    vectors *= np.exp(rng.normal(size=(6000, 1)) * spread)  # with a spread, large vectors are near to all
    ids = rng.permutation(6000) * 3
    table = _frame(spark, ids, vectors).repartition(4)
    found = _found(near.nearest_vectors(table, table.where("vec_id % 60 = 0"), k=10).collect())
    want = _brute(ids, vectors, ids[ids % 60 == 0], 10)
    assert found.keys() == want.keys() and all(len(f) == 10 for f in found.values())
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.9 * 10 * len(want)


def test_equal_vectors_and_long_lists(spark, monkeypatch):
    monkeypatch.setattr(near, "PART_ROWS", 50)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 8))
    vectors[::2] = vectors[0]  # half of all rows
    ids = rng.permutation(900)
    table = _frame(spark, ids, vectors)
    found = _found(near.nearest_vectors(table, table, k=5, recall=1.0).collect())
    want = _brute(ids, vectors, ids, 5)
    same = set(ids[::2].tolist())
    assert found.keys() == want.keys()
    assert all(found[q] == want[q] for q in same if want[q][-1][0] in same)
    assert sum(found[q] == want[q] for q in want) > 0.95 * len(want)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [0.0, -1.0], 1), (4, None, 1), (5, [0.0, 0.0], 1)]
    rows += [(6, [1.0, None], 1), (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [1.0], 1), (None, [1.0, 1.0], 1), (10, [], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = _found(near.nearest_vectors(table, table).collect())
    assert found == {1: [(2, 2.0), (3, 0.0)], 2: [(1, 2.0), (3, 0.0)], 3: [(1, 0.0), (2, 0.0)]}
    assert near.nearest_vectors(table.where("vec_id = 4"), table).count() == 0
    assert near.nearest_vectors(table, table.where("vec_id = 4")).count() == 0
    assert near.nearest_vectors(table.where("vec_id = 1"), table.where("vec_id = 1")).count() == 0


def test_graph_finds_near_centroids():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(20_000, 16)).astype(np.float32)
    index = near.Centroids.fit(points, 300)
    found, far = index.nearest(points[:200], 16)
    true = np.argsort(((points[:200, None] - index.centers) ** 2).sum(axis=2), axis=1)[:, :8]
    assert np.mean([len(set(f) & set(t)) / 8 for f, t in zip(found, true, strict=True)]) > 0.95
    assert (np.diff(far, axis=1) >= 0).all()
