"""Neighbours equal those of comparing every query with every vector."""

import numpy as np

from counterbook.llm.nearest import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, key string, ids int"


def plain(rows, every=20, k=20):
    """Every row once; ties go to the smaller id."""
    sound = {(i, tuple(v)) for i, v in rows
             if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    found = []
    for q, v in sound:
        if q % every == 0:
            others = sorted((-float(np.dot(np.array(v), np.array(w))), i) for i, w in sound if i != q and len(w) == len(v))
            found += [(q, n + 1, i, round(-s, 9)) for n, (s, i) in enumerate(others[:k])]
    return sorted(found)


def answer(spark, rows, **how):
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)
    return sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in nearest_vectors(df, **how).collect())


def made_up_vectors(n=900, size=16):
    """Clusters, long and short vectors, many copies of one, and unusable vectors."""
    rng = np.random.default_rng(7)
    v = rng.normal(size=(30, size))[rng.integers(30, size=n)] + rng.normal(size=(n, size)) * 0.4
    v[:100] *= rng.choice([0.01, 3, 50], size=(100, 1))
    v[300:600] = v[300]
    vectors = v.astype(np.float32).tolist()
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [0.0] * size, [float("nan")] * size, [None] + [1.0] * (size - 1)
    vectors[9], vectors[20], vectors[21], vectors[22] = [float("inf")] * size, [], [1.0, 2.0], [2.0, 2.0]
    ids = [int(i) for i in rng.permutation(n) - 50]
    return [*zip(ids, vectors), (None, vectors[0]), (ids[30], vectors[30])]


def test_equals_all_pairs_when_nothing_may_be_missed(spark):
    rows = made_up_vectors()
    assert answer(spark, rows, chance=1 - 1e-12, cell_rows=60) == plain(rows)
    # a tiny sample leaves few, large cells, which are then searched in pieces
    assert answer(spark, rows, chance=1 - 1e-12, cell_rows=60, sample_rows=64) == plain(rows)


def test_ties_go_to_smaller_ids(spark):
    rows = [(i, [float(i % 2), 1.0 - i % 2]) for i in range(200)]
    assert answer(spark, rows, k=7) == plain(rows, k=7)


def test_few_neighbours_are_missed(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(4000, 24)).astype(np.float32).tolist())]
    want = {(q, i) for q, _, i, _ in plain(rows)}
    got = {(q, i) for q, _, i, _ in answer(spark, rows, cell_rows=500)}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_few_rows(spark):
    assert answer(spark, []) == []
    assert answer(spark, [(0, [1.0])]) == []
    assert answer(spark, [(0, [1.0]), (3, [2.0])]) == [(0, 1, 3, 2.0)]
