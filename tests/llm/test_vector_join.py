"""Links and groups equal those of comparing all pairs."""

import numpy as np

from counterbook.llm import vector_join
from counterbook.llm.vector_join import near_duplicate_vectors


def plain(rows, least=0.93):
    root = {i: i for i, _, _ in rows}
    links = dict.fromkeys(root, 0)

    def sound(v):
        return v is not None and None not in v and np.isfinite(v).all() and np.any(v)
    fit = [(i, np.array(v, "f8"), label) for i, v, label in rows if label is not None and sound(v)]
    for n, (i, v, label) in enumerate(fit):
        for j, w, other in fit[:n]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                links[i] += 1
                links[j] += 1
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    return sorted((i, links[i], root[i], root[i] == i) for i in root)


def made_up_vectors(n=400, size=12):
    """Clusters around random centres, copies, scaled copies, and unusable vectors."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(25, size))
    v = centres[rng.integers(25, size=n)] + rng.normal(size=(n, size)) * rng.choice([0.05, 0.3, 2], size=(n, 1))
    v[50:90] = v[10]
    v[90:100] = v[11] * 1e3
    vectors = v.astype(np.float32).tolist()
    vectors[5], vectors[6], vectors[7], vectors[8] = None, [0.0] * size, [float("nan")] * size, [None, 1.0]
    vectors[9], vectors[20], vectors[21] = [float("inf")] * size, [], [1.0, 2.0]
    labels = [None if i % 37 == 0 else int(i % 3 == 0) for i in range(n)]
    return [(int(i), w, label) for i, w, label in zip(rng.permutation(9 * n)[:n], vectors, labels)]


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up_vectors()
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id bigint, embedding array<float>, label int, root string, copies int")
    assert sorted(map(tuple, near_duplicate_vectors(df).collect())) == plain(rows)
    whole = vector_join.linked_vectors  # many small cells, each in several tiles
    monkeypatch.setattr(vector_join, "linked_vectors", lambda v, c: whole(v, c, cell_rows=6, max_pivots=20))
    assert sorted(map(tuple, near_duplicate_vectors(df).collect())) == plain(rows)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
