"""Manifests equal those of a plain model that reduces whole lists."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from counterbook.llm import merkle


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over ``nodes`` and each one's siblings: (before, after) for every level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for s, i in zip(steps, at):
            first = i - i % 8
            s.append((nodes[first:i], nodes[i + 1:first + 8]))
        at = [i // 8 for i in at]
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], steps


def plain(rows):
    """``rows``: id, part, leaf, received."""
    order = {p: i for i, p in enumerate(sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode())))}
    parts = [sorted((r for r in rows if r[1] == p), key=lambda r: (r[0] is not None, r[0] or 0, *r[2:])) for p in order]
    tops = [climb([r[2] for r in part]) for part in parts]
    root, above = climb([t for t, _ in tops])
    out = []
    for part, (top, steps), more in zip(parts, tops, above):
        for (i, _, leaf, received), s in zip(part, steps):
            folded = received
            for before, after in s + more:
                folded = h(*before, folded, *after)
            out.append((i, leaf, top, root, h(*(x for b, a in s + more for x in b + a)), folded, folded == root))
    return sorted(out, key=str)


def check(spark, rows, **how):
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, part string, leaf string, received string, rows int")
    assert sorted(map(tuple, merkle.manifest(df, **how).collect()), key=str) == plain(rows)


def made_up_rows(sizes):
    """Ids beyond 2**53 beside a missing one, repeated rows, and every seventh row changed."""
    rows = []
    for part, n in sizes.items():
        rows += [((1 << 60) + 7 * i * i, part, h(str(part), str(i)), h(str(part), str(i), "!" * (i % 7 == 3))) for i in range(n)]
    part = next(iter(sizes))
    return rows + [(None, part, h("a"), h("a")), (None, part, h("b"), h("b"))] + rows[:3]


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 70, "": 1, "de": 8, "en": 9, "é": 64, "z": 65},
                                   {f"part {i}": 1 + i % 3 for i in range(70)}])
def test_equals_plain_model(spark, sizes):
    check(spark, made_up_rows(sizes))


def test_parts_of_many_superblocks(spark):
    # superblocks of 8 leaves, so that outer trees have outer trees
    check(spark, made_up_rows({"en": 700, "de": 64, "fr": 65, "es": 3}), height=1)


def test_one_row_and_none(spark):
    check(spark, [(5, None, h("x"), h("x"))])
    assert merkle.manifest(spark.createDataFrame([], "doc_id bigint, part string, leaf string, received string")).count() == 0


def test_leaves(spark):
    rows = [(1, "é"), (None, None), (2, ""), (-30, "a" * 100_000)]
    df = spark.createDataFrame(rows, "a bigint, b string").select(merkle.leaf_digest(F.col("a"), F.col("b")))
    assert [r[0] for r in df.collect()] == [plain_leaf(*r) for r in rows]
