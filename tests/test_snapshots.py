"""Changes between snapshots equal those of comparing all rows, and bring a copy up to date."""

import random

from counterbook.operators.snapshots import apply_changes, snapshot_changes
from plans import exchanges

SCHEMA = "id bigint, a string, b int, change_no int"


def made_up_snapshots(n=4000, seed=6):
    draw = random.Random(seed)
    old = {i * 3 - 500: (draw.choice(["x", None]), draw.choice([1, 2, None]), None) for i in range(n)}
    new = dict(old)
    for i in draw.sample(sorted(old), 60):
        if i % 2:
            del new[i]
        else:
            new[i] = (new[i][0], draw.choice([1, 2, None]), draw.choice([None, 1]))
    # a value that moves from one column to the other, and new rows
    return old | {-9001: (None, 5, None)}, new | {-9001: (None, None, 5)} | {10**15 + i: ("new", i, i) for i in range(5)}


def test_equals_comparing_all_rows(spark):
    old, new = made_up_snapshots()
    want = [(i, "added" if i not in old else "removed" if i not in new else "changed", *new.get(i, old.get(i)))
            for i in old.keys() | new.keys() if old.get(i) != new.get(i)]
    earlier, later = (spark.createDataFrame([(i, *v) for i, v in s.items()], SCHEMA) for s in (old, new))
    for together in (1, 1000):
        changes = snapshot_changes(earlier, later, "id", together)
        assert sorted(map(tuple, changes.collect())) == sorted(want)
    once = apply_changes(earlier, changes, "id")
    for copy in (once, apply_changes(once, changes, "id")):
        assert sorted(map(tuple, copy.collect()), key=str) == sorted(((i, *v) for i, v in new.items()), key=str)
    assert not snapshot_changes(later, later, "id").count()
    assert snapshot_changes(earlier.limit(0), later, "id").count() == len(new)


def test_equal_buckets_are_not_shuffled(spark, tmp_path):
    rows = spark.range(300_000).selectExpr("id", "repeat('x', 20) a")
    rows.write.parquet(f"{tmp_path}/old")
    rows.selectExpr("id", "if(id = 77777, 'y', a) a").write.parquet(f"{tmp_path}/new")
    changes = snapshot_changes(*(spark.read.parquet(f"{tmp_path}/{s}") for s in ("old", "new")), "id")
    assert [tuple(r) for r in changes.collect()] == [(77777, "changed", "y")]
    shuffled = [m["shuffleRecordsWritten"] for text, m in exchanges(changes) if "hashpartitioning(id" in text]
    assert len(shuffled) == 2 and sum(shuffled) <= 2 * 1000
