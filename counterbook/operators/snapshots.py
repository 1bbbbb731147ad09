"""What differs between two snapshots of a table, and bringing a copy up to date with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16


def _bucket(key: str, ids_together: int) -> Column:
    """Runs of consecutive ids, dealt to ``BUCKETS``; what changes together tends to lie together."""
    return F.pmod(F.xxhash64(F.floor(F.col(key) / ids_together)), F.lit(BUCKETS)).cast("int")


def _digests(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per bucket, a digest of its rows that doesn't depend on their order."""
    # A null leaves a hash as it is, so which columns are null is hashed along.
    parts = [F.array(*[F.col(c).isNull() for c in columns]), *[F.col(c) for c in columns]]
    sums = [F.sum(F.xxhash64(F.lit(i), *parts).cast("decimal(38,0)")).cast("string") for i in (0, 1)]
    return rows.groupBy("_bucket").agg(F.concat_ws(" ", F.count(F.lit(1)).cast("string"), *sums).alias("digest"))


def snapshot_changes(earlier: DataFrame, later: DataFrame, key: str, ids_together: int = 1000) -> DataFrame:
    """One row per ``key`` that differs: ``key``, ``change`` and the other columns of ``later``.

    ``change`` is 'added', 'removed' (with the earlier values) or 'changed'; null equals null
    and differs from any value. ``key`` is an integer, unique and never null in either snapshot.

    Both snapshots are first summed up to one digest per bucket of keys, where they lie. Only
    rows of buckets whose digests differ, at most ``BUCKETS`` numbers, are shuffled and joined."""
    columns = earlier.columns
    values = [c for c in columns if c != key]
    old, new = (s.select(columns).withColumn("_bucket", _bucket(key, ids_together)) for s in (earlier, later))
    both = _digests(old, columns).join(_digests(new, columns).withColumnRenamed("digest", "other"), "_bucket", "full")
    differing = F.broadcast(both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("_bucket"))
    old, new = (s.join(differing, "_bucket", "left_semi").select(key, F.struct(*values).alias(name))
                for s, name in ((old, "old"), (new, "new")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (old.join(new, key, "full").withColumn("change", change).where("change is not null")
            .withColumn("_row", F.coalesce("new", "old")).select(key, "change", *[F.col(f"_row.{c}").alias(c) for c in values]))


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``snapshot`` brought up to date by ``changes``; doing it twice changes nothing more."""
    return snapshot.join(changes, key, "left_anti").unionByName(changes.where("change <> 'removed'").select(snapshot.columns))
