"""Groups of linked rows within one task, and joins that no hot key can overload.

Also cuts large groups of rows into tiles, so that every pair of a group meets in some
task though no task holds more than a bounded number of its rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterbook.operators.identities import SLOTS


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes can reach over the links a[i] - b[i]."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        open_ = ra != rb
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (up := root[root] != root).any():
            root[up] = root[root[up]]
    return root


def with_facts(rows: DataFrame, facts: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """Left join ``facts``, which has one row for each of its ``keys``, to ``rows``.

    Rows are shuffled by their keys and a slot, which the hash of ``spread_by`` picks, and
    the facts go to those slots only that have rows. So a key that a large part of all rows
    share, or that they lack, fills no single task."""
    rows = rows.withColumn("_slot", F.pmod(F.xxhash64(spread_by), F.lit(SLOTS)))
    known = rows.select(*keys, "_slot").distinct().join(facts, keys)
    return rows.join(known, [*keys, "_slot"], "left").drop("_slot")


def tiles(rows: DataFrame, keys: list[str], rows_each: int, order: str) -> DataFrame:
    """Give every row to the tiles of its group that it belongs to.

    A group of n rows has s = ceil(n / rows_each) slices and s * s tiles; in tile
    (i, j) rows of slice i, flagged ``asks``, meet rows of slice j, flagged ``answers``.
    A group of the usual size is a single tile. ``order``, hashed, picks the slice."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows_each).cast("int").alias("slices"))
    large = sizes.where("slices > 1")
    cut = rows.join(large, keys, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    cut = cut.withColumn("slice", F.pmod(F.xxhash64(order), F.col("slices")).cast("int"))
    every = F.sequence(F.lit(0), F.col("slices") - 1)
    mine = F.col("slice")
    spots = F.array_distinct(F.concat(F.transform(every, lambda j: F.struct(mine.alias("i"), j.alias("j"))),
                                      F.transform(every, lambda i: F.struct(i.alias("i"), mine.alias("j")))))
    return (cut.withColumn("spot", F.explode(spots))
            .withColumn("asks", F.col("spot.i") == mine).withColumn("answers", F.col("spot.j") == mine)
            .withColumns({"i": F.col("spot.i"), "j": F.col("spot.j")}).drop("spot", "slices", "slice"))
