"""Global positions and running totals without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task. The
helpers here compute the same results in parallel:

* ``with_row_number`` range-partitions the rows by the sort key, numbers rows
  inside each partition, and adds the row count of all earlier partitions. The
  per-partition counts are one row per partition, so broadcasting them is safe.
* ``with_running_totals`` cuts each group's sequence into chunks of a bounded
  number of rows, sums each chunk, and adds the sums of the earlier chunks of the
  same group. A group holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterbook.session import default_partitions, shared_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "rn",
                    start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = position of the row in ``order`` (``start``, ``start`` + 1, ...).

    ``order`` must be a total order (unique) for the numbering to be reproducible.
    The range-partitioned rows are checkpointed to the shared folder before they
    are counted, so the counts and the numbers always describe the same partitioning,
    even when the input is recomputed after a lost executor.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or default_partitions(spark)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    pid = F.shiftright("_pos", _INDEX_BITS)
    idx = F.col("_pos").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = ranged.groupBy(pid.alias("_pid")).count()
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.withColumn("_pid", pid)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + idx + start_col).cast("bigint"))
            .drop("_pid", "_off", "_pos"))


def with_running_totals(df: DataFrame, values: dict[str, Column], group: Sequence[str], order: str,
                        chunk_rows: int = 1 << 16, facts: DataFrame | None = None) -> DataFrame:
    """Add, for each name in ``values``, the running sum of that expression over the
    rows of the same ``group`` in ``order``, including the current row.

    ``order`` is a numeric column whose values are dense enough that
    ``order div chunk_rows`` cuts the sequence into chunks of bounded size (a global
    row number is ideal). NULL terms add nothing.

    ``facts`` holds one row per group; its other columns are added to the group's rows, and
    rows of groups that it lacks are left out. It is joined to the chunk sums, so that a
    group with very many rows is never shuffled by its key alone.
    """
    chunk = "_chunk"
    base = df.withColumn(chunk, F.floor(F.col(order) / chunk_rows))
    for name, expr in values.items():
        base = base.withColumn(f"_v_{name}", F.coalesce(expr, F.lit(0)))
    keys = list(group) + [chunk]
    chunk_sums = base.groupBy(*keys).agg(*[F.sum(f"_v_{n}").alias(f"_c_{n}") for n in values])
    earlier = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_sums.select(*keys, *[F.coalesce(F.sum(f"_c_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}")
                                         for n in values])
    if facts is not None:
        offsets = offsets.join(facts, list(group))
    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = base.join(offsets, keys)
    for n in values:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(within))
    return out.drop(chunk, *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])
