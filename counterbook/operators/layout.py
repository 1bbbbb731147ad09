"""File layouts that replace secondary indexes.

A Parquet table has one physical order, so each table is laid out for its most
selective lookups: partition folders prune by month, and rows sorted within
range-partitioned files let row-group statistics skip everything but the wanted
key range. A table that is looked up by two keys alike is sorted along a curve that fills
the plane of both, so that either key finds its rows in a small part of the pages. Rows are
never changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterbook.session import default_partitions


def write_ledger_by_month(transactions: DataFrame, path: str, files: int | None = None) -> None:
    """Folders per 'yyyy-MM' month of txn_date (rows without a date in the default
    folder). Rows are cut into ranges of month, account and date, so one account's rows
    sit together, and an account with very many rows in a month fills several files.
    ``files`` is the number of ranges, by default the session's shuffle partitions."""
    order = [F.col(c).asc_nulls_first() for c in ("txn_month", "account_no", "txn_date", "txn_id")]
    (transactions.withColumn("txn_month", F.date_format("txn_date", "yyyy-MM"))
     .repartitionByRange(files or default_partitions(transactions.sparkSession), *order).sortWithinPartitions(*order)
     .write.mode("errorifexists").partitionBy("txn_month").parquet(path))


def read_ledger_by_month(spark, path: str, columns: list[str]) -> DataFrame:
    """Read the laid-out ledger; filter on ``txn_month`` to prune folders."""
    return spark.read.parquet(path).select(*columns, "txn_month")


def write_clustered(df: DataFrame, path: str, key: str, files: int, then: str | None = None) -> None:
    """Range-partition by ``key`` and sort inside each file, so a lookup of one key reads
    few row groups. Rows of one key are cut further by ``then``, if given."""
    order = [F.col(c).asc_nulls_first() for c in (key, then) if c]
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)


PAGE_ROWS = 4096  # readers skip whole pages by their least and largest key


def quantile_number(key: str, bounds: Sequence[int]) -> Column:
    """How many of the ascending ``bounds`` the key reaches, found by halving them; 0 for null."""
    if not bounds:
        return F.lit(0)
    middle = len(bounds) // 2
    above = quantile_number(key, bounds[middle + 1:]) + F.lit(middle + 1)
    return F.when(F.col(key) >= F.lit(bounds[middle]), above).otherwise(quantile_number(key, bounds[:middle]))


def curve_position(df: DataFrame, keys: Sequence[str], bits: int = 8) -> Column:
    """Where a row stands on a Z-shaped curve through the space of its ``keys``.

    Each key is replaced by the number of its quantile, from 0 to 2**bits - 1, so that uneven
    keys fill the space evenly, and the bits of these numbers are interleaved. Only the
    borders of the quantiles pass through the Spark driver."""
    shares = [i / 2**bits for i in range(1, 2**bits)]
    bounds = df.agg(*[F.percentile_approx(k, shares, 10_000).alias(k) for k in keys]).first()
    position = F.lit(0).cast("bigint")
    for n, key in enumerate(keys):
        number = quantile_number(key, sorted(set(bounds[key] or ())))
        for bit in range(bits):
            position = position.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(1).cast("bigint"), bit * len(keys) + n))
    return position


def write_for_lookups(df: DataFrame, path: str, keys: Sequence[str], files: int | None = None) -> None:
    """Write ``df`` so that looking up one value of any of its integer ``keys`` reads little.

    Rows are cut into ranges and sorted by the key, or along a curve through several keys.
    Equal keys are cut further by the other columns' hash, so a very common key fills many files."""
    columns = df.columns
    place, rest = "_place", "_rest"
    order = [F.col(c).asc_nulls_first() for c in (*([place] if len(keys) > 1 else []), *keys, rest)]
    laid = df.withColumn(rest, F.xxhash64(*columns))
    if len(keys) > 1:
        # Computed before the sort, which would otherwise do it again for every comparison.
        laid = laid.withColumn(place, curve_position(df, keys))
    (laid.repartitionByRange(files or default_partitions(df.sparkSession), *order).sortWithinPartitions(*order)
     .select(columns).write.mode("errorifexists").option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path))


def write_lookup_tables(tables: dict[str, tuple[DataFrame, Sequence[str]]], root: str) -> DataFrame:
    """Write each table under ``root`` for lookups by its keys, and describe what was written:
    ``rows_written`` and ``distinct_keys`` per ``table_name`` and ``lookup_column``."""
    found = []
    for name, (df, keys) in tables.items():
        write_for_lookups(df, f"{root}/{name}", keys)
        written = df.sparkSession.read.parquet(f"{root}/{name}")
        found += [written.agg(F.count(F.lit(1)).alias("rows_written"), F.countDistinct(k).alias("distinct_keys"))
                  .select(F.lit(name).alias("table_name"), F.lit(k).alias("lookup_column"), "rows_written", "distinct_keys")
                  for k in keys]
    return reduce(DataFrame.unionByName, found)
