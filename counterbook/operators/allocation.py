"""Sequential stock allocation, computed block by block in parallel.

Requests for one product are taken in sequence order. A request is accepted when
the remaining stock covers it (or when stock or quantity is unknown), and then
reduces the stock; a rejected request uses nothing. With stock 10, requests of
7, 5 and 3 are accepted, rejected and accepted.

Each product's requests are cut into blocks of a bounded number of rows. All blocks
are decided at once, each from an assumed opening stock: what the blocks before it
would leave if they accepted everything. The decisions of a block hold for a whole
range of opening stocks, which its rows show: no accepted request may stop fitting and
no rejected one start to. Once the earlier blocks are known, so is the true opening
stock; only blocks that it puts outside their range are decided again. Every pass
settles at least one more block of each product, and usually all of them, as a
depleted stock soon leaves the same requests open wherever it started from.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from counterbook.session import default_partitions, shared_dir

_DECISION = [StructField("accepted", BooleanType()), StructField("stock_before", LongType()),
             StructField("stock_after", LongType())]


def allocate_in_sequence(requests: DataFrame, stock: DataFrame, key: str, seq: str, qty: str,
                         stock_col: str, block_rows: int = 1 << 16) -> DataFrame:
    """Decide every request in ``seq`` order against the stock of its ``key``.

    ``requests`` holds ``key``, ``seq`` (unique, dense order), ``qty`` and any other
    columns, which are kept. ``stock`` holds one row per key; its other columns are added
    to the key's requests. Adds ``known`` (whether ``stock`` has the key), ``accepted``,
    ``stock_before`` and ``stock_after`` (bigint; NULL for a rejected request or unknown
    stock). Requests for a key that ``stock`` lacks are rejected.
    """
    shared_dir(requests.sparkSession)
    carried = [c for c in stock.columns if c not in (key, stock_col)]
    q = F.col(qty).cast("bigint")
    rows = requests.withColumn("_q", q).withColumn("_chunk", F.floor(F.col(seq) / block_rows))

    # Chunks cut the common sequence; consecutive chunks of a key make up its blocks. Stock
    # is joined to these sums, so that no request is ever shuffled by its key alone.
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.sum("_q").alias("_sum"))
              .join(stock.withColumn("_s0", F.col(stock_col).cast("bigint")).drop(stock_col), key)
              .withColumn("_block", F.floor(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) / block_rows))
              .withColumn("_open", _plausible(F.col("_s0") - F.coalesce(F.sum("_sum").over(earlier), F.lit(0))))
              .withColumn("_open", F.first("_open").over(Window.partitionBy(key, "_block").orderBy("_chunk")))
              .select(key, "_chunk", "_block", "_s0", "_open", *carried, F.lit(True).alias("known")))
    rows = rows.join(chunks, [key, "_chunk"], "left").drop("_chunk")
    unknown_key = F.col("known").isNull()
    refused = (rows.where(unknown_key).withColumn("known", F.lit(False)).withColumn("accepted", F.lit(False))
               .withColumn("stock_before", F.lit(None).cast("bigint")).withColumn("stock_after", F.lit(None).cast("bigint")))

    decided = _decide(rows.where(~unknown_key), key, seq).checkpoint(eager=True)
    while True:
        openings = _openings(decided, key).checkpoint(eager=True)
        wrong = openings.where(~F.col("_holds")).select(key, "_block", F.col("_true").alias("_new"))
        if wrong.isEmpty():
            break
        tagged = decided.join(wrong.withColumn("_again", F.lit(True)), [key, "_block"], "left")
        again = (tagged.where("_again").withColumn("_open", F.col("_new"))
                 .drop("_new", "_again", "accepted", "stock_before", "stock_after", "_left"))
        decided = (tagged.where(F.col("_again").isNull()).drop("_new", "_again")
                   .unionByName(_decide(again, key, seq)).checkpoint(eager=True))

    # A block's decisions may have been made from another opening stock in its range.
    shift = F.col("_true") - F.col("_open")
    settled = (decided.join(openings.select(key, "_block", "_true"), [key, "_block"])
               .withColumn("stock_before", F.col("stock_before") + shift)
               .withColumn("stock_after", F.col("stock_after") + shift)
               .withColumn("accepted", F.col("accepted") | F.col("_true").isNull()))
    columns = [*requests.columns, *carried, "known", "accepted", "stock_before", "stock_after"]
    return settled.select(columns).unionByName(refused.select(columns))


def _plausible(opening: Column) -> Column:
    """Stock never falls below zero, or below where it started if that is less."""
    return F.when(opening.isNotNull(), F.greatest(opening, F.least(F.col("_s0"), F.lit(0))))


def _openings(decided: DataFrame, key: str) -> DataFrame:
    """Per block, the opening stock that the earlier blocks leave (``_true``; NULL once it is
    unknown) and whether the block's decisions hold for it. It is exact up to the first
    block whose decisions don't hold, and an estimate after that."""
    accepted, before, q = F.col("accepted"), F.col("stock_before"), F.col("_q")
    blocks = decided.groupBy(key, "_block").agg(
        F.first("_s0").alias("_s0"), F.first("_open").alias("_open"),
        F.sum(F.when(accepted, q)).alias("_used"), F.max(q.isNull()).alias("_loses_track"),
        F.min(F.when(accepted, before - q)).alias("_fall"),
        F.min(F.when(~accepted, q - F.col("_left"))).alias("_rise"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    true = F.when(~F.coalesce(F.max("_loses_track").over(earlier), F.lit(False)),
                  _plausible(F.col("_s0") - F.coalesce(F.sum("_used").over(earlier), F.lit(0))))
    moved = F.col("_true") - F.col("_open")
    holds = (F.col("_true").isNull()
             | (F.coalesce(moved >= -F.col("_fall"), F.lit(True)) & F.coalesce(moved < F.col("_rise"), F.lit(True))
                & F.col("_open").isNotNull()))
    return blocks.withColumn("_true", true).select(key, "_block", "_true", holds.alias("_holds"))


def _decide(rows: DataFrame, key: str, seq: str) -> DataFrame:
    """Decide each block's rows in order from its ``_open`` stock. A task reads sorted
    rows and keeps one running stock, never a whole block. ``_left`` is the stock that a
    rejected request met."""
    names = rows.columns
    at_key, at_block, at_q, at_open = (names.index(c) for c in (key, "_block", "_q", "_open"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stock = None, None
        for batch in batches:
            out = []
            for k, b, q, opening in zip(*(batch.column(i).to_pylist() for i in (at_key, at_block, at_q, at_open))):
                if (k, b) != current:
                    current, stock = (k, b), opening
                if stock is None or q is None or stock >= q:
                    left = None if stock is None or q is None else stock - q
                    out.append((True, stock, left, None))
                    stock = left
                else:
                    out.append((False, None, None, stock))
            kinds = (pa.bool_(), pa.int64(), pa.int64(), pa.int64())
            added = [pa.array(c, t) for c, t in zip(zip(*out), kinds)] if out else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added],
                                             names=[*names, "accepted", "stock_before", "stock_after", "_left"])

    schema = StructType([*rows.schema.fields, *_DECISION, StructField("_left", LongType())])
    return (rows.repartition(default_partitions(rows.sparkSession), key, "_block")
            .sortWithinPartitions(key, "_block", seq).mapInArrow(run, schema))
