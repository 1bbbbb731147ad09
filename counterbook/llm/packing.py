"""Packing documents into fixed-length training sequences.

Best-fit packing in rounds. Each partition packs its pieces best-fit decreasing and
emits the sequences that are nearly full. Underfull sequences go on as single items to
a round with fewer partitions, where they are combined with those of others, until one
partition is left or a round no longer combines anything. Only lengths and spans move;
a task holds a bounded number of items, whatever the size of the corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterbook.llm.common import map_batches, partitions_for, row_count, stored, texts
from counterbook.llm.wordtable import token_ids

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize whole documents and cut only those longer than ``max_tokens``.

    One row per piece: ``piece`` from 0, ``start`` in the document's ids, ``length``,
    and the CRC-32 of its ids as little-endian 32-bit integers. A null or empty text
    has the end id alone."""
    def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, counts = token_ids(tokenizer, batch.column("text").to_pylist(), end_id)
        raw, at, out = memoryview(ids.astype("<u4").tobytes()), 0, []
        for doc, n in zip(batch.column("doc_id").to_pylist(), counts.tolist()):
            for k, start in enumerate(range(0, n, max_tokens)):
                length = min(max_tokens, n - start)
                first = 4 * (at + start)
                out.append((doc, k, start, length, zlib.crc32(raw[first:first + 4 * length])))
            at += n
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        names = ("doc_id", "piece", "start", "length", "ids_crc32")
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)
    return map_batches(texts(docs), pieces, PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest first, each into the fullest bin that has room."""
    bins = np.empty(len(lengths), np.int64)
    rooms: list[int] = []  # the distinct amounts of free room, ascending
    by_room: dict[int, list[int]] = {}
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        at = bisect_left(rooms, need)
        if at == len(rooms):
            b, room = made, capacity
            made += 1
        else:
            room = rooms[at]
            b = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        bins[i] = b
        if room > need:
            left = room - need
            if left not in by_room:
                by_room[left] = []
                insort(rooms, left)
            by_room[left].append(b)
    return bins


def pack(pieces: DataFrame, capacity: int = 4096, nearly_full: float = 0.998, items_each: int = 40_000) -> DataFrame:
    """Assign every piece to a sequence of at most ``capacity`` tokens.

    ``pieces`` has the columns of ``token_pieces`` with lengths from 1 to ``capacity``;
    the result adds ``sequence_id`` and the piece's ``offset`` in its sequence, gapless
    from 0. Equal and repeated rows are packed like any others, and so are pieces without
    ``doc_id``; no rows give no rows.
    """
    # Ids travel as text: pandas would turn whole numbers beside a null into floating ones.
    items = (stored(pieces, "packing").withColumn("doc_id", F.col("doc_id").cast("string")).withColumn("sequence_id", F.monotonically_increasing_id())
             .withColumn("offset", F.lit(0).cast("bigint")))
    schema = f"{PIECE.replace('doc_id bigint', 'doc_id string')}, sequence_id bigint, offset bigint, size bigint"
    count, done, level = row_count(items), [], 1
    while True:
        groups = partitions_for(count, items_each)

        def fill(group: pd.DataFrame) -> pd.DataFrame:
            _, item = np.unique(group["sequence_id"], return_inverse=True)
            sizes = np.bincount(item, group["length"]).astype(np.int64)
            bins = best_fit(sizes, capacity)
            order = np.argsort(bins, kind="stable")
            before = np.cumsum(sizes[order]) - sizes[order]
            first = np.flatnonzero(np.diff(bins[order], prepend=-1))
            base = np.empty(len(sizes), np.int64)
            base[order] = before - np.repeat(before[first], np.diff(np.append(first, len(order))))
            name = (level << 56) + (int(group["group"].iat[0]) << 24)
            return group.drop(columns="group").assign(
                sequence_id=name + bins[item], offset=group["offset"] + base[item],
                size=np.bincount(bins, sizes).astype(np.int64)[bins[item]])

        packed = stored(items.withColumn("group", F.pmod(F.xxhash64("sequence_id", F.lit(level)), F.lit(groups)))
                        .groupBy("group").applyInPandas(fill, schema), "packing")
        full = F.col("size") >= int(nearly_full * capacity)
        left = row_count(packed.where(~full & (F.col("offset") == 0)))
        if groups == 1 or left > 0.98 * count:
            done.append(packed)
            return reduce(DataFrame.unionByName, done).drop("size").withColumn("doc_id", F.col("doc_id").cast("bigint"))
        done.append(packed.where(full))
        items, count, level = packed.where(~full).drop("size"), left, level + 1
