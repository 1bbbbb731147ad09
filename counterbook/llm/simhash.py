"""Near-duplicate documents by SimHash.

A document's fingerprint has the majority bit of its shingles' hashes at each of 64
places. Fingerprints that differ in a few bits are linked through a hierarchical index:
sorted by Gray rank, neighbours share many bits; a node keeps the bits that all
fingerprints below it have in common, and a search leaves a node as soon as those alone
differ too often.

The index is spread over the cluster by its topmost nodes. The 64 bits are cut into one
block more than bits may differ, so linked fingerprints agree in some block entirely.
The index exists once for each block, with that block as the leading bits, and its
topmost nodes are the block's values: a search needs to enter the node of its own value
alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterbook.llm.common import map_batches, partitions_for, ranges, row_count, stored, texts
from counterbook.llm.links import local_roots, tiles, with_facts
from counterbook.operators.identities import linked_groups, with_group_value

BITS, FANOUT = 64, 16


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """The text's SimHash as an unsigned 64-bit integer.

    A-Z count as lower case; words are what lies between ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words has fingerprint 0."""
    words = text.encode(errors="replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-shingle_words] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1:].tolist())), np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint's bits as a signed integer."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fps = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])
    return map_batches(texts(docs), run, "doc_id bigint, fp bigint")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Places in the Gray code's order, in which neighbours differ in one bit."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


def near_pairs(group: np.ndarray, fps: np.ndarray, asks: np.ndarray, answers: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places whose fingerprints differ in at most ``max_bits`` bits.

    ``group`` and ``fps`` are sorted by group, then Gray rank. Only rows that ask are
    searched for, and only among the rows of their group that answer."""
    held = np.flatnonzero(answers)
    if not len(held):
        return
    # A level of the tree: each node's group, its first child and the number of them,
    # the bits that all below it share, and which those are.
    below_group, ones, zeros = group[held], fps[held], ~fps[held]
    levels = []
    while True:
        cut = np.flatnonzero(np.diff(below_group, prepend=below_group[0] - 1))
        within = np.arange(len(below_group)) - np.repeat(cut, np.diff(np.append(cut, len(below_group))))
        first = np.flatnonzero(within % FANOUT == 0)
        ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first)
        levels.append((first, np.diff(np.append(first, len(below_group))), ones, ones | zeros))
        below_group = below_group[first]
        if len(cut) == len(first):
            break
    asking = np.flatnonzero(asks)
    root = np.searchsorted(below_group, group[asking])
    there = root < len(below_group)
    there[there] = below_group[root[there]] == group[asking[there]]
    asking, root = asking[there], root[there]
    size = np.bincount(np.searchsorted(below_group, group[held]), minlength=len(below_group))[root]
    part = np.cumsum(size) // 4_000_000  # bounds how many rows a step can reach
    for queries, nodes in ((asking[part == p], root[part == p]) for p in np.unique(part)):
        for first, width, bits, shared in reversed(levels):
            near = np.bitwise_count((fps[queries] ^ bits[nodes]) & shared[nodes]) <= max_bits
            queries, nodes = queries[near], nodes[near]
            queries, nodes = np.repeat(queries, width[nodes]), ranges(first[nodes], width[nodes])
        found = held[nodes]
        near = np.bitwise_count(fps[queries] ^ fps[found]) <= max_bits
        yield queries[near], found[near]


def linked_fingerprints(fps: DataFrame, max_bits: int = 4, rows_each: int = 50_000) -> DataFrame:
    """Links ``a`` - ``b`` that join just the distinct ``fp`` within ``max_bits`` bits of
    each other, directly or over others."""
    blocks = max_bits + 1
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    distinct = stored(fps.select("fp").distinct(), "fingerprints")
    turns = []  # each block in turn as the leading bits
    for low, high in zip(cuts, cuts[1:]):
        turned = F.shiftleft("fp", BITS - high).bitwiseOR(F.shiftrightunsigned("fp", high)) if high < BITS else F.col("fp")
        turns.append(F.struct(F.lit(low).alias("block"), turned.alias("turned"),
                              F.shiftrightunsigned(turned, BITS - high + low).alias("top")))
    entries = distinct.select("fp", F.explode(F.array(*turns)).alias("turn")).select("fp", "turn.*")
    bins = partitions_for(row_count(distinct) * blocks, rows_each)
    spread = tiles(entries, ["block", "top"], rows_each, "fp").withColumn(
        "bin", F.pmod(F.xxhash64("block", "top", "i", "j"), F.lit(bins)))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        turned = rows["turned"].to_numpy().view(np.uint64)
        node = pd.MultiIndex.from_frame(rows[["block", "top", "i", "j"]]).factorize()[0]
        order = np.lexsort((gray_rank(turned), node))
        asks, answers = rows["asks"].to_numpy()[order], rows["answers"].to_numpy()[order]
        root = np.arange(len(rows))
        for a, b in near_pairs(node[order], turned[order], asks, answers, max_bits):
            root = local_roots(len(rows), np.concatenate([a, np.arange(len(rows))]), np.concatenate([b, root]))
        fp, far = rows["fp"].to_numpy()[order], root != np.arange(len(rows))
        return pd.DataFrame({"a": fp[far], "b": fp[root[far]]})

    return spread.groupBy("bin").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``, the smallest
    ``doc_id`` that links can reach.

    Every row of ``docs`` gives a row; texts that are null or have no words all have
    fingerprint 0 and so form one group. A null ``doc_id`` is never a group's smallest
    unless nothing else is in it."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    roots = linked_groups(linked_fingerprints(prints, max_bits))
    labelled = prints.groupBy("fp").agg(F.min("doc_id").alias("least")).join(roots, F.col("fp") == F.col("node"), "left")
    labelled = stored(labelled.select("fp", "least", F.coalesce("root", "fp").alias("root")), "components")
    groups = with_group_value(labelled, "root", "fp", "component_id", F.min, F.col("least")).select("fp", "component_id")
    return with_facts(prints, groups, ["fp"], "doc_id").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
