"""What conversations share: the tree of their common beginnings.

A turn's id is a 128-bit digest of its role and text, big-endian, and a conversation is the
string of its turns' ids. In order of these strings, conversations with the same beginning
stand together. They are dealt out in ranges, and every range gets an adaptive radix tree,
of which only depths at a whole number of turns are nodes of the result. Neighbouring ranges
share no nodes but those on the way to the border between them; these few are added up.

Long conversations are cut into stretches of 64 turns. Each stretch belongs to a tree of its
own, named by all turns before it, so that no row grows with a conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterbook.llm.common import partitions_for, row_count, stored
from counterbook.llm.radix_tree import Node, insert
from counterbook.operators.numbering import with_row_number, with_running_totals
from counterbook.session import default_partitions, shared_dir

WIDTH = 16  # bytes in a turn's id
GOES_ON = b"\x01"  # ends the string of a stretch that is not its conversation's last
FOUND = ("range int, node string, parent string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, tokens bigint, own_tokens bigint, ends string")
Row = dict[str, object]


def turn_ids(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, the turn's ``id`` in hexadecimal and its number of ``words``.
    A null role or text is an empty one; rows without ``conv_id`` are in no conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    framed = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.substring(F.sha2(framed, 256), 1, 2 * WIDTH).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))


def in_order(turns: DataFrame) -> DataFrame:
    """Add ``place``, from 1, of every turn in its conversation: by ``turn``, null first, and
    for the same number by id. Repeated rows are turns of their own."""
    rows = with_row_number(turns, ["conv_id", F.col("turn").asc_nulls_first(), "id"], "row")
    return with_running_totals(rows, {"place": F.lit(1)}, ["conv_id"], "row").drop("row")


def stretches(turns: DataFrame, conversations: DataFrame, turns_each: int) -> DataFrame:
    """The ``key`` of every stretch of every conversation, the ``tree`` it belongs to and the
    tree ``beneath``, where conversations go on that share it. ``later`` counts the words
    after it. Conversations without turns have one empty stretch."""
    cut = (in_order(turns).groupBy("conv_id", F.floor((F.col("place") - 1) / turns_each).alias("stretch"))
           .agg(F.array_sort(F.collect_list(F.struct("place", "id", "words"))).alias("turns"))
           .select("conv_id", "stretch", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words")))
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
    silent = ids.join(cut.where("stretch = 0"), "conv_id", "left_anti").select(
        "conv_id", F.lit(0).cast("bigint").alias("stretch"), F.lit(b"").alias("key"), F.array().cast("array<bigint>").alias("words"))
    order = Window.partitionBy("conv_id").orderBy("stretch")
    so_far, after = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    sums = [F.sum(F.xxhash64("key", "stretch", F.lit(i)).cast("decimal(38,0)")).over(so_far).cast("string") for i in (0, 1)]
    own = F.aggregate("words", F.lit(0).cast("bigint"), lambda total, w: total + w)
    return (cut.unionByName(silent)
            .withColumn("beneath", F.concat_ws(" ", (F.col("stretch") + 1).cast("string"), *sums))
            .withColumn("later", F.coalesce(F.sum(own).over(after), F.lit(0)))
            .withColumn("tree", F.coalesce(F.lag("beneath").over(order), F.lit("")))
            .withColumn("goes_on", F.lead("stretch").over(order).isNotNull())
            .withColumn("key", F.when(F.col("goes_on"), F.concat("key", F.lit(GOES_ON))).otherwise(F.col("key"))))


def by_range(rows: DataFrame, answer: Callable[[list[Row], bytes | None, bytes | None, int], Iterable[tuple]], schema: str,
             rows_each: int) -> DataFrame:
    """Sort stretches by tree and key, cut them into ranges, and call ``answer`` with the rows
    that a range has of one tree, the last key before them and the first one after them.

    The checkpoint keeps ranges as they are when a task is repeated. Their first and last
    keys, of bounded length, go through the driver: one row per range."""
    shared_dir(rows.sparkSession)
    order = ["tree", "key", "conv_id"]
    n = max(default_partitions(rows.sparkSession), partitions_for(row_count(rows), rows_each))
    ranged = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("range", F.spark_partition_id()).checkpoint(eager=True))
    at = F.struct("tree", "key")
    ends = sorted((r.range, tuple(r.first), tuple(r.last)) for r in ranged.groupBy("range").agg(
        F.min(at).alias("first"), F.max(at).alias("last")).collect())
    last_before = {r: before for (_, _, before), (r, _, _) in zip(ends, ends[1:])}
    first_after = {r: after for (r, _, _), (_, after, _) in zip(ends, ends[1:])}
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everything = (row for batch in batches for row in batch.to_pylist())
        for tree, group in groupby(everything, key=lambda row: row["tree"]):
            group = list(group)
            r = group[0]["range"]
            before, after = (bytes(b[1]) if b and b[0] == tree else None for b in (last_before.get(r), first_after.get(r)))
            found = [*answer(group, before, after, r)]
            for i in range(0, len(found), 10_000):
                columns = zip(*found[i:i + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64())
                                                  for c, kind in zip(columns, (f.split()[1] for f in schema.split(", ")))], names=names)
    return ranged.mapInArrow(run, schema)


def created(rows: list[Row], before: bytes | None, after: bytes | None, _: int) -> Iterator[tuple]:
    """Per stretch, the words of the nodes that no row before it has, and whether it ends
    in a leaf that no row after it ends in."""
    keys = [before, *(row["key"] for row in rows), after]
    for row, last, key, following in zip(rows, keys, keys[1:], keys[2:]):
        turns = len(row["words"])
        shared = 0 if last is None else next((t for t in range(turns) if last[t * WIDTH:(t + 1) * WIDTH] != key[t * WIDTH:(t + 1) * WIDTH]), turns)
        leaf = not row["goes_on"] and not (following is not None and following.startswith(key))
        yield row["conv_id"], row["stretch"], sum(row["words"][shared:]), int(leaf)


def tree_nodes(rows: list[Row], before: bytes | None, after: bytes | None, at_range: int) -> list[list]:
    """The nodes of one tree as far as the range has them, in the columns of ``FOUND``.

    Nodes that other ranges or trees have too get a name (``node``), by which their parts are
    added up, and list the ids that end there. ``parent`` names a parent of that kind."""
    tree, top_depth, root, words = rows[0]["tree"], rows[0]["top_depth"], Node(b""), {}
    for row in rows:
        key = row["key"]
        insert(root, key).ends.append(row)
        words.update(zip((key[i:i + WIDTH] for i in range(0, len(key), WIDTH)), row["words"]))
    found: list[list] = []

    def visit(node: Node, start: int) -> Below:
        """Add the nodes on the path to ``node`` and below it."""
        end = start + len(node.path)
        below = Below.of_rows(node.ends)
        for kid in node.children():
            below.add(visit(kid, end))
        full = below.row["turns_each"] * WIDTH
        for place in range(end - end % WIDTH, start if node.path else -1, -WIDTH):
            prefix = below.row["key"][:place]
            is_new = before is None or not before.startswith(prefix)
            is_last = after is None or not after.startswith(prefix)
            here = node.ends if place == end else []
            if place:
                below.tokens += below.rows * words[prefix[-WIDTH:]]
                below.own_tokens += is_new * words[prefix[-WIDTH:]]
            below.leaves += bool(here) and not node.count and is_last
            name = None
            if place == full and (below.goes_on or not (is_new and is_last)):
                name = node_name(below.row["beneath"], b"")
            elif not (place and is_new and is_last):
                name = node_name(tree, prefix)
            for top in below.tops:
                found[top][2 if name else 5] = name or below.least
            # The top of a further tree is counted where the tree above has it, but for its children.
            counts = (below.rows, below.new_tops, below.leaves, below.tokens, below.own_tokens) if place or not tree else (0, below.new_tops, 0, 0, 0)
            ends = ",".join(str(r["conv_id"]) for r in here)
            found.append([at_range, name, None, below.least, top_depth + place // WIDTH, None, *counts,
                          (ends or None) if name else sha256(ends.encode()).hexdigest()])
            below.tops, below.new_tops = [len(found) - 1], int(is_new)
        return below
    visit(root, 0)
    return found


def node_name(tree: str, key: bytes) -> str:
    return sha256(tree.encode() + b":" + key).hexdigest()


@dataclass
class Below:
    """What lies below a place in the tree: rows, with one of them and their least id, leaves,
    words in all copies of a turn and in one, and the topmost nodes, of which ``new_tops``
    are in no earlier range."""

    rows: int
    row: Row | None
    least: int | None
    goes_on: bool
    leaves: int
    tokens: int
    own_tokens: int
    tops: list[int]
    new_tops: int = 0

    @classmethod
    def of_rows(cls, rows: list[Row]) -> Below:
        if not rows:
            return cls(0, None, None, False, 0, 0, 0, [])
        sums = (sum(r[c] for r in rows) for c in ("later_leaves", "later", "later_own"))
        return cls(len(rows), rows[0], min(r["conv_id"] for r in rows), rows[0]["goes_on"], *sums, [])

    def add(self, other: Below) -> None:
        self.least = other.least if self.least is None else min(self.least, other.least)
        self.row, self.goes_on = other.row, self.goes_on or other.goes_on
        self.rows += other.rows
        self.leaves += other.leaves
        self.tokens += other.tokens
        self.own_tokens += other.own_tokens
        self.tops += other.tops
        self.new_tops += other.new_tops


def _ends_digests(parts: DataFrame) -> DataFrame:
    """SHA-256 of each node's lists of ids, joined in order of the ranges. A task holds one
    list at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(node: str, digest: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest]})
        current, state = None, None
        for batch in batches:
            for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if node != current:
                    if state:
                        yield out(current, state.hexdigest())
                    current, state = node, sha256(ends.encode())
                else:
                    state.update(b"," + ends.encode())
        if state:
            yield out(current, state.hexdigest())
    return (parts.where("ends is not null").select("node", "range", "ends").repartition("node")
            .sortWithinPartitions("node", "range").mapInArrow(run, "node string, ends_sha256 string"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, turns_each: int = 64,
                      rows_each: int = 1 << 15) -> DataFrame:
    """The tree of all beginnings that conversations have, one row per node.

    ``turns`` is the result of ``turn_ids``. ``conversations`` has the ids (``conv_id``) of all
    conversations, those without turns included; by default those in ``turns``. A node stands for
    the conversations that start with the same ``depth`` turns: ``conv_id`` is the smallest of
    their ids and ``n_convs`` their number, ``ends_sha256`` the digest of the ids, ascending and
    joined by commas, of those that end there. ``n_leaves`` and ``saved_tokens``, the words that
    needn't be stored again, are summed over the node and all below it. No conversations give no
    rows. ``turns_each`` and ``rows_each`` bound what a row and a task hold, and change no result."""
    rows = stored(stretches(turns, turns if conversations is None else conversations, turns_each), "conversations")
    made = by_range(rows.where("stretch > 0"), created, "conv_id bigint, stretch bigint, own bigint, leaf bigint", rows_each)
    on = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, 0)
    later = made.select("conv_id", (F.col("stretch") - 1).alias("stretch"), F.sum("own").over(on).alias("later_own"),
                        F.sum("leaf").over(on).alias("later_leaves"))
    rows = rows.join(later, ["conv_id", "stretch"], "left").fillna(0, ["later_own", "later_leaves"]).withColumns(
        {"turns_each": F.lit(turns_each), "top_depth": F.col("stretch") * turns_each})
    found = stored(by_range(rows, tree_nodes, FOUND, rows_each), "conversations")

    counts = ["n_convs", "n_children", "n_leaves", "tokens", "own_tokens"]
    parts = found.where("node is not null")
    shared = stored(parts.groupBy("node").agg(*[F.min(c).alias(c) for c in ("conv_id", "depth")],
                                              *[F.max(c).alias(c) for c in ("parent", "parent_conv_id")],
                                              *[F.sum(c).alias(c) for c in counts]), "conversations")
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    # Each range looks up the parents that it has itself, so that a node with very many children is no hot key.
    in_range = parts.select("range", F.col("node").alias("parent")).distinct().join(names, "parent")
    inner = found.where("node is null").join(in_range, ["range", "parent"], "left").withColumnRenamed("ends", "ends_sha256")
    outer = shared.join(names, "parent", "left").join(_ends_digests(parts), "node", "left").fillna(sha256().hexdigest(), ["ends_sha256"])
    columns = ["conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
               "n_leaves", (F.col("tokens") - F.col("own_tokens")).alias("saved_tokens"), "ends_sha256"]
    return inner.select(columns).unionByName(outer.select(columns))
