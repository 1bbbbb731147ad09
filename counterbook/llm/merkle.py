"""Merkle manifest of a dataset: proves that a row is part of it, unchanged.

Every row is a leaf. The leaves of a part, in order, are reduced eight by eight to the
part's root, and the parts' roots likewise to the dataset's.

Leaves are cut into superblocks of 4096, the leaves under one node four levels up. Their
roots are few; they are reduced in the same way, and give the outer nodes that each
superblock's proofs need. Leaves and outer nodes then meet in one task per superblock,
which reduces the leaves, joins both halves of each proof and folds it to the root again.
A part with very many rows is many superblocks; no task receives more than one at a time.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterbook.llm.common import stored
from counterbook.operators.numbering import with_row_number

ARITY = 8
WHERE = ["part_no", "block"]
NODE = "part_no bigint, place bigint, node string, rows bigint"


def leaf_digest(*values: Column) -> Column:
    """SHA-256, in hexadecimal, of the values as text, each after its length in bytes and a
    colon; a null is a dash."""
    def framed(v: Column) -> Column:
        text = v.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, values)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduce_block(nodes: list[str], whole: bool, height: int) -> tuple[str, list[list[str]]]:
    """The node above all ``nodes``, and the nodes of every level below it. A ``whole`` part
    is reduced until one node is left, a block of a larger one by ``height`` levels."""
    levels = []
    while len(levels) < height and not (whole and len(nodes) == 1):
        levels.append(nodes)
        nodes = [digest("".join(nodes[i:i + ARITY])) for i in range(0, len(nodes), ARITY)]
    return nodes[0], levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """What stands before and after node ``at`` in its run, for every level upwards."""
    steps = []
    for nodes in levels:
        first = at - at % ARITY
        steps += ["".join(nodes[first:at]), "".join(nodes[at + 1:first + ARITY])]
        at //= ARITY
    return steps


def fold(node: str, steps: list[str]) -> str:
    """The root that a node and the siblings on its way lead to."""
    for before, after in zip(steps[::2], steps[1::2]):
        node = digest(f"{before}{node}{after}")
    return node


def _reduced(block: pd.DataFrame, height: int) -> tuple[pd.DataFrame, str, list[list[str]]]:
    block = block.sort_values("place", ignore_index=True)
    return block, *reduce_block(block["node"].tolist(), bool(block["rows"].iat[0] <= ARITY**height), height)


def block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The node above each superblock, as a node of the next tree."""
    def above(block: pd.DataFrame) -> pd.DataFrame:
        part, place, rows = (int(block[c].iat[0]) for c in ("part_no", "block", "rows"))
        return pd.DataFrame({"part_no": [part], "place": [place], "node": [_reduced(block, height)[1]], "rows": [-(-rows // ARITY**height)]})
    return _in_blocks(nodes.groupBy(*WHERE).applyInPandas(above, NODE), height)


def _in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / ARITY**height))


def outer_nodes(nodes: DataFrame, height: int) -> DataFrame:
    """For every node, as ``part_no`` and ``block``, the siblings on the way to its part's
    root (``steps``), and that root (``top``). Calls itself while a part has several superblocks."""
    def joined(block: pd.DataFrame, outer: pd.DataFrame | None = None) -> pd.DataFrame:
        block, top, levels = _reduced(block, height)
        further = [] if outer is None else list(outer["steps"].iat[0])
        return pd.DataFrame({"part_no": block["part_no"], "block": block["place"],
                             "steps": [siblings(levels, i) + further for i in range(len(block))],
                             "top": top if outer is None else outer["top"].iat[0]})
    schema = "part_no bigint, block bigint, steps array<string>, top string"
    if (nodes.agg(F.max("rows")).first()[0] or 0) <= ARITY**height:
        return nodes.groupBy(*WHERE).applyInPandas(lambda block: joined(block), schema)
    outer = outer_nodes(stored(block_roots(nodes, height), "manifest"), height)
    return nodes.groupBy(*WHERE).cogroup(outer.groupBy(*WHERE)).applyInPandas(joined, schema)


def _placed(leaves: DataFrame, parts: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its part. Leaves are joined by part and stretch, so that
    a part with most of the rows is spread over many tasks."""
    cut = leaves.withColumn("stretch", F.floor(F.col("row") / (1 << 12)))
    facts = cut.select("part", "stretch").distinct().join(parts, "part")
    return cut.join(facts, ["part", "stretch"]).select(
        "doc_id", "node", "received", "part_no", (F.col("row") - F.col("first")).alias("place"), "rows")


def manifest(rows: DataFrame, height: int = 4) -> DataFrame:
    """Prove every row: ``doc_id``, ``leaf``, ``subroot`` of its part, ``root``,
    ``proof_sha256`` of its siblings up to the root, and, for the row as it was received,
    ``folded_root`` and whether that is the root (``verified``).

    ``rows`` has ``doc_id``, ``part``, the row's ``leaf`` (see ``leaf_digest``) and
    ``received``, the leaf of the copy to check. Parts are ordered bytewise, null first,
    and their rows by ``doc_id``, null first; rows with the same id follow their leaves, so
    that repeated rows are leaves of their own and the root doesn't depend on chance. A
    superblock is ``height`` levels high; the result is the same for any."""
    part = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))  # never null, in the same order
    leaves = with_row_number(rows.select(F.col("doc_id").cast("bigint").alias("doc_id"), part.alias("part"),
                                         F.col("leaf").alias("node"), "received"),
                             ["part", F.col("doc_id").asc_nulls_first(), "node", "received"], "row", start=0)
    parts = leaves.groupBy("part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    parts = stored(with_row_number(parts, ["part"], "part_no", start=0), "manifest")
    leaves = stored(_in_blocks(_placed(leaves, parts), height), "manifest")

    within = stored(outer_nodes(stored(block_roots(leaves, height), "manifest"), height), "manifest")
    n_parts = parts.select(F.count(F.lit(1))).scalar()
    subroots = within.where("block = 0").select(F.lit(0).cast("bigint").alias("part_no"), F.col("part_no").alias("place"),
                                                F.col("top").alias("node"), n_parts.alias("rows"))
    above = outer_nodes(stored(_in_blocks(subroots, height), "manifest"), height).select(
        F.col("block").alias("part_no"), F.col("steps").alias("last_steps"), F.col("top").alias("root"))
    outer = within.join(above, "part_no").select(*WHERE, F.concat("steps", "last_steps").alias("steps"), "top", "root")

    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, _, levels = _reduced(block, height)
        steps, subroot, root = list(outer["steps"].iat[0]), outer["top"].iat[0], outer["root"].iat[0]
        proofs = [siblings(levels, i) + steps for i in range(len(block))]
        folded = [fold(node, proof) for node, proof in zip(block["received"], proofs)]
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": subroot, "root": root,
                             "proof_sha256": [digest("".join(p)) for p in proofs], "folded_root": folded,
                             "verified": [f == root for f in folded]})

    # Ids travel as text, as pandas would turn whole numbers beside a null into floating ones.
    proven = (leaves.withColumn("doc_id", F.col("doc_id").cast("string")).groupBy(*WHERE).cogroup(outer.groupBy(*WHERE))
              .applyInPandas(prove, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, "
                                    "folded_root string, verified boolean"))
    return proven.withColumn("doc_id", F.col("doc_id").cast("bigint"))
