"""Near-duplicate embeddings: an exact range join in a metric space.

Unit vectors with cosine >= c are those at a Euclidean distance of at most
r = sqrt(2 - 2c). Pivots cut each label's vectors into cells: a vector lives in the
cell of its nearest pivot. A cell also gets copies of the vectors near its border,
those that the triangle inequality allows to have a partner inside, so each cell can
be joined on its own and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterbook.llm.common import map_batches, partitions_for, row_count, stored
from counterbook.llm.links import local_roots, tiles, with_facts
from counterbook.operators.identities import linked_groups, with_group_value

_SLACK = 1e-6  # widens the distances that rule cells out, far beyond rounding errors


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, safe for very large and small ones."""
    wide = values.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _key() -> Column:
    """Equal for equal vectors; null for those that can't have links."""
    v = F.col("embedding")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return F.when(F.col("label").isNotNull() & sound, F.sha2(F.concat_ws(",", v.cast("array<string>")), 256))


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.93, cell_rows: int = 2048, max_pivots: int = 1024) -> DataFrame:
    """``rep``, ``n_links`` and ``root`` from each cell for distinct vectors with links.

    ``vectors`` has ``rep``, ``copies``, ``label`` and a sound ``embedding``, each pair of
    the latter once. ``n_links`` counts copies on the other side and, summed over cells,
    is exact. ``root`` is the smallest ``rep`` reachable within the cell. Pivots are a
    sample of at most ``max_pivots`` vectors; cells that are larger for it are cut into
    tiles, so the bound costs time, never links."""
    spark = vectors.sparkSession
    wanted = min(max_pivots, partitions_for(row_count(vectors), cell_rows))
    chosen = vectors.orderBy(F.xxhash64("rep"), "rep").limit(wanted).select("label", "embedding").collect()
    by_group: dict[tuple[int, int], np.ndarray] = {}
    for key in {(p.label, len(p.embedding)) for p in chosen}:
        by_group[key] = unit_vectors(np.array([p.embedding for p in chosen if (p.label, len(p.embedding)) == key]))
    pivots = spark.sparkContext.broadcast(by_group)
    reach = np.sqrt(2 - 2 * min_cosine) + _SLACK

    def assign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = batch.column("embedding")
        sizes = np.diff(lists.offsets.to_numpy())
        flat, starts = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
        keys = pd.DataFrame({"label": batch.column("label").to_numpy(), "size": sizes})
        found = []
        for (label, size), at in keys.groupby(["label", "size"]).indices.items():
            near = pivots.value.get((label, size))
            if near is None or len(near) == 1:
                found.append((at, np.zeros(len(at), np.int64), np.ones(len(at), bool)))
                continue
            unit = unit_vectors(flat[starts[at][:, None] + np.arange(size)])
            far = np.sqrt(np.maximum(0, 2 - 2 * unit @ near.T))
            home = far.argmin(1)
            nearest = far[np.arange(len(at)), home][:, None]
            between = np.sqrt(np.maximum(0, 2 - 2 * near @ near.T))[home]
            # A partner in the other cell is at most ``reach`` away, on the far side of the
            # plane between both pivots: the triangle inequality, and the same for the
            # distance to that plane.
            inside = (far <= nearest + 2 * reach) & (far**2 - nearest**2 <= 2 * between * reach + _SLACK)
            inside[np.arange(len(at)), home] = True
            i, cell = np.nonzero(inside)
            found.append((at[i], cell, cell == home[i]))
        row, cell, home = map(np.concatenate, zip(*found))
        picked = batch.take(pa.array(row))
        yield pa.RecordBatch.from_arrays(
            [*picked.columns, pa.array(sizes[row].astype(np.int64)), pa.array(cell), pa.array(home)],
            names=[*batch.schema.names, "size", "cell", "home"])

    spread = tiles(map_batches(vectors.select("rep", "copies", F.col("label").cast("bigint").alias("label"), "embedding"), assign,
                               "rep bigint, copies bigint, label bigint, embedding array<double>, size bigint, cell bigint, home boolean"),
                   ["label", "size", "cell"], 2 * cell_rows, "rep")

    def join(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("rep", ignore_index=True)
        unit = unit_vectors(np.stack(cell["embedding"].to_numpy()))
        rep, copies = cell["rep"].to_numpy(), cell["copies"].to_numpy()
        asks, answers = np.flatnonzero(cell["asks"]), np.flatnonzero(cell["answers"] & cell["home"])
        links, root = np.zeros(len(cell), np.int64), np.arange(len(cell))
        for part in np.array_split(asks, -(-len(asks) // 512)) if len(asks) and len(answers) else ():
            a, b = np.nonzero(unit[part] @ unit[answers].T >= min_cosine)
            a, b = part[a], answers[b]
            links += np.bincount(a, copies[b], len(cell)).astype(np.int64)
            root = local_roots(len(cell), np.concatenate([a, np.arange(len(cell))]), np.concatenate([b, root]))
        some = (links > 0) | (root != np.arange(len(cell)))
        return pd.DataFrame({"rep": rep[some], "n_links": links[some], "root": rep[root[some]]})

    return spread.groupBy("label", "size", "cell", "i", "j").applyInPandas(join, "rep bigint, n_links bigint, root bigint")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Only vectors of the same label and length can be linked. Vectors that are null or
    zero, hold null or non-finite components or have no label have no links. Equal
    vectors are joined once and counted as often as they occur. Rows that repeat a
    ``vec_id`` count as vectors of their own; a null one is no component's smallest."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"), "label").withColumn("key", _key())
    distinct = stored(rows.where("key is not null").groupBy("label", "key")
                      .agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
                      .withColumn("rep", F.monotonically_increasing_id()), "vectors")
    cells = stored(linked_vectors(distinct, min_cosine), "vector-links")
    roots = linked_groups(cells.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = cells.groupBy("rep").agg(F.sum("n_links").alias("found"))
    labelled = stored(distinct.select("label", "key", "least", "rep").join(counts, "rep")
                      .join(roots, F.col("rep") == F.col("node"), "left")
                      .select("label", "key", "least", "found", F.coalesce("root", "rep").alias("root")), "components")
    groups = (with_group_value(labelled, "root", "key", "smallest", F.min, F.col("least"))
              .select("label", "key", "found", "smallest"))
    return (with_facts(rows.select("vec_id", "label", "key"), groups, ["label", "key"], "vec_id")
            .select("vec_id", F.coalesce(F.col("found") - 1, F.lit(0)).alias("n_links"),  # a vector finds itself too
                    F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
