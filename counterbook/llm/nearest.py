"""Approximate nearest neighbours by inner product: stable projections in kd-trees.

Vectors are projected onto a few random Gaussian directions. How far two vectors lie apart
there, squared and divided by their true squared distance, follows a chi-square
distribution with that many degrees of freedom. So once everything within some projected
distance of a query has been verified, the chance that a given nearer vector was missed is
known, and the search stops when it is small.

The largest inner product is the smallest distance once vectors get one more coordinate
that makes them all equally long, while the query's is zero. Vectors of much different
length would look all alike then, so each band of lengths is a space of its own.

A kd-tree over a sample cuts each space into cells. A query first searches its own cell.
Its worst neighbour there tells how far to look, and the query goes to the other cells
within that distance. Every cell has its own kd-tree over all of its vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterbook.llm.common import map_batches, stored
from counterbook.session import default_partitions

DIRECTIONS = 8  # an even number, for which chi_square_limit has a closed form
FOUND = "asker binary, score double, ids array<bigint>"


def chi_square_limit(chance: float, freedom: int = DIRECTIONS) -> float:
    """The value that a chi-square variable with an even ``freedom`` stays below with ``chance``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - above < chance else (low, x)
    return high


def kd_boxes(points: np.ndarray, rows_each: float) -> tuple[np.ndarray, np.ndarray]:
    """Low and high corners of boxes that fill the space, each with ``rows_each`` of
    ``points`` or fewer: cut at the median of the widest dimension, again and again."""
    corners, todo = [], [(points, np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
    while todo:
        inside, low, high = todo.pop()
        if len(inside) > rows_each:
            axis = int(np.ptp(inside, axis=0).argmax())
            cut = np.median(inside[:, axis])
            left = inside[:, axis] < cut
            if left.any():
                upper, lower = high.copy(), low.copy()
                upper[axis] = lower[axis] = cut
                todo += [(inside[left], low, upper), (inside[~left], lower, high)]
                continue
        corners.append((low, high))
    return np.array([c[0] for c in corners]), np.array([c[1] for c in corners])


def squared_gaps(points: np.ndarray, boxes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Squared distance of every point to every box, zero inside."""
    total = np.zeros((len(points), len(boxes[0])))
    for p, low, high in zip(points.T, *(b.T for b in boxes)):
        total += np.maximum(np.maximum(low - p[:, None], p[:, None] - high), 0) ** 2
    return total


def projected(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Projections of vectors, or of queries scaled to the length ``longest``."""
    directions = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1] + 1, DIRECTIONS))
    lengths = np.linalg.norm(vectors, axis=1)
    if query:
        return longest * (vectors / lengths[:, None]) @ directions[:-1]
    return vectors @ directions[:-1] + np.sqrt(np.maximum(0, longest**2 - lengths**2))[:, None] * directions[-1]


class Cell:
    """The vectors of one cell under a kd-tree of their projections."""

    def __init__(self, vectors: np.ndarray, least: np.ndarray, longest: float, leaf_rows: int = 128):
        self.longest = longest
        points = projected(vectors, longest, query=False)
        boxes = kd_boxes(points, leaf_rows)
        leaf = np.concatenate([squared_gaps(part, boxes).argmin(1) for part in np.array_split(points, len(points) // 1024 + 1)])
        self.leaves = [at for at in np.split(np.argsort(leaf, kind="stable"), np.cumsum(np.bincount(leaf))[:-1]) if len(at)]
        self.boxes = tuple(np.array([edge(points[at], axis=0) for at in self.leaves]) for edge in (np.min, np.max))
        self.vectors, self.least = vectors, least

    def search(self, queries: np.ndarray, floor: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and places of each query's ``k`` best vectors that reach its ``floor``;
        place -1 where there are fewer. Ties go to the vector with the smaller id."""
        gaps = squared_gaps(projected(queries, self.longest, query=True), self.boxes)
        order = gaps.argsort(1)
        lengths = np.linalg.norm(queries, axis=1)
        score, place = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        least = np.append(self.least, np.iinfo(np.int64).max)  # the last one is for place -1
        active = np.arange(len(queries))
        for step in range(len(self.leaves)):
            leaf = order[active, step]
            worst = np.maximum(score[active, -1], floor[active])
            apart = 2 * self.longest * (self.longest - worst / lengths[active])  # squared distance of the worst neighbour
            near = gaps[active, leaf] <= limit * np.maximum(apart, 0)
            active, leaf, worst = active[near], leaf[near], worst[near]
            by_leaf = np.argsort(leaf, kind="stable")
            for rows in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1) if len(active) else ():
                at = self.leaves[leaf[rows[0]]]
                new = queries[active[rows]] @ self.vectors[at].T
                better = (new >= worst[rows, None]).any(1)
                q = active[rows[better]]
                scores = np.concatenate([score[q], new[better]], 1)
                places = np.concatenate([place[q], np.broadcast_to(at, (len(q), len(at)))], 1)
                best = np.lexsort((least[places], -scores))[:, :k]
                score[q], place[q] = np.take_along_axis(scores, best, 1), np.take_along_axis(places, best, 1)
        place[score < floor[:, None]] = -1
        return score, place


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search_cells(rows: DataFrame, cells: list[float], k: int, limit: float) -> DataFrame:
    """The neighbours of each query in each cell that it was sent to.

    ``rows`` has the vectors of a cell, with ``ids``, and its queries, without, and
    ``cells`` the longest length in each cell's space. A task reads sorted rows, holds one
    cell at a time and answers queries batch by batch, however many there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, cell, ids = None, [], None, None
        for whole in batches:
            key = whole.column("cell").to_numpy() * 2 + whole.column("ids").is_null().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), whole.num_rows]
            for batch, k2 in ((whole.slice(a, b - a), int(key[a])) for a, b in zip(cuts, cuts[1:]) if b > a):
                if k2 // 2 != current:
                    current, parts, cell = k2 // 2, [], None
                if k2 % 2 == 0:
                    parts.append(batch)
                    continue
                if cell is None and parts:
                    ids = pa.chunked_array([p.column("ids") for p in parts]).combine_chunks()
                    least = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
                    cell = Cell(np.concatenate([matrix(p.column("embedding")) for p in parts]), least, cells[current])
                if cell is None:
                    continue
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    score, place = cell.search(matrix(part.column("embedding")), part.column("floor").to_numpy(), k, limit)
                    q, j = np.nonzero(place >= 0)
                    yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(q)), pa.array(score[q, j]),
                                                      ids.take(pa.array(place[q, j]))], names=["asker", "score", "ids"])

    n = default_partitions(rows.sparkSession)
    return (rows.repartition(n, "cell").sortWithinPartitions("cell", F.col("ids").isNull())
            .select("cell", "key", "ids", "embedding", "floor").mapInArrow(run, FOUND))


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's neighbours."""
    order = Window.partitionBy("asker").orderBy(F.desc("score"), F.col("ids")[0])
    return found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")


def _sound(v: Column) -> Column:
    return F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20, chance: float = 0.95, cell_rows: int = 4096,
                    sample_rows: int = 32_768) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each one whose ``vec_id`` is a
    multiple of ``every``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``chance`` is that of finding a given neighbour; the search is exact but for that. All
    vectors are indexed; about ``sample_rows`` of them choose the borders of the cells.
    Rows without an id, and vectors that are null, zero or hold null or non-finite
    components, take no part. Vectors of different lengths (numbers of components) don't
    meet. Rows repeated as a whole count once. No row is a neighbour of its own id."""
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    rows = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
            .where(F.col("vec_id").isNotNull() & _sound(F.col("embedding")))
            .withColumn("key", F.unhex(F.sha2(F.concat_ws(",", F.col("embedding").cast("array<string>")), 256))))

    # Copies of a vector are found together: only the smallest k + 1 of their ids can matter.
    nth = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    ids = (rows.select("key", "vec_id").distinct().withColumn("_nth", nth).where(F.col("_nth") <= k + 1)
           .groupBy("key").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    asking = rows.where(F.col("vec_id") % every == 0).select("key", F.col("vec_id").alias("query_id")).distinct()
    each = (rows.groupBy("key").agg(F.first("embedding").alias("embedding"),
                                    F.max(F.col("vec_id") % every == 0).alias("asks"))
            .join(ids, "key").withColumn("length", length)
            .withColumn("size", F.size("embedding")).withColumn("band", F.round(4 * F.log2("length")).cast("int")))
    each = stored(each, "vectors")

    # One space for each number of components and band of lengths, cut by a sample's kd-tree.
    spaces = {(s.size, s.band): (s.longest, s.n) for s in each.groupBy("size", "band").agg(
        F.max("length").alias("longest"), F.count(F.lit(1)).alias("n")).collect()}
    total = sum(n for _, n in spaces.values())
    share = min(1.0, sample_rows / max(1, total))

    def in_spaces(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        size, band = batch.column("size").to_numpy(), batch.column("band").to_numpy()
        for space in sorted(set(zip(size.tolist(), band.tolist()))):
            yield space, batch.filter(pa.array((size == space[0]) & (band == space[1])))

    def project(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for space, part in in_spaces(batch):
            points = projected(matrix(part.column("embedding")), spaces[space][0], query=False)
            yield pa.RecordBatch.from_arrays([part.column("size"), part.column("band"), pa.array(points.tolist())],
                                             names=["size", "band", "point"])
    picked = each.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample: dict[tuple[int, int], list] = {space: [] for space in spaces}
    for s in map_batches(picked.select("size", "band", "embedding"), project, "size int, band int, point array<double>").collect():
        sample[s.size, s.band].append(s.point)
    trees, cells, pieces = {}, [], max(1, -(-total // (cell_rows * max(1, sample_rows // 16))))
    for space, points in sorted(sample.items()):
        boxes = kd_boxes(np.array(points).reshape(-1, DIRECTIONS), max(16, share * cell_rows))
        trees[space] = (len(cells), boxes)
        cells += [spaces[space][0]] * (len(boxes[0]) * pieces)
    shared = spark.sparkContext.broadcast(trees)
    limit = chi_square_limit(chance)

    def settle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for space, part in in_spaces(batch):
            first, boxes = shared.value[space]
            home = squared_gaps(projected(matrix(part.column("embedding")), spaces[space][0], query=False), boxes).argmin(1)
            piece = part.column("piece").to_numpy()
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(first + home * pieces + piece)], names=[*part.schema.names, "cell"])

    def spread(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Queries, each with all cells that may hold a better neighbour."""
        for space, part in in_spaces(batch):
            query, floor = matrix(part.column("embedding")), part.column("floor").to_numpy()
            for other in (s for s in spaces if s[0] == space[0]):
                longest, (first, boxes) = spaces[other][0], shared.value[other]
                apart = 2 * longest * (longest - floor / np.linalg.norm(query, axis=1))
                gaps = squared_gaps(projected(query, longest, query=True), boxes)
                q, box = np.nonzero((gaps <= limit * np.maximum(apart, 0)[:, None]) & (apart >= 0)[:, None])
                q, cell = np.repeat(q, pieces), (first + box[:, None] * pieces + np.arange(pieces)).ravel()
                new = cell != part.column("cell").to_numpy()[q]
                picked = part.take(pa.array(q[new])).drop_columns(["cell"])
                yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(cell[new])], names=[*picked.schema.names, "cell"])

    vector = dict(each.dtypes)["embedding"]
    placed = map_batches(each.select("key", "ids", "embedding", "size", "band", "asks",
                                     F.pmod(F.xxhash64("key", F.lit(1)), F.lit(pieces)).alias("piece")), settle,
                         f"key binary, ids array<bigint>, embedding {vector}, size int, band int, asks boolean, piece bigint, cell bigint")
    points = placed.select("cell", "key", "ids", "embedding", F.lit(None).cast("double").alias("floor"))
    queries = placed.where("asks").select("key", "embedding", "size", "band", "cell")
    nobody = F.lit(None).cast("array<bigint>").alias("ids")

    lowest = F.lit(float("-inf"))
    home = stored(best(search_cells(points.unionByName(queries.select("cell", "key", nobody, "embedding", lowest.alias("floor"))),
                                    cells, k + 1, limit), k + 1), "neighbours")
    floors = home.groupBy(F.col("asker").alias("key")).agg(
        F.when(F.count(F.lit(1)) > k, F.min("score")).otherwise(lowest).alias("floor"))
    going = map_batches(queries.join(floors, "key").select("key", "embedding", "size", "band", "floor", "cell"), spread,
                        f"key binary, embedding {vector}, size int, band int, floor double, cell bigint")
    away = search_cells(points.unionByName(going.select("cell", "key", nobody, "embedding", "floor")), cells, k + 1, limit)

    pairs = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "ids"))),
                                  lambda n: F.transform(n["ids"], lambda i: F.struct(n["far"].alias("far"), i.alias("vec_id")))))
    answers = best(home.unionByName(away), k + 1).groupBy(F.col("asker").alias("key")).agg(F.array_sort(pairs).alias("found"))
    others = F.slice(F.filter("found", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (asking.join(answers, "key").select("query_id", F.posexplode(others).alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("n.vec_id").alias("vec_id"), (-F.col("n.far")).alias("score")))
