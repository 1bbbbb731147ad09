"""Small helpers that the text jobs share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from counterbook.session import run_dir


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as ``doc_id``) and the text (as ``text``); a null text is an empty one."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as set it apart from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def scored(docs: DataFrame, score: Callable[[list[str]], np.ndarray], keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of every row, and as ``name``, which is none of them, ``score``
    of its whole ``text``; a null text is scored as an empty one."""
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_scored"))

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = np.asarray(score(batch.columns[-1].to_pylist()), np.float64)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], names=[*keep, name])
    return map_batches(rows, run, StructType([*docs.select(*keep).schema.fields, StructField(name, DoubleType())]))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back,
    so that later steps neither repeat the work nor depend on one executor's disk."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what a task holds at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to every Arrow batch where it lies, without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield from fn(batch)
    return df.mapInArrow(run, schema)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one range after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])


def row_count(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]


def partitions_for(rows: int, rows_each: int) -> int:
    """As many partitions as keep ``rows_each`` rows in each, and one at least."""
    return max(1, -(-rows // rows_each))
