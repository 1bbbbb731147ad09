"""Tables that change bucket by bucket, and by commits that readers obey.

A table's rows are dealt to a fixed number of buckets. A change writes new folders for the
buckets that it touches and leaves all others alone. Then one small file, the commit, names
the folder of every bucket of every table. It appears under its name at once or not at all,
and readers go by the last one. So whatever a stopped job has left half-written is never
read, and several tables change together.

One job at a time may change a store. Folders that no commit names any more are left for the
owner of the storage to remove, as readers may still be at them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType


class Store:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root.rstrip("/")
        self.version, self._state = self._last()
        self.buckets = self._state.setdefault("buckets", buckets)  # fixed by the first commit

    @property
    def facts(self) -> dict:
        """Numbers and the like that were committed along with the tables."""
        return dict(self._state.get("facts", {}))

    def bucket(self, key: str | Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int").alias("bucket")

    def read(self, table: str, schema: StructType, only: Iterable[int] | None = None) -> DataFrame:
        """The rows of the last commit with their ``bucket``, of all buckets or of ``only`` some."""
        folders = self._state.get("tables", {}).get(table, {})
        wanted = folders if only is None else {str(b) for b in only} & folders.keys()
        paths = [f"{self.root}/{table}/change={folders[b]}/bucket={b}" for b in wanted if folders[b]]
        whole = StructType(schema.fields).add("bucket", IntegerType())
        if not paths:
            return self.spark.createDataFrame([], whole)
        found = self.spark.read.schema(whole).option("basePath", f"{self.root}/{table}").parquet(*paths)
        return found.select(whole.names)

    def write(self, table: str, rows: DataFrame, order: str, touched: Iterable[int]) -> dict:
        """Write the new contents of the buckets ``touched``, sorted by ``order``. Nothing shows
        before the result is committed. A large bucket is cut into several files."""
        change = uuid.uuid4().hex
        folder = f"{self.root}/{table}/change={change}"
        (rows.repartitionByRange("bucket", order).sortWithinPartitions("bucket", order)
         .write.partitionBy("bucket").parquet(folder))
        filled = self._names(folder)
        return {table: {str(b): change if f"bucket={b}" in filled else None for b in touched}}

    def append(self, table: str, rows: DataFrame, order: str) -> dict:
        """Write further rows of a table that only grows; each commit adds a bucket to it."""
        new = self.version + 1
        return self.write(table, rows.withColumn("bucket", F.lit(new)), order, [new])

    def commit(self, *changes: dict, **facts) -> None:
        """Make written changes, and ``facts``, the current state, all at once."""
        tables = {t: dict(b) for t, b in self._state.get("tables", {}).items()}
        for change in changes:
            for table, folders in change.items():
                tables.setdefault(table, {}).update(folders)
        state = {"buckets": self.buckets, "tables": tables, "facts": self.facts | facts}
        draft, final = (self._path(f"{self.root}/commits/{name}") for name in (f"_{uuid.uuid4().hex}", f"{self.version + 1:012d}.json"))
        fs = self._fs(final)
        out = fs.create(draft)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another job has changed {self.root}")
        self.version, self._state = self.version + 1, state

    def _last(self) -> tuple[int, dict]:
        if not (done := sorted(n for n in self._names(f"{self.root}/commits") if n.endswith(".json"))):
            return 0, {}
        text = self.spark.read.text(f"{self.root}/commits/{done[-1]}", wholetext=True).first()[0]
        return int(done[-1].removesuffix(".json")), json.loads(text)

    def _names(self, folder: str) -> set[str]:
        path = self._path(folder)
        fs = self._fs(path)
        return {f.getPath().getName() for f in fs.listStatus(path)} if fs.exists(path) else set()

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path):
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def touched_buckets(rows: DataFrame) -> list[int]:
    """The buckets that ``rows`` fall into: at most as many numbers as there are buckets."""
    return [r[0] for r in rows.select("bucket").distinct().collect()]
