"""Idempotent micro-batch sinks and readers that fold them into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class BatchLog:
    """A folder with one Parquet part per micro-batch: ``<root>/batch_id=<n>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.option("basePath", self.root).parquet(f"{self.root}/batch_id=*")

    def exists(self, spark: SparkSession) -> bool:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)


def latest_by_key(log: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Upsert semantics on read: for each key, the row of the latest batch."""
    row = F.struct(*[F.col(c) for c in columns])
    return (log.groupBy(*keys).agg(F.max_by(row, F.col("batch_id")).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns]))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
