"""Typed readers and versioned writers for Parquet tables.

A table lives at ``<data_dir>/<name>.parquet``. Readers apply the declared
schema, so a drifting file type fails loudly instead of changing results.
Writers never touch an input: each snapshot or log append goes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterbook.sources.schemas import SPECS, TableSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table; declared tables get their declared column types."""
    df = spark.read.parquet(table_path(data_dir, name))
    spec = SPECS.get(name)
    return conform(df, spec) if spec else df


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast to the declared types and column order; missing columns are an error."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def write_version(df: DataFrame, root: str, name: str, version: int | str) -> str:
    """Write ``df`` as version ``version`` of table ``name`` under ``root``; returns the path."""
    path = f"{root.rstrip('/')}/{name}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def append_log(df: DataFrame, root: str, name: str, batch: str) -> str:
    """Append rows to log ``name`` as the part named ``batch``; rewriting a part is idempotent."""
    path = f"{root.rstrip('/')}/{name}/batch={batch}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_log(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.option("basePath", f"{root.rstrip('/')}/{name}").parquet(f"{root.rstrip('/')}/{name}/batch=*")
    return df.drop("batch") if "batch" in df.columns else df
