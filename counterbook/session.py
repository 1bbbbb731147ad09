"""Where jobs keep intermediate and output tables.

Everything a job writes goes under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must be a shared file system
path. A job never chooses a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session; without one, a folder in its warehouse. On a
    cluster, a warehouse on the Spark driver's own disk won't do, as executors can't reach it."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        path = f"{warehouse.rstrip('/')}/_jobs"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/counterbook/{job}/run-{uuid.uuid4().hex}"


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
