"""Running units and revenue per product as sales lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from counterbook.sources.schemas import SO_ITEMS
from counterbook.streaming.sinks import BatchLog, latest_by_key, run_to_end

MONEY = DecimalType(38, 2)


def product_revenue_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Keep lines, units and revenue per product_id value (NULL is a group); the
    state is one row per product, and each batch writes the products it updated."""
    reader = spark.readStream.schema(SO_ITEMS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in source for ch in "*?["):
        reader = reader.option("basePath", source.rsplit("/", 1)[0])
    lines = reader.parquet(source)
    agg = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("revenue"))
    log = BatchLog(f"{out_root}/product_revenue")
    q = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
         .trigger(availableNow=True).start())
    run_to_end(q)


def product_revenue_table(spark: SparkSession, out_root: str) -> DataFrame:
    log = BatchLog(f"{out_root}/product_revenue").read(spark)
    return latest_by_key(log, ["product_id"], ["lines", "units", "revenue"])
