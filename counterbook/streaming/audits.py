"""Audit logs applied to a change set as it streams in.

A change set has one row per elementary update with the old and new images and a
``seq`` giving its processing position. The audit rules are stateless: each
change is judged alone, so the streaming form is the batch rule applied per
micro-batch. Log ids follow the change order, whatever order the files arrive in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from counterbook.operators.numbering import with_row_number
from counterbook.streaming.sinks import BatchLog, run_to_end


def balance_rule(changes: DataFrame, as_of: str) -> DataFrame:
    """trg_balance_audit: a changed, known balance."""
    return (changes.filter(F.col("old_balance") != F.col("new_balance"))
            .select("seq", "leg", "account_no", "old_balance", "new_balance",
                    F.lit(as_of).cast("timestamp_ntz").alias("changed_at")))


def stock_rule(changes: DataFrame, as_of: str) -> DataFrame:
    """Stock audit: a changed, known stock, labelled reduced or added."""
    return (changes.filter(F.col("old_stock") != F.col("new_stock"))
            .select("seq", "product_id", "old_stock", "new_stock", F.lit(as_of).cast("timestamp_ntz").alias("changed_at"),
                    F.when(F.col("new_stock") < F.col("old_stock"), F.lit("STOCK_REDUCED"))
                    .otherwise(F.lit("STOCK_ADDED")).alias("action_type")))


def reorder_rule(changes: DataFrame, as_of: str) -> DataFrame:
    """Reorder alert: stock crosses to at or below the reorder level."""
    return (changes.filter((F.col("new_stock") <= F.col("new_level")) & (F.col("old_stock") > F.col("old_level")))
            .select("seq", "product_id", F.lit(as_of).cast("timestamp_ntz").alias("triggered_at"),
                    F.col("new_stock").alias("stock_at_trigger"), (F.col("new_level") * 3).alias("reorder_qty")))


def run_audit_stream(spark: SparkSession, source: str, schema: StructType,
                     rule: Callable[[DataFrame, str], DataFrame], as_of: str, log_root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Apply ``rule`` to change-set files arriving under ``source`` and append the
    audit rows to the log, one idempotent part per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = rule(reader.parquet(source), as_of)
    log = BatchLog(log_root)
    q = (rows.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
         .trigger(availableNow=True).start())
    run_to_end(q)


def read_audit_log(spark: SparkSession, log_root: str, order: list[str], id_col: str) -> DataFrame:
    """The log with ids numbered from 1 in change order."""
    log = BatchLog(log_root).read(spark).drop("batch_id")
    numbered = with_row_number(log, order, id_col)
    return numbered.select(id_col, *[c for c in log.columns if c not in order])
