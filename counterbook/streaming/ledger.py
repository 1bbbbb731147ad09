"""Streaming ledger jobs: clean ingestion with quarantine, and monthly cash flow.

Both read the ledger as it arrives, in file order, with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from counterbook.functions import canon
from counterbook.operators.bank import CREDIT_TYPES, DEBIT_TYPES
from counterbook.sources.schemas import TRANSACTION_TYPES, TRANSACTIONS
from counterbook.streaming.sinks import BatchLog, latest_by_key, run_to_end
from counterbook.streaming.store import Store, touched_buckets

MONEY = DecimalType(38, 2)


def read_ledger_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``path`` is a folder of ledger files or a glob naming them."""
    reader = spark.readStream.schema(TRANSACTIONS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in path for ch in "*?["):
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
    return reader.parquet(path)


# ---------------------------------------------------------------- clean ingestion

IDS_TOGETHER = 4  # digits: 10,000 consecutive transaction ids share a bucket


def id_run() -> Column:
    """What consecutive transaction ids have in common."""
    return F.substr("txn_id", F.lit(1), F.greatest(F.length("txn_id") - IDS_TOGETHER, F.lit(0)))


def row_digest() -> Column:
    """32 bytes that tell a ledger row from any other."""
    as_text = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in TRANSACTIONS.column_names]))
    return F.unhex(F.sha2(as_text, 256))


def _stored() -> StructType:
    return StructType([*TRANSACTIONS.schema.fields, StructField("reason", StringType())])


def _reason() -> Column:
    """Why a row is kept out of the clean table; null for a clean one."""
    known = F.coalesce(canon("type").isin(list(TRANSACTION_TYPES)), F.lit(False))
    return (F.when(F.count(F.lit(1)).over(Window.partitionBy("bucket", "txn_id")) > 1, "conflict")
            .when(F.col("amount").isNull(), "amount").when(F.col("txn_date").isNull(), "txn_date").when(~known, "type"))


def ingest_ledger(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Bring the ledger table under ``out_root`` up to date with all input that has arrived.

    Each arrival is merged by ``txn_id`` into the buckets that it falls into; no other part of
    the table is read or written. Ids are dealt to buckets in runs, so new transactions touch
    few of them. The table has every distinct version of a row, with the ``reason`` if it is kept
    out of the clean ones. An exact copy changes nothing, and a second version keeps its ``txn_id``
    out for good, whichever came first. For the same reason an arrival that is merged again after a
    stop does no harm, and one that was only half written is not seen."""
    def merge(batch: DataFrame, _: int) -> None:
        store = Store(batch.sparkSession, out_root)
        arrived = batch.withColumn("bucket", store.bucket(id_run()))
        touched = touched_buckets(arrived)
        if touched:
            rows = store.read("ledger", _stored(), touched).drop("reason").unionByName(arrived).distinct()
            store.commit(store.write("ledger", rows.withColumn("reason", _reason()), "txn_id", touched))

    run_to_end(read_ledger_stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(merge).trigger(availableNow=True).start())


def clean_ledger(spark: SparkSession, out_root: str) -> DataFrame:
    """The clean transactions table: one valid row per txn_id, type canonical."""
    clean = Store(spark, out_root).read("ledger", _stored()).where("reason is null").withColumn("type", canon("type"))
    return clean.select(*TRANSACTIONS.column_names)


def quarantined_ledger(spark: SparkSession, out_root: str) -> DataFrame:
    """Every distinct row that was kept out, as delivered, with the reason."""
    return Store(spark, out_root).read("ledger", _stored()).where("reason is not null").drop("bucket")


# ---------------------------------------------------------------- monthly cash flow

def _typed(kinds):
    return canon("type").isin(list(kinds))


def cash_flow_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Maintain per-account monthly cash flow as the ledger streams in.

    Exact copies are dropped by streaming deduplication, so a copy arriving in a
    later batch adds nothing; its state keeps a 32-byte digest per row. No watermark is set: a row counts in its own month
    however late it arrives. Updated groups are written per batch.
    """
    rows = (read_ledger_stream(spark, source, max_files_per_trigger)
            .withColumn("_row", row_digest()).dropDuplicates(["_row"]))
    credit, debit = _typed(CREDIT_TYPES), _typed(DEBIT_TYPES)
    amount = F.col("amount")
    agg = (rows.groupBy("account_no", F.date_format("txn_date", "yyyy-MM").alias("month"))
           .agg(F.count(F.lit(1)).alias("txn_count"),
                F.count(F.when(credit, 1)).alias("_nc"), F.sum(F.when(credit, amount)).alias("_sc"),
                F.count(F.when(debit, 1)).alias("_nd"), F.sum(F.when(debit, amount)).alias("_sd")))
    log = BatchLog(f"{out_root}/cash_flow")

    def write(batch: DataFrame, batch_id: int) -> None:
        credits = F.when(F.col("_nc") == 0, F.lit(0)).otherwise(F.col("_sc")).cast(MONEY)
        debits = F.when(F.col("_nd") == 0, F.lit(0)).otherwise(F.col("_sd")).cast(MONEY)
        log.write(batch.select("account_no", "month", "txn_count", credits.alias("credits"),
                               debits.alias("debits"), (credits - debits).cast(MONEY).alias("net_flow")), batch_id)

    q = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    run_to_end(q)


def cash_flow_table(spark: SparkSession, out_root: str) -> DataFrame:
    log = BatchLog(f"{out_root}/cash_flow").read(spark)
    return (latest_by_key(log, ["account_no", "month"], ["txn_count", "credits", "debits", "net_flow"])
            .orderBy("account_no", "month"))
