"""The account dashboard, kept current as ledger rows arrive.

Stored are the dashboard itself and a digest of every ledger row that it counts. An arrival
reads and writes only the buckets of digests and accounts that it falls into; the ledger's
older rows are not read again. Both tables change by one commit, so a row counts once,
whether it is delivered again or its arrival is repeated after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from counterbook.operators.bank import account_dashboard
from counterbook.sources.schemas import TRANSACTIONS
from counterbook.streaming.ledger import id_run, read_ledger_stream, row_digest
from counterbook.streaming.sinks import run_to_end
from counterbook.streaming.store import Store, touched_buckets

BOARD = ("full_name string, email string, account_no string, account_type string, balance decimal(12,2), status string, "
         "interest_rate decimal(5,2), total_transactions bigint")


def update_dashboard(spark: SparkSession, source: str, customers: DataFrame, accounts: DataFrame, account_types: DataFrame,
                     out_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Count all ledger rows that have arrived since the last run. The first run starts with
    every account at no transactions; the other tables are read only then."""
    store = Store(spark, out_root)
    if not store.version:
        opening = account_dashboard(customers, accounts, account_types, spark.createDataFrame([], TRANSACTIONS.schema))
        store.commit(store.write("dashboard", opening.withColumn("bucket", store.bucket("account_no")), "account_no", range(store.buckets)))

    def count(batch: DataFrame, _: int) -> None:
        store = Store(batch.sparkSession, out_root)
        arrived = batch.select("account_no", row_digest().alias("digest"), store.bucket(id_run())).distinct()
        places = touched_buckets(arrived)
        seen = store.read("counted", StructType.fromDDL("digest binary"), places)
        new = arrived.join(seen, ["bucket", "digest"], "left_anti").checkpoint(eager=True)
        more = new.groupBy("account_no").agg(F.count(F.lit(1)).alias("more")).withColumn("bucket", store.bucket("account_no"))
        touched = touched_buckets(more)
        if not touched:
            return
        board = store.read("dashboard", StructType.fromDDL(BOARD), touched)
        total = (F.col("total_transactions") + F.coalesce("more", F.lit(0))).alias("total_transactions")
        board = board.join(more.drop("bucket"), "account_no", "left").select(*[c for c in board.columns if c != "total_transactions"], total)
        store.commit(store.write("counted", seen.unionByName(new.drop("account_no")), "digest", places),
                     store.write("dashboard", board, "account_no", touched))

    run_to_end(read_ledger_stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(count).trigger(availableNow=True).start())


def read_dashboard(spark: SparkSession, out_root: str) -> DataFrame:
    """The dashboard over all ledger rows received so far."""
    return Store(spark, out_root).read("dashboard", StructType.fromDDL(BOARD)).select(StructType.fromDDL(BOARD).names)
