"""Placing orders as their requests arrive.

The stock that one arrival leaves is what the next one finds. Stock, outcomes, orders and
order lines change together, by one commit per arrival, which also tells how far the requests
have been served. So a request that comes again, after a stop or by mistake, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from counterbook.operators.ecommerce import place_orders
from counterbook.operators.numbering import with_running_totals
from counterbook.streaming.sinks import run_to_end
from counterbook.streaming.store import Store, touched_buckets

REQUEST = "seq bigint, customer_id bigint, product_id bigint, quantity int"
OUTCOME = "seq bigint, product_id bigint, quantity int, order_id bigint, message string, stock_left int"


def place_arriving_orders(spark: SparkSession, source: str, customers: DataFrame, products: DataFrame, last_order: int,
                          out_root: str, checkpoint: str, as_of: str, max_files_per_trigger: int | None = None) -> None:
    """Serve all requests (``REQUEST``) that have arrived in the folder ``source`` since the last run.

    Requests arrive in order of ``seq``; one at or below the last served is a repetition.
    ``products`` (``product_id``, ``stock_qty``, ``price``) is the stock before the first
    request, and ``last_order`` the last order id before it; later runs go on from what
    earlier ones left. Only the buckets of products asked for are read and written."""
    store = Store(spark, out_root)
    if not store.version:
        opening = products.select("product_id", "stock_qty", "price").withColumn("bucket", store.bucket("product_id"))
        store.commit(store.write("products", opening, "product_id", range(store.buckets)), last_seq=0, last_order=last_order)

    def serve(batch: DataFrame, _: int) -> None:
        store = Store(batch.sparkSession, out_root)
        new = (batch.where(F.col("seq") > store.facts["last_seq"]).dropDuplicates(["seq"])
               .withColumn("bucket", store.bucket("product_id")).checkpoint(eager=True))
        last = new.agg(F.max("seq")).first()[0]
        if last is None:
            return
        touched = touched_buckets(new)
        stock = store.read("products", StructType([f for f in products.schema if f.name in ("product_id", "stock_qty", "price")]), touched)
        before = batch.sparkSession.createDataFrame([(store.facts["last_order"],)], "order_id bigint")
        placed = place_orders(new.drop("bucket"), customers, stock, before, as_of)
        # A failed request leaves the stock that the accepted ones before it have left.
        taken = F.when(F.col("accepted"), F.col("quantity"))
        left = with_running_totals(placed.decided.select("seq", "product_id", "accepted", "quantity"), {"taken": taken},
                                   ["product_id"], "seq", facts=stock.select("product_id", "stock_qty"))
        outcomes = (placed.outcomes.drop("customer_id")
                    .join(left.select("seq", (F.col("stock_qty") - F.col("taken")).cast("int").alias("stock_left")), "seq", "left"))
        store.commit(store.write("products", placed.products, "product_id", touched), store.append("outcomes", outcomes, "seq"),
                     store.append("orders", placed.new_orders, "order_id"), store.append("order_items", placed.new_items, "order_id"),
                     last_seq=last, last_order=store.facts["last_order"] + placed.decided.where("accepted").count())

    reader = spark.readStream.schema(REQUEST)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_to_end(reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(serve).trigger(availableNow=True).start())


def order_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    """What became of every request, and the stock of its product right after it."""
    return Store(spark, out_root).read("outcomes", StructType.fromDDL(OUTCOME)).drop("bucket")
