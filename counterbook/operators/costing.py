"""What sold units were bought for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterbook.functions import canon
from counterbook.operators.numbering import with_row_number, with_running_totals


def _queued(lines: DataFrame, item: str, units: Column) -> DataFrame:
    """Add the stretch of its product's units, from ``start`` up to ``end``, that each line
    takes: by date, null first, then by ``item``."""
    rows = with_row_number(lines.withColumn("units", units.cast("bigint")), ["product_id", F.col("order_date").asc_nulls_first(), item], "row")
    return (with_running_totals(rows, {"end": F.col("units")}, ["product_id"], "row")
            .withColumn("start", F.col("end") - F.col("units")).drop("row", "order_date"))


def _in_blocks(lines: DataFrame, block: int) -> DataFrame:
    first, last = (F.floor(c / block) for c in (F.col("start"), F.col("end") - 1))
    return lines.withColumn("block", F.explode(F.sequence(first, last)))


def first_in_first_out(so_items: DataFrame, sales_orders: DataFrame, po_items: DataFrame, purchase_orders: DataFrame,
                       block_units: int = 1024) -> DataFrame:
    """Cost each fulfilled sales line at what its units were bought for, oldest first.

    Per product, the n-th unit sold is the n-th one received on sent or received purchase
    orders, whichever date is earlier. ``units_costed`` counts a line's units that have a
    receipt and ``cost`` sums up what those cost. Lines without a product or a positive
    quantity, and receipts without a cost, are left out.

    Lines and receipts of a product are laid out along its units. They meet in blocks of
    ``block_units``, so that a best seller's lines are spread over many tasks."""
    bought = purchase_orders.where(canon("status").isin("sent", "received")).select("po_id", "order_date")
    receipts = _queued(po_items.where("received_qty > 0 and unit_cost is not null and product_id is not null").join(bought, "po_id")
                       .select("po_item_id", "product_id", "unit_cost", "received_qty", "order_date"), "po_item_id", F.col("received_qty"))
    fulfilled = sales_orders.where(canon("status") == "fulfilled").select("so_id", "order_date")
    sales = _queued(so_items.where("quantity > 0 and product_id is not null").join(fulfilled, "so_id")
                    .select("so_item_id", "product_id", "quantity", "order_date"), "so_item_id", F.col("quantity"))
    r = _in_blocks(receipts, block_units).select("product_id", "block", "unit_cost", F.col("start").alias("from"), F.col("end").alias("to"))
    begins = F.greatest("start", "from", F.col("block") * block_units)
    shared = F.least("end", "to", (F.col("block") + 1) * block_units) - begins
    costed = (_in_blocks(sales, block_units).join(r, ["product_id", "block"]).withColumn("shared", shared).where("shared > 0")
              .groupBy("so_item_id").agg(F.sum("shared").alias("units_costed"),
                                         F.sum(F.col("shared").cast("decimal(18,0)") * F.col("unit_cost")).alias("cost")))
    return (sales.join(costed, "so_item_id", "left")
            .select("so_item_id", "product_id", "quantity", F.coalesce("units_costed", F.lit(0)).cast("int").alias("units_costed"),
                    F.coalesce("cost", F.lit(0)).cast("decimal(38,2)").alias("cost")))
