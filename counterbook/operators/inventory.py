"""Warehouse inventory: reports, catalogue maintenance and sales-order fulfilment."""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from counterbook.functions import canon, percent_2dp
from counterbook.operators.allocation import allocate_in_sequence
from counterbook.operators.numbering import with_row_number, with_running_totals

MONEY = DecimalType(38, 2)


def _ts(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


# ---------------------------------------------------------------- reports

def product_profitability(products: DataFrame, categories: DataFrame, so_items: DataFrame,
                          sales_orders: DataFrame) -> DataFrame:
    """Per product sold on fulfilled orders: units, cost at the current cost price,
    revenue, gross profit and margin percent. Each sum skips its own NULL terms."""
    fulfilled = sales_orders.filter(canon("status") == "fulfilled").select("so_id")
    lines = so_items.join(fulfilled, "so_id", "left_semi").select("product_id", "quantity", "unit_price")
    prod = (products.select("product_id", "sku", "name", "cat_id", "cost_price")
            .join(categories.select("cat_id", F.col("name").alias("category")), "cat_id"))
    q, price, cost = F.col("quantity"), F.col("unit_price"), F.col("cost_price")
    sold = lines.groupBy("product_id").agg(
        F.sum(q).cast("bigint").alias("units_sold"), F.sum(q * price).cast(MONEY).alias("total_revenue"),
        F.sum(F.when(price.isNotNull(), q)).alias("_priced_units"))
    per = (sold.join(prod, "product_id")
           .withColumn("total_cost", (F.col("units_sold") * cost).cast(MONEY))
           .withColumn("gross_profit", (F.col("total_revenue") - F.col("_priced_units") * cost).cast(MONEY)))
    return (per.select("sku", "name", "category", "units_sold", "total_cost", "total_revenue", "gross_profit",
                       percent_2dp("gross_profit", "total_revenue").alias("margin_pct"))
            .orderBy(F.col("gross_profit").desc_nulls_last()))


def slow_movers(products: DataFrame, categories: DataFrame, so_items: DataFrame, sales_orders: DataFrame,
                as_of: str, days: int = 90) -> DataFrame:
    """Categorised products on no sales line dated within ``days`` of ``as_of``.

    NOT IN semantics: one recent line without a product empties the result.
    """
    since = F.timestamp_add("DAY", F.lit(-days), _ts(as_of))
    recent_orders = sales_orders.filter(F.col("order_date") >= since).select("so_id")
    recent = so_items.join(recent_orders, "so_id", "left_semi").select("product_id")
    has_null = recent.filter(F.col("product_id").isNull()).exists()
    return (products.join(categories.select("cat_id", F.col("name").alias("category")), "cat_id")
            .join(recent.filter(F.col("product_id").isNotNull()).distinct(), "product_id", "left_anti")
            .filter(~has_null)
            .select("sku", "name", "stock_qty", "reorder_level", "category")
            .orderBy(F.col("stock_qty").desc_nulls_last()))


def supplier_performance(suppliers: DataFrame, purchase_orders: DataFrame, po_items: DataFrame) -> DataFrame:
    """Per supplier over sent and received purchase orders: lines, units ordered and
    received, and received percent (may exceed 100)."""
    pos = purchase_orders.filter(canon("status").isin("sent", "received")).select("po_id", "supplier_id")
    per = (po_items.select("po_id", "quantity", "received_qty").join(pos, "po_id")
           .groupBy("supplier_id")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.sum("quantity").cast("bigint").alias("ordered_qty"),
                F.sum("received_qty").cast("bigint").alias("received_qty")))
    return (per.join(suppliers.select("supplier_id", F.col("name").alias("supplier"), "city", "rating"),
                     "supplier_id")
            .withColumn("fulfillment_pct", percent_2dp("received_qty", "ordered_qty").cast("double"))
            .filter(F.col("fulfillment_pct").isNotNull())
            .select("supplier", "city", "rating", "total_orders", "ordered_qty", "received_qty", "fulfillment_pct")
            .orderBy(F.col("fulfillment_pct").desc()))


def reorder_list(products: DataFrame) -> DataFrame:
    """Products at or below their reorder level, largest shortfall first."""
    return (products.filter(F.col("stock_qty") <= F.col("reorder_level"))
            .select("sku", "name", "stock_qty", "reorder_level",
                    (F.col("reorder_level") - F.col("stock_qty")).alias("units_to_reorder"))
            .orderBy(F.col("units_to_reorder").desc()))


def revenue_by_product(so_items: DataFrame) -> DataFrame:
    """Sales revenue per product_id value over every line; NULL product is a group."""
    return (so_items.groupBy("product_id")
            .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("revenue")))


def best_seller(products: DataFrame, so_items: DataFrame) -> DataFrame:
    """Every product tied for the top revenue. The maximum is taken over all groups
    before matching products, so a top NULL or unknown product gives no row."""
    rev = revenue_by_product(so_items)
    top = rev.select(F.max("revenue")).scalar()
    return (rev.filter(F.col("revenue") == top)
            .join(products.select("product_id", "name", "sku"), "product_id")
            .select("name", "sku", F.col("revenue").alias("total_revenue")))


def stock_status_col(overstock: str = "0.9") -> Column:
    """First match wins: 0 is out of stock, at or below the reorder level is low,
    at or above ``overstock`` of the maximum is overstocked; NULL compares false."""
    ratio = Decimal(overstock)
    return (F.when(F.col("stock_qty") == 0, F.lit("OUT OF STOCK"))
            .when(F.col("stock_qty") <= F.col("reorder_level"), F.lit("LOW STOCK"))
            .when(F.col("stock_qty") >= F.col("max_stock") * F.lit(ratio), F.lit("OVERSTOCKED"))
            .otherwise(F.lit("NORMAL")))


def stock_status(products: DataFrame, categories: DataFrame, overstock: str = "0.9") -> DataFrame:
    """Stock status and inventory value (stock x cost) of each categorised product."""
    return (products.join(categories.select("cat_id", F.col("name").alias("category")), "cat_id")
            .select("sku", "name", "category", "stock_qty", "reorder_level", "max_stock",
                    stock_status_col(overstock).alias("stock_status"),
                    (F.col("stock_qty") * F.col("cost_price")).cast(DecimalType(21, 2)).alias("inventory_value")))


def abc_classes(products: DataFrame, so_items: DataFrame, a: str = "0.80", b: str = "0.95") -> DataFrame:
    """Pareto classes by cumulative revenue share, with the running total computed in
    parallel (global row number, then chunked running sums)."""
    lines = so_items.select("product_id", (F.col("quantity") * F.col("unit_price")).alias("_v"))
    rev = (lines.groupBy("product_id").agg(F.sum("_v").cast(MONEY).alias("revenue"))
           .join(products.select("product_id"), "product_id"))
    total = rev.select(F.sum("revenue")).scalar()
    ranked = with_row_number(rev, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], "_rank")
    ranked = with_running_totals(ranked, {"_cum": F.col("revenue")}, [], "_rank")
    cum = F.col("_cum").cast(MONEY)
    ok = total.isNotNull() & (total != 0)

    def share_at_most(t: str) -> Column:
        # cum / total <= t, without dividing
        bound = total * F.lit(Decimal(t))
        return F.when(total > 0, cum <= bound).otherwise(cum >= bound)

    cls = (F.when(~ok, F.lit("C - Low Value"))
           .when(share_at_most(a), F.lit("A - High Value"))
           .when(share_at_most(b), F.lit("B - Medium Value"))
           .otherwise(F.lit("C - Low Value")))
    return ranked.select(
        "product_id", "_rank", "revenue",
        F.when(ok, percent_2dp("revenue", total)).alias("rev_pct"),
        F.when(ok, percent_2dp(cum, total)).alias("cum_pct"),
        cls.alias("abc_class"))


def abc_analysis(products: DataFrame, so_items: DataFrame, a: str = "0.80", b: str = "0.95") -> DataFrame:
    return (abc_classes(products, so_items, a, b)
            .join(products.select("product_id", "sku", "name"), "product_id")
            .orderBy("_rank")
            .select("sku", "name", "revenue", "rev_pct", "cum_pct", "abc_class"))


def abc_stock_status(products: DataFrame, categories: DataFrame, so_items: DataFrame) -> DataFrame:
    """ABC class beside stock status, for categorised products with sales lines."""
    classes = abc_classes(products, so_items).select("product_id", "abc_class")
    return (products.join(categories.select("cat_id", F.col("name").alias("category")), "cat_id")
            .join(classes, "product_id")
            .select("sku", "name", "category", "abc_class", stock_status_col().alias("stock_status"), "stock_qty"))


# ---------------------------------------------------------------- maintenance

def reprice_markup(products: DataFrame, cat_id: int = 1, factor: str = "1.78") -> DataFrame:
    """Selling price reset to cost x factor (half away from zero, cents) in one category."""
    new = F.round(F.col("cost_price") * F.lit(Decimal(factor)), 2).cast(DecimalType(10, 2))
    return products.withColumn("selling_price",
                               F.when(F.col("cat_id") == cat_id, new).otherwise(F.col("selling_price")))


def rate_suppliers(suppliers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Overwrite the rating of the suppliers in ``ratings`` (supplier_id, rating)."""
    r = ratings.select("supplier_id", F.col("rating").cast(DecimalType(3, 1)).alias("_new"),
                       F.lit(True).alias("_hit")).dropDuplicates(["supplier_id"])
    return (suppliers.join(r, "supplier_id", "left")
            .withColumn("rating", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("rating")))
            .select(*suppliers.columns))


def _stale_drafts(purchase_orders: DataFrame, as_of: str, days: int) -> Column:
    cutoff = F.timestamp_add("DAY", F.lit(-days), _ts(as_of))
    return F.coalesce((canon("status") == "draft") & (F.col("order_date") < cutoff), F.lit(False))


def purge_stale_drafts(purchase_orders: DataFrame, po_items: DataFrame, as_of: str, days: int = 60):
    """Delete draft purchase orders older than ``days``; candidates that still hold
    lines are kept and reported. Returns (next snapshot, blocked)."""
    cand = _stale_drafts(purchase_orders, as_of, days)
    lines = po_items.filter(F.col("po_id").isNotNull()).groupBy("po_id").agg(F.count(F.lit(1)).alias("lines"))
    tagged = purchase_orders.withColumn("_cand", cand).join(lines, "po_id", "left")
    keep = tagged.filter(~F.col("_cand") | F.col("lines").isNotNull()).select(*purchase_orders.columns)
    blocked = tagged.filter(F.col("_cand") & F.col("lines").isNotNull()).select("po_id", "lines")
    return keep, blocked


# ---------------------------------------------------------------- restocking

def raise_purchase_orders(products: DataFrame, suppliers: DataFrame, purchase_orders: DataFrame, po_items: DataFrame,
                          as_of: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Draft purchase orders for products at or below a positive reorder level.

    Three times the level is ordered from the supplier of the product's latest priced line
    on a sent or received order, at that line's cost. Returns the new orders, one per
    supplier, their lines, and the products that no supplier is known for. Ids continue
    past the largest in use; units already on order are not deducted.
    """
    short = (products.filter((F.col("stock_qty") <= F.col("reorder_level")) & (F.col("reorder_level") > 0))
             .select("product_id", (F.col("reorder_level") * 3).alias("quantity")))
    placed = (purchase_orders.filter(canon("status").isin("sent", "received")).select("po_id", "supplier_id", "order_date")
              .join(suppliers.select("supplier_id"), "supplier_id", "left_semi"))
    source = (po_items.filter(F.col("unit_cost").isNotNull()).join(short, "product_id", "left_semi").join(placed, "po_id")
              .groupBy("product_id")
              .agg(F.max_by(F.struct("supplier_id", "unit_cost"), F.struct("order_date", "po_item_id")).alias("_s")))
    wanted = (short.join(source, "product_id", "left")
              .select("product_id", "quantity", "_s.supplier_id", "_s.unit_cost").checkpoint(eager=True))
    supplied = wanted.filter(F.col("supplier_id").isNotNull())

    def after(table: DataFrame, key: str) -> Column:
        return table.select(F.coalesce(F.max(key), F.lit(0)) + 1).scalar()

    order_ids = with_row_number(supplied.select("supplier_id").distinct(), ["supplier_id"], "po_id",
                                start=after(purchase_orders, "po_id"))
    lines = (with_row_number(supplied, ["supplier_id", "product_id"], "po_item_id", start=after(po_items, "po_item_id"))
             .join(order_ids, "supplier_id")
             .select("po_item_id", "po_id", "supplier_id", "product_id", "quantity", "unit_cost"))
    total = F.sum(F.col("quantity") * F.col("unit_cost")).cast(DecimalType(12, 2))
    orders = lines.groupBy("po_id", "supplier_id").agg(total.alias("total_value")).select(
        "po_id", "supplier_id", _ts(as_of).alias("order_date"), F.lit(None).cast("date").alias("expected_date"),
        F.lit("draft").alias("status"), "total_value")
    return orders, lines, wanted.filter(F.col("supplier_id").isNull()).select("product_id", "quantity")


# ---------------------------------------------------------------- fulfilment

# A shortage note is at least this long ('LOW STOCK: product_id=' + one digit + ' '),
# so only the first few short lines of an order can reach the message cut.
NOTE_PREFIX = "LOW STOCK: product_id="
NOTES_LIMIT = 200
_MAX_NOTES = math.ceil(NOTES_LIMIT / (len(NOTE_PREFIX) + 2))


@dataclass
class Fulfilment:
    lines: DataFrame        # every line of a pending order, decided: seq, so_id, so_item_id, ... accepted
    products: DataFrame     # next products snapshot
    sales_orders: DataFrame  # next sales_orders snapshot
    outcomes: DataFrame     # so_id, status, message
    movements: DataFrame    # stock_movements rows
    changes: DataFrame      # one row per deduction: seq, product_id, old/new stock and level
    alerts: DataFrame       # reorder_log rows


def fulfil_pending_orders(products: DataFrame, sales_orders: DataFrame, so_items: DataFrame,
                          as_of: str) -> Fulfilment:
    """Process every pending sales order, by so_id and then so_item_id, against stock.

    A line is short when its product is missing or unknown, or when known stock is
    below a known quantity; a short line changes nothing and earlier lines are not
    rolled back. The decided lines are checkpointed once and every output table is
    derived from that one result.
    """
    pending = sales_orders.filter(canon("status") == "pending").select("so_id")
    lines = so_items.join(pending, "so_id", "left_semi").select("so_item_id", "so_id", "product_id", "quantity")
    lines = with_row_number(lines, ["so_id", "so_item_id"], "seq")
    stock = products.select("product_id", "stock_qty", "reorder_level")
    decided = allocate_in_sequence(lines, stock, "product_id", "seq", "quantity", "stock_qty").checkpoint(eager=True)

    accepted = decided.filter("accepted")
    taken = accepted.groupBy("product_id").agg(
        F.sum("quantity").alias("_taken"), F.max(F.col("quantity").isNull().cast("int")).alias("_unknown_qty"))
    new_stock = (F.when(F.col("_taken").isNull() & F.col("_unknown_qty").isNull(), F.col("stock_qty"))
                 .when(F.col("_unknown_qty") == 1, F.lit(None))
                 .otherwise(F.col("stock_qty") - F.col("_taken")).cast("int"))
    next_products = (products.join(taken, "product_id", "left")
                     .withColumn("stock_qty", new_stock).select(*products.columns))

    movements = with_row_number(accepted, ["seq"], "movement_id").select(
        "movement_id", "product_id", F.lit("sale").alias("movement_type"), "quantity",
        F.col("so_id").alias("reference_id"), _ts(as_of).alias("moved_at"),
        F.concat(F.lit("SO #"), F.col("so_id").cast("string")).alias("notes"))

    changes = accepted.select(
        "seq", "product_id", F.col("stock_before").cast("int").alias("old_stock"),
        F.col("stock_after").cast("int").alias("new_stock"),
        F.col("reorder_level").alias("old_level"), F.col("reorder_level").alias("new_level"))
    alerts = reorder_alerts(changes, as_of)

    outcomes = order_outcomes(pending, decided)
    next_orders = (sales_orders.join(outcomes.select("so_id", F.col("status").alias("_new")), "so_id", "left")
                   .withColumn("status", F.coalesce(F.col("_new"), F.col("status")))
                   .select(*sales_orders.columns))
    return Fulfilment(decided, next_products, next_orders, outcomes, movements, changes, alerts)


def order_outcomes(pending: DataFrame, decided: DataFrame) -> DataFrame:
    """Status and message per pending order. Orders without lines are fulfilled."""
    short = decided.filter(~F.col("accepted"))
    first = Window.partitionBy("so_id").orderBy("seq")
    note = F.concat(F.lit(NOTE_PREFIX), F.coalesce(F.col("product_id").cast("string"), F.lit("NULL")), F.lit(" "))
    notes = (short.withColumn("_i", F.row_number().over(first)).filter(F.col("_i") <= _MAX_NOTES)
             .groupBy("so_id")
             .agg(F.sort_array(F.collect_list(F.struct("seq", note.alias("n")))).alias("_notes")))
    text = F.substring(F.array_join(F.transform("_notes", lambda x: x["n"]), ""), 1, NOTES_LIMIT)
    partial = F.col("_notes").isNotNull()
    return (pending.distinct().join(notes, "so_id", "left")
            .select("so_id",
                    F.when(partial, F.lit("partial")).otherwise(F.lit("fulfilled")).alias("status"),
                    F.when(partial, F.concat(F.lit("PARTIAL: "), text))
                    .otherwise(F.concat(F.lit("SUCCESS: SO #"), F.col("so_id").cast("string"),
                                        F.lit(" fully fulfilled"))).alias("message")))


def reorder_alerts(changes: DataFrame, as_of: str) -> DataFrame:
    """Alerts for stock changes that cross the reorder level downwards (or whose level
    was raised above the new stock); each change is judged alone."""
    fired = changes.filter((F.col("new_stock") <= F.col("new_level")) & (F.col("old_stock") > F.col("old_level")))
    return with_row_number(fired, ["seq"], "reorder_id").select(
        "reorder_id", "product_id", _ts(as_of).alias("triggered_at"),
        F.col("new_stock").alias("stock_at_trigger"), (F.col("new_level") * 3).alias("reorder_qty"))


def running_product_revenue(so_items: DataFrame) -> DataFrame:
    """Lines, units and revenue per product_id value (NULL product is a group)."""
    return (so_items.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                 F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("revenue")))

