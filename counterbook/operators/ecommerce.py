"""Online shop: reports, order maintenance and the order-placement batch.

Tables: customers(customer_id, full_name, email), orders(order_id, customer_id,
order_date, status, total_amount), order_items(order_id, product_id, quantity,
unit_price), products(product_id, name, category_id, price, stock_qty),
categories(category_id, name), payments(payment_id, order_id, amount, status,
paid_at), reviews(product_id, rating).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from counterbook.functions import canon
from counterbook.operators.allocation import allocate_in_sequence
from counterbook.operators.numbering import with_row_number

MONEY = DecimalType(38, 2)
PRICE = DecimalType(10, 2)


def _ts(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def _live(status: str = "status") -> Column:
    """Orders that count as sales: status known and not cancelled."""
    return F.col(status).isNotNull() & (canon(status) != "cancelled")


# ---------------------------------------------------------------- reports

def customer_spending(customers: DataFrame, orders: DataFrame, payments: DataFrame,
                      min_spent: int = 1000) -> DataFrame:
    """Per customer over (order, payment) pairs: pairs counted, order totals summed
    per pair, alphabetically greatest payment status; totals above ``min_spent``.
    Payments are counted per order first, so the pair join never fans out."""
    per_order = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"), F.max("status").alias("_st"))
    per_cust = (orders.select("order_id", "customer_id", "total_amount").join(per_order, "order_id")
                .groupBy("customer_id")
                .agg(F.sum("_n").cast("bigint").alias("total_orders"),
                     F.sum(F.col("total_amount") * F.col("_n")).cast(MONEY).alias("total_spent"),
                     F.max("_st").alias("payment_status")))
    return (per_cust.filter(F.col("total_spent") > min_spent)
            .join(customers.select("customer_id", "full_name", "email"), "customer_id")
            .select("full_name", "email", "total_orders", "total_spent", "payment_status")
            .orderBy(F.col("total_spent").desc()))


def product_ratings(products: DataFrame, categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per categorised product: integer mean rating (truncated) and review count."""
    stats = reviews.groupBy("product_id").agg(F.sum("rating").alias("_s"), F.count("rating").alias("_c"),
                                              F.count(F.lit(1)).alias("_n"))
    avg = F.when(F.col("_c") > 0, F.call_function("div", F.col("_s"), F.col("_c"))).cast("int")
    return (products.join(categories.select("category_id", F.col("name").alias("category")), "category_id")
            .join(stats, "product_id", "left")
            .select(F.col("name").alias("product_name"), "category", "price", "stock_qty",
                    avg.alias("avg_rating"), F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_reviews"))
            .orderBy(F.col("avg_rating").desc_nulls_last()))


def _order_lines_per_order(order_items: DataFrame) -> DataFrame:
    return order_items.groupBy("order_id").agg(
        F.sum("quantity").alias("_units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"))


def monthly_revenue(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per month over live orders with lines: orders, units and revenue. Lines are
    summed per order first, so each order is counted once without a distinct count."""
    live = orders.filter(_live()).select("order_id", F.date_format("order_date", "yyyy-MM").alias("month"))
    return (live.join(_order_lines_per_order(order_items), "order_id")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("orders_placed"), F.sum("_units").cast("bigint").alias("items_sold"),
                 F.sum("_revenue").cast(MONEY).alias("gross_revenue"))
            .filter(F.col("gross_revenue") > 0)
            .orderBy(F.col("month").desc()))


def monthly_revenue_approx(orders: DataFrame, order_items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``monthly_revenue`` with the order count estimated by HyperLogLog++."""
    live = orders.filter(_live()).select("order_id", F.date_format("order_date", "yyyy-MM").alias("month"))
    return (order_items.join(live, "order_id")
            .groupBy("month")
            .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_placed"),
                 F.sum("quantity").cast("bigint").alias("items_sold"),
                 F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("gross_revenue"))
            .filter(F.col("gross_revenue") > 0)
            .orderBy(F.col("month").desc()))


def above_average_spenders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with at least one single order above the mean order total (exact)."""
    total = orders.select(F.sum("total_amount")).scalar()
    count = orders.select(F.count("total_amount")).scalar()
    big = orders.filter(F.col("total_amount") * count > total).select("customer_id")
    return customers.join(big, "customer_id", "left_semi").select("full_name", "email")


def never_ordered(products: DataFrame, order_items: DataFrame) -> DataFrame:
    return products.join(order_items.select("product_id"), "product_id", "left_anti").select("name", "price")


def order_details(orders: DataFrame, customers: DataFrame, order_items: DataFrame, products: DataFrame,
                  categories: DataFrame) -> DataFrame:
    """One row per order line with customer, product, category and amounts."""
    return (order_items.join(orders, "order_id")
            .join(customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id")
            .join(products.select("product_id", F.col("name").alias("product_name"), "category_id"), "product_id")
            .join(categories.select("category_id", F.col("name").alias("category")), "category_id")
            .select("order_id", "customer_name", "product_name", "category", "quantity", "unit_price",
                    (F.col("quantity") * F.col("unit_price")).cast(DecimalType(21, 2)).alias("line_total"),
                    "status", "order_date"))


def top_customers(customers: DataFrame, orders: DataFrame, n: int = 3) -> DataFrame:
    """Customers whose rank by live spend is at most ``n``; ties can give more rows.
    The rank filter is a literal, so Spark keeps only the top rows of each task
    before the final single-task ranking."""
    spend = (orders.filter(_live()).join(customers.select("customer_id"), "customer_id", "left_semi")
             .groupBy("customer_id").agg(F.sum("total_amount").cast(MONEY).alias("total_spent")))
    ranked = spend.withColumn("rnk", F.rank().over(Window.orderBy(F.col("total_spent").desc())))
    return (ranked.filter(F.col("rnk") <= n)
            .join(customers.select("customer_id", "full_name"), "customer_id")
            .select("customer_id", "full_name", "total_spent", F.col("rnk").cast("int")))


# ---------------------------------------------------------------- maintenance

def _flag_keys(keys: DataFrame, key: str) -> DataFrame:
    return keys.select(key).distinct().withColumn("_hit", F.lit(True))


def mark_delivered(orders: DataFrame, order_ids: DataFrame) -> DataFrame:
    return (orders.join(_flag_keys(order_ids, "order_id"), "order_id", "left")
            .withColumn("status", F.when(F.col("_hit"), F.lit("delivered")).otherwise(F.col("status")))
            .select(*orders.columns))


def discount_category(products: DataFrame, category_id: int = 3, factor: str = "0.90") -> DataFrame:
    """Prices in one category times ``factor``, rounded half away from zero to cents."""
    new = F.round(F.col("price") * F.lit(Decimal(factor)), 2).cast(PRICE)
    return products.withColumn("price", F.when(F.col("category_id") == category_id, new).otherwise(F.col("price")))


def complete_payments(payments: DataFrame, order_ids: DataFrame, as_of: str) -> DataFrame:
    """Pending payments of the given orders become completed, paid at ``as_of``.
    Both assignments test the old status."""
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & (canon("status") == "pending")
    return (payments.join(_flag_keys(order_ids, "order_id"), "order_id", "left")
            .withColumns({"status": F.when(hit, F.lit("completed")).otherwise(F.col("status")),
                          "paid_at": F.when(hit, _ts(as_of)).otherwise(F.col("paid_at"))})
            .select(*payments.columns))


def purge_cancelled(orders: DataFrame, order_items: DataFrame, payments: DataFrame, as_of: str, days: int = 30):
    """Delete cancelled orders older than ``days``; those still referenced by lines or
    payments are kept and reported. Returns (next snapshot, blocked)."""
    cutoff = F.timestamp_add("DAY", F.lit(-days), _ts(as_of))
    cand = F.coalesce((canon("status") == "cancelled") & (F.col("order_date") < cutoff), F.lit(False))
    lines = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    paid = payments.select("order_id").distinct().withColumn("_paid", F.lit(True))
    tagged = orders.withColumn("_cand", cand).join(lines, "order_id", "left").join(paid, "order_id", "left")
    referenced = F.col("_lines").isNotNull() | F.col("_paid").isNotNull()
    keep = tagged.filter(~F.col("_cand") | referenced).select(*orders.columns)
    blocked = tagged.filter(F.col("_cand") & referenced).select(
        "order_id", F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("_paid"), F.lit(False)).alias("has_payment"))
    return keep, blocked


# ---------------------------------------------------------------- order placement

@dataclass
class Placement:
    decided: DataFrame    # every request with its outcome
    outcomes: DataFrame   # seq, customer_id, product_id, quantity, order_id, message
    products: DataFrame   # next products snapshot
    new_orders: DataFrame  # created orders
    new_items: DataFrame   # and their order lines, one each
    changes: DataFrame    # seq, product_id, old_stock, new_stock per success
    stock_audit: DataFrame


def place_orders(requests: DataFrame, customers: DataFrame, products: DataFrame, orders: DataFrame,
                 as_of: str) -> Placement:
    """Place single-product orders in ``seq`` order against product stock.

    An unknown or missing customer or a missing quantity is an invalid request; an
    unknown product or unknown stock is not found; stock below the quantity is not
    enough. Failures change nothing. The k-th success becomes order max(order_id) + k.
    """
    r = requests.join(customers.select("customer_id").distinct().withColumn("_cust", F.lit(True)), "customer_id", "left")
    invalid = F.col("_cust").isNull() | F.col("quantity").isNull()
    failed = r.filter(invalid).withColumn("accepted", F.lit(False)).withColumn("message", F.lit("ERROR: Invalid request"))
    stocked = products.filter(F.col("stock_qty").isNotNull()).select("product_id", "stock_qty", "price")
    decided = (allocate_in_sequence(r.filter(~invalid), stocked, "product_id", "seq", "quantity", "stock_qty")
               .withColumn("message", F.when(F.col("accepted"), F.lit("SUCCESS: Order placed"))
                           .when(F.col("known"), F.lit("ERROR: Not enough stock"))
                           .otherwise(F.lit("ERROR: Product not found"))))
    decided = (decided.unionByName(failed, allowMissingColumns=True)
               .select("seq", "customer_id", "product_id", "quantity", "price", "accepted", "stock_before",
                       "stock_after", "message").checkpoint(eager=True))

    base = orders.select(F.coalesce(F.max("order_id"), F.lit(0)).cast("bigint")).scalar()
    placed = with_row_number(decided.filter("accepted"), ["seq"], "order_id", start=base + 1)
    outcomes = (decided.filter(~F.col("accepted")).withColumn("order_id", F.lit(0).cast("bigint"))
                .select("seq", "customer_id", "product_id", "quantity", "order_id", "message")
                .unionByName(placed.select("seq", "customer_id", "product_id", "quantity", "order_id", "message")))
    taken = decided.filter("accepted").groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
    next_products = (products.join(taken, "product_id", "left")
                     .withColumn("stock_qty", (F.col("stock_qty") - F.coalesce(F.col("_taken"), F.lit(0))).cast("int"))
                     .select(*products.columns))
    new_orders = placed.select(
        "order_id", "customer_id", _ts(as_of).alias("order_date"), F.lit("confirmed").alias("status"),
        (F.col("price") * F.col("quantity")).cast(PRICE).alias("total_amount"))
    new_items = placed.select("order_id", "product_id", "quantity", F.col("price").alias("unit_price"))
    changes = decided.filter("accepted").select(
        "seq", "product_id", F.col("stock_before").cast("int").alias("old_stock"),
        F.col("stock_after").cast("int").alias("new_stock"))
    return Placement(decided, outcomes, next_products, new_orders, new_items, changes, stock_audit(changes, as_of))


def stock_audit(changes: DataFrame, as_of: str) -> DataFrame:
    """Audit rows for stock changes (old and new known and different), labelled
    reduced or added, numbered from 1 in ``seq`` order."""
    rows = changes.filter(F.col("old_stock") != F.col("new_stock"))
    rows = with_row_number(rows, ["seq"], "audit_id")
    return rows.select(
        "audit_id", "product_id", "old_stock", "new_stock", _ts(as_of).alias("changed_at"),
        F.when(F.col("new_stock") < F.col("old_stock"), F.lit("STOCK_REDUCED"))
        .otherwise(F.lit("STOCK_ADDED")).alias("action_type"))
