"""Warehouse queries over the raw inventory tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterbook import AS_OF
from counterbook.operators import baskets, costing
from counterbook.operators import inventory as inv
from counterbook.plans._io import write_snapshot
from counterbook.plans.sqltext import pct_2dp
from counterbook.session import run_dir
from counterbook.sources.tables import append_log, read_table, write_version


def _t(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    p, c, i, o = _t(spark, data_dir, "products_inv", "inv_categories", "so_items", "sales_orders")
    return inv.product_profitability(p, c, i, o)


def slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    p, c, i, o = _t(spark, data_dir, "products_inv", "inv_categories", "so_items", "sales_orders")
    return inv.slow_movers(p, c, i, o, AS_OF, 90)


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    s, po, pi = _t(spark, data_dir, "suppliers", "purchase_orders", "po_items")
    return inv.supplier_performance(s, po, pi)


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    (p,) = _t(spark, data_dir, "products_inv")
    return inv.reorder_list(p)


def best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    p, i = _t(spark, data_dir, "products_inv", "so_items")
    return inv.best_seller(p, i)


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    p, c = _t(spark, data_dir, "products_inv", "inv_categories")
    return inv.stock_status(p, c)


def abc_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    p, i = _t(spark, data_dir, "products_inv", "so_items")
    return inv.abc_analysis(p, i)


def abc_stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    p, c, i = _t(spark, data_dir, "products_inv", "inv_categories", "so_items")
    return inv.abc_stock_status(p, c, i)


def reprice_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    (p,) = _t(spark, data_dir, "products_inv")
    return write_snapshot(spark, inv.reprice_markup(p, 1, "1.78"), "reprice_markup", "products_inv")


def _purge(spark, data_dir):
    po, pi = _t(spark, data_dir, "purchase_orders", "po_items")
    keep, blocked = inv.purge_stale_drafts(po, pi, AS_OF, 60)
    root = run_dir(spark, "purge_stale_drafts")
    keep_path = write_version(keep, root, "purchase_orders", 1)
    blocked_path = write_version(blocked, root, "purge_blocked", 1)
    return spark.read.parquet(keep_path), spark.read.parquet(blocked_path)


def purge_stale_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _purge(spark, data_dir)[0]


def purge_stale_drafts_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    return _purge(spark, data_dir)[1]


def fulfilment_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Fulfil every pending sales order and write products_inv, sales_orders,
    stock_movements, reorder_log and the stock change set from one result, in a new
    run folder; returns the written paths."""
    p, o, i = _t(spark, data_dir, "products_inv", "sales_orders", "so_items")
    f = inv.fulfil_pending_orders(p, o, i, AS_OF)
    root = run_dir(spark, "fulfil_pending_orders")
    out = {
        "products_inv": write_version(f.products, root, "products_inv", 1),
        "sales_orders": write_version(f.sales_orders, root, "sales_orders", 1),
        "outcomes": write_version(f.outcomes, root, "fulfilment_outcomes", 1),
        "changes": write_version(f.changes, root, "stock_changes", 1),
        "stock_movements": append_log(f.movements, root, "stock_movements", "fulfilment"),
        "reorder_log": append_log(f.alerts, root, "reorder_log", "fulfilment"),
    }
    return out


def run_fulfilment(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {k: spark.read.parquet(v) for k, v in fulfilment_paths(spark, data_dir).items()}


def fulfilment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_fulfilment(spark, data_dir)["outcomes"].orderBy("so_id")


def fulfilment_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_fulfilment(spark, data_dir)["products_inv"]


def fulfilment_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_fulfilment(spark, data_dir)["stock_movements"].orderBy("movement_id")


def fulfilment_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_fulfilment(spark, data_dir)["sales_orders"]


def fulfilment_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_fulfilment(spark, data_dir)["reorder_log"].orderBy("reorder_id")


def fulfilment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stock deduction of the fulfilment run, in processing order."""
    return run_fulfilment(spark, data_dir)["changes"].orderBy("seq")


def reorder_list_after_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.reorder_list(run_fulfilment(spark, data_dir)["products_inv"])


def fifo_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the units of each fulfilled sales line were bought for, oldest first."""
    return costing.first_in_first_out(*_t(spark, data_dir, "so_items", "sales_orders", "po_items", "purchase_orders"))


FIFO_COSTS_SQL = """
WITH r AS (
  SELECT i.product_id, i.unit_cost, i.received_qty AS q,
         sum(i.received_qty) OVER (PARTITION BY i.product_id ORDER BY o.order_date NULLS FIRST, i.po_item_id ROWS UNBOUNDED PRECEDING) AS e
  FROM po_items i JOIN purchase_orders o USING (po_id)
  WHERE i.received_qty > 0 AND i.unit_cost IS NOT NULL AND i.product_id IS NOT NULL AND lower(rtrim(o.status)) IN ('sent', 'received')),
s AS (
  SELECT i.so_item_id, i.product_id, i.quantity,
         sum(i.quantity) OVER (PARTITION BY i.product_id ORDER BY o.order_date NULLS FIRST, i.so_item_id ROWS UNBOUNDED PRECEDING) AS e
  FROM so_items i JOIN sales_orders o USING (so_id)
  WHERE i.quantity > 0 AND i.product_id IS NOT NULL AND lower(rtrim(o.status)) = 'fulfilled'),
c AS (
  SELECT s.so_item_id, sum(least(s.e, r.e) - greatest(s.e - s.quantity, r.e - r.q)) AS n,
         sum((least(s.e, r.e) - greatest(s.e - s.quantity, r.e - r.q)) * r.unit_cost) AS cost
  FROM s JOIN r ON s.product_id = r.product_id AND s.e > r.e - r.q AND r.e > s.e - s.quantity GROUP BY s.so_item_id)
SELECT so_item_id, product_id, quantity, CAST(coalesce(n, 0) AS INTEGER) AS units_costed, CAST(coalesce(cost, 0) AS DECIMAL(38,2)) AS cost
FROM s LEFT JOIN c USING (so_item_id)
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three products most often sold on the same order as each product."""
    return baskets.bought_together(read_table(spark, data_dir, "so_items"))


BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT so_id, product_id FROM so_items WHERE so_id IS NOT NULL AND product_id IS NOT NULL),
together AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
  FROM held a JOIN held b ON a.so_id = b.so_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INTEGER) AS rnk
  FROM together),
sold AS (SELECT product_id, count(*) AS product_orders FROM held GROUP BY product_id)
SELECT product_id, companion_id, rnk, orders_together, product_orders FROM ranked JOIN sold USING (product_id) WHERE rnk <= 3
"""

PRODUCT_PROFITABILITY_SQL = f"""
WITH agg AS (
  SELECT p.product_id, p.sku, p.name, c.name AS category,
         CAST(sum(i.quantity) AS BIGINT) AS units_sold,
         CAST(sum(i.quantity * p.cost_price) AS DECIMAL(38,2)) AS total_cost,
         CAST(sum(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(i.quantity * (i.unit_price - p.cost_price)) AS DECIMAL(38,2)) AS gross_profit
  FROM so_items i JOIN sales_orders o ON i.so_id = o.so_id
  JOIN products_inv p ON i.product_id = p.product_id JOIN inv_categories c ON p.cat_id = c.cat_id
  WHERE lower(rtrim(o.status)) = 'fulfilled'
  GROUP BY p.product_id, p.sku, p.name, c.name)
SELECT sku, name, category, units_sold, total_cost, total_revenue, gross_profit,
       CAST({pct_2dp('gross_profit', 'total_revenue')} AS DECIMAL(38,2)) AS margin_pct
FROM agg ORDER BY gross_profit DESC NULLS LAST
"""

SLOW_MOVERS_SQL = """
SELECT p.sku, p.name, p.stock_qty, p.reorder_level, c.name AS category
FROM products_inv p JOIN inv_categories c ON p.cat_id = c.cat_id
WHERE p.product_id NOT IN (
  SELECT i.product_id FROM so_items i JOIN sales_orders o ON i.so_id = o.so_id
  WHERE o.order_date >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 90 DAY)
ORDER BY p.stock_qty DESC NULLS LAST
"""

SUPPLIER_PERFORMANCE_SQL = f"""
WITH per AS (
  SELECT po.supplier_id, count(*) AS total_orders, sum(i.quantity) AS oq, sum(i.received_qty) AS rq
  FROM po_items i JOIN purchase_orders po ON i.po_id = po.po_id
  WHERE lower(rtrim(po.status)) IN ('sent', 'received') GROUP BY po.supplier_id),
r AS (
  SELECT s.name AS supplier, s.city, s.rating, CAST(total_orders AS BIGINT) AS total_orders,
         CAST(oq AS BIGINT) AS ordered_qty, CAST(rq AS BIGINT) AS received_qty,
         CAST({pct_2dp('rq', 'oq')} AS DOUBLE) AS fulfillment_pct
  FROM per JOIN suppliers s ON s.supplier_id = per.supplier_id)
SELECT * FROM r WHERE fulfillment_pct IS NOT NULL ORDER BY fulfillment_pct DESC
"""

REORDER_LIST_SQL = """
SELECT sku, name, stock_qty, reorder_level, reorder_level - stock_qty AS units_to_reorder
FROM products_inv WHERE stock_qty <= reorder_level ORDER BY units_to_reorder DESC
"""

BEST_SELLER_SQL = """
WITH r AS (SELECT product_id, sum(quantity * unit_price) AS rev FROM so_items GROUP BY product_id)
SELECT p.name, p.sku, CAST(r.rev AS DECIMAL(38,2)) AS total_revenue
FROM r JOIN products_inv p ON p.product_id = r.product_id
WHERE r.rev = (SELECT max(rev) FROM r)
"""

STOCK_STATUS_CASE = """CASE WHEN p.stock_qty = 0 THEN 'OUT OF STOCK'
            WHEN p.stock_qty <= p.reorder_level THEN 'LOW STOCK'
            WHEN p.stock_qty >= p.max_stock * 0.9 THEN 'OVERSTOCKED' ELSE 'NORMAL' END"""

STOCK_STATUS_SQL = f"""
SELECT p.sku, p.name, c.name AS category, p.stock_qty, p.reorder_level, p.max_stock,
       {STOCK_STATUS_CASE} AS stock_status,
       CAST(p.stock_qty * p.cost_price AS DECIMAL(21,2)) AS inventory_value
FROM products_inv p JOIN inv_categories c ON p.cat_id = c.cat_id
"""

ABC_RANKED_SQL = """
WITH rev AS (
  SELECT p.product_id, p.sku, p.name, CAST(sum(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS revenue
  FROM so_items i JOIN products_inv p ON i.product_id = p.product_id GROUP BY p.product_id, p.sku, p.name),
tot AS (SELECT sum(revenue) AS total FROM rev),
r AS (
  SELECT rev.*, tot.total,
         coalesce(sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST, product_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS cum
  FROM rev, tot)
"""

ABC_CLASS_CASE = """CASE WHEN total IS NULL OR total = 0 THEN 'C - Low Value'
            WHEN (total > 0 AND cum <= 0.80 * total) OR (total < 0 AND cum >= 0.80 * total) THEN 'A - High Value'
            WHEN (total > 0 AND cum <= 0.95 * total) OR (total < 0 AND cum >= 0.95 * total) THEN 'B - Medium Value'
            ELSE 'C - Low Value' END"""

ABC_ANALYSIS_SQL = ABC_RANKED_SQL + f"""
SELECT sku, name, revenue, CAST({pct_2dp('revenue', 'total')} AS DECIMAL(38,2)) AS rev_pct,
       CAST({pct_2dp('cum', 'total')} AS DECIMAL(38,2)) AS cum_pct, {ABC_CLASS_CASE} AS abc_class
FROM r ORDER BY revenue DESC NULLS LAST, product_id
"""

ABC_STOCK_STATUS_SQL = ABC_RANKED_SQL + f"""
SELECT p.sku, p.name, c.name AS category, {ABC_CLASS_CASE} AS abc_class,
       {STOCK_STATUS_CASE} AS stock_status, p.stock_qty
FROM r JOIN products_inv p ON p.product_id = r.product_id JOIN inv_categories c ON p.cat_id = c.cat_id
"""

REPRICE_MARKUP_SQL = """
SELECT product_id, sku, name, cat_id, unit, cost_price,
       CASE WHEN cat_id = 1 THEN CAST(round(cost_price * 1.78, 2) AS DECIMAL(10,2)) ELSE selling_price END
         AS selling_price,
       stock_qty, reorder_level, max_stock
FROM products_inv
"""

STALE_DRAFT_CANDIDATES_SQL = """
SELECT po_id FROM purchase_orders
WHERE lower(rtrim(status)) = 'draft' AND order_date < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 60 DAY
"""

PURGE_STALE_DRAFTS_SQL = f"""
SELECT * FROM purchase_orders
WHERE po_id NOT IN ({STALE_DRAFT_CANDIDATES_SQL})
   OR po_id IN (SELECT po_id FROM po_items WHERE po_id IS NOT NULL)
"""

PURGE_STALE_DRAFTS_BLOCKED_SQL = f"""
SELECT po_id, count(*) AS lines FROM po_items
WHERE po_id IN ({STALE_DRAFT_CANDIDATES_SQL}) GROUP BY po_id
"""

RAISE_PURCHASE_ORDERS_SQL = """
WITH short AS (
  SELECT product_id, 3 * reorder_level AS quantity FROM products_inv WHERE stock_qty <= reorder_level AND reorder_level > 0),
src AS (
  SELECT i.product_id, po.supplier_id, i.unit_cost,
         row_number() OVER (PARTITION BY i.product_id ORDER BY po.order_date DESC NULLS LAST, i.po_item_id DESC) AS rn
  FROM po_items i JOIN purchase_orders po ON i.po_id = po.po_id
  WHERE i.unit_cost IS NOT NULL AND lower(rtrim(po.status)) IN ('sent', 'received')
    AND po.supplier_id IN (SELECT supplier_id FROM suppliers))
SELECT (SELECT max(po_item_id) FROM po_items) + row_number() OVER (ORDER BY supplier_id, product_id) AS po_item_id,
       (SELECT max(po_id) FROM purchase_orders) + dense_rank() OVER (ORDER BY supplier_id) AS po_id,
       supplier_id, product_id, CAST(quantity AS INTEGER) AS quantity, unit_cost
FROM short JOIN src USING (product_id) WHERE rn = 1
"""


def raise_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables of orders and order lines with the new drafts appended, and the
    products without a supplier; returns the new lines."""
    products, suppliers, orders, items = _t(spark, data_dir, "products_inv", "suppliers", "purchase_orders", "po_items")
    new_orders, lines, unsupplied = inv.raise_purchase_orders(products, suppliers, orders, items, AS_OF)
    root = run_dir(spark, "raise_purchase_orders")
    new_lines = spark.read.parquet(write_version(lines, root, "new_lines", 1))
    write_version(orders.unionByName(new_orders), root, "purchase_orders", 1)
    write_version(items.unionByName(new_lines.drop("supplier_id").withColumn("received_qty", F.lit(0))), root, "po_items", 1)
    write_version(unsupplied, root, "products_without_supplier", 1)
    return new_lines
