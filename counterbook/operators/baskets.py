"""Which products are sold together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterbook.operators.identities import with_group_value


def pairs_by_order(lines: DataFrame, slice_products: int = 128) -> DataFrame:
    """Each two different products (``a`` < ``b``) of each order, once.

    An order with very many products is cut into slices, and every two slices meet in a
    task of their own. So no task has more than two slices of an order, however large it is."""
    held = lines.where("so_id is not null and product_id is not null").select("so_id", "product_id").distinct()
    sized = with_group_value(held, "so_id", "product_id", "products", lambda _: F.count(F.lit(1)), F.lit(1), F.sum)
    slices = F.ceil(F.col("products") / slice_products).cast("int")
    mine = F.pmod(F.xxhash64("product_id"), slices).cast("int")
    met = (sized.select("so_id", "product_id", mine.alias("slice"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("other"))
           .groupBy("so_id", F.least("slice", "other").alias("i"), F.greatest("slice", "other").alias("j"))
           .agg(F.collect_list(F.struct("product_id", "slice")).alias("met")).where("size(met) > 1"))
    # Slice i meets slice j, and itself where both are the same.
    return (met.select("i", "j", "met", F.explode("met").alias("x")).where("x.slice = i")
            .select("x", F.explode(F.filter("met", lambda y: (y["slice"] == F.col("j")) & (
                (F.col("i") != F.col("j")) | (y["product_id"] > F.col("x.product_id"))))).alias("y"))
            .select(F.least("x.product_id", "y.product_id").alias("a"), F.greatest("x.product_id", "y.product_id").alias("b")))


def bought_together(lines: DataFrame, companions: int = 3, slice_products: int = 128) -> DataFrame:
    """For each product, the ``companions`` most often on the same order, ties by id.

    An order counts once for a product, whatever the number of its lines, their quantities and
    the order's status. ``orders_together`` counts the orders with both products and
    ``product_orders`` those with the product. Lines without order or product are ignored."""
    once = pairs_by_order(lines, slice_products).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    sides = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                    F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))
    both = once.select(F.inline(sides), "orders_together")
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    best = both.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= companions)
    sold = (lines.where("so_id is not null and product_id is not null").select("so_id", "product_id").distinct()
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders")))
    return best.join(sold, "product_id").select("product_id", "companion_id", "rnk", "orders_together", "product_orders")
