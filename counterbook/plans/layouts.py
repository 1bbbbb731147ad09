"""Queries that write laid-out copies of tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterbook.operators import layout
from counterbook.session import default_partitions, run_dir
from counterbook.sources.schemas import SO_ITEMS, TRANSACTIONS
from counterbook.sources.tables import read_table


def transactions_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'ledger_layout')}/transactions"
    layout.write_ledger_by_month(read_table(spark, data_dir, "transactions"), path)
    return layout.read_ledger_by_month(spark, path, TRANSACTIONS.column_names).drop("txn_month")


def lines_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write so_items and po_items clustered by product and products_inv by category;
    return so_items read back."""
    root = run_dir(spark, "lines_layout")
    n = default_partitions(spark)
    layout.write_clustered(read_table(spark, data_dir, "so_items"), f"{root}/so_items", "product_id", n, "so_item_id")
    layout.write_clustered(read_table(spark, data_dir, "po_items"), f"{root}/po_items", "product_id", n, "po_item_id")
    layout.write_clustered(read_table(spark, data_dir, "products_inv"), f"{root}/products_inv", "cat_id", n)
    return spark.read.parquet(f"{root}/so_items").select(*SO_ITEMS.column_names)


TRANSACTIONS_LAYOUT_SQL = "SELECT * FROM transactions"
LINES_LAYOUT_SQL = "SELECT * FROM so_items"
