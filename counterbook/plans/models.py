"""Model-based queries: loan default scores and next-month demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterbook import AS_OF
from counterbook.operators import forecast, scoring
from counterbook.sources.tables import read_table


def loan_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = {n: read_table(spark, data_dir, n) for n in ("loans", "bank_customers", "accounts", "transactions")}
    return scoring.loan_default_scores(t["loans"], t["bank_customers"], t["accounts"], t["transactions"])


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = {n: read_table(spark, data_dir, n) for n in ("products_inv", "so_items", "sales_orders")}
    return forecast.demand_forecast(t["products_inv"], t["so_items"], t["sales_orders"], AS_OF)
