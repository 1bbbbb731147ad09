"""Streaming queries over the tables in ``data_dir``: each runs its stream over the
table file until the available input is consumed and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterbook.session import run_dir
from counterbook.sources.tables import read_table, table_path
from counterbook.streaming import dashboard, ledger, revenue


def _glob(data_dir: str, name: str) -> str:
    # a one-character class turns the file path into a pattern the file stream source accepts
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def transactions_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "ledger_ingest")
    ledger.ingest_ledger(spark, _glob(data_dir, "transactions"), root, f"{root}/_checkpoint")
    return ledger.clean_ledger(spark, root)


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows that ingestion kept out of the clean table, each with its reason."""
    root = run_dir(spark, "ledger_ingest")
    ledger.ingest_ledger(spark, _glob(data_dir, "transactions"), root, f"{root}/_checkpoint")
    return ledger.quarantined_ledger(spark, root)


def cash_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "cash_flow_stream")
    ledger.cash_flow_stream(spark, _glob(data_dir, "transactions"), root, f"{root}/_checkpoint")
    return ledger.cash_flow_table(spark, root)


def account_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account dashboard, counted up as the ledger arrives."""
    root = run_dir(spark, "account_dashboard_stream")
    others = [read_table(spark, data_dir, t) for t in ("bank_customers", "accounts", "account_types")]
    dashboard.update_dashboard(spark, _glob(data_dir, "transactions"), *others, root, f"{root}/_checkpoint")
    return dashboard.read_dashboard(spark, root)


def product_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "product_revenue_stream")
    revenue.product_revenue_stream(spark, _glob(data_dir, "so_items"), root, f"{root}/_checkpoint")
    return revenue.product_revenue_table(spark, root)


TRANSACTIONS_STREAM_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM transactions),
k AS (SELECT txn_id FROM d GROUP BY txn_id HAVING count(*) = 1)
SELECT txn_id, account_no, lower(rtrim(type)) AS type, amount, balance_after, description, txn_date
FROM d WHERE txn_id IN (SELECT txn_id FROM k) AND amount IS NOT NULL AND txn_date IS NOT NULL
  AND lower(rtrim(type)) IN ('deposit', 'withdrawal', 'transfer_in', 'transfer_out', 'interest')
"""

LEDGER_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM transactions),
r AS (SELECT *, CASE WHEN count(*) OVER (PARTITION BY txn_id) > 1 THEN 'conflict' WHEN amount IS NULL THEN 'amount'
                     WHEN txn_date IS NULL THEN 'txn_date'
                     WHEN coalesce(lower(rtrim(type)), '') NOT IN
                          ('deposit', 'withdrawal', 'transfer_in', 'transfer_out', 'interest') THEN 'type' END AS reason FROM d)
SELECT txn_id, account_no, type, amount, balance_after, description, txn_date, reason FROM r WHERE reason IS NOT NULL
"""

PRODUCT_REVENUE_STREAM_SQL = """
SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM so_items GROUP BY product_id
"""


def reorder_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder alerts applied as the fulfilment change set streams in."""
    from counterbook.plans.inventory import fulfilment_paths
    from counterbook.streaming import audits

    changes = fulfilment_paths(spark, data_dir)["changes"]
    root = run_dir(spark, "reorder_alert_stream")
    schema = spark.read.parquet(changes).schema
    audits.run_audit_stream(spark, changes, schema, audits.reorder_rule, "2027-01-01 00:00:00",
                            f"{root}/reorder_log", f"{root}/_checkpoint")
    return audits.read_audit_log(spark, f"{root}/reorder_log", ["seq"], "reorder_id").orderBy("reorder_id")
