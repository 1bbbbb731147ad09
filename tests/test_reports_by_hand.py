"""Reports over a few made-up rows whose results were worked out by hand."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from counterbook.operators import bank
from counterbook.operators import inventory as inv


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def banking(spark):
    customers = spark.createDataFrame([(1, "Ann", "a@x", "Verified "), (2, "Bo", "b@x", "verified"), (3, "Cy", "c@x", "pending")],
                                      "cust_id bigint, full_name string, email string, kyc_status string")
    types = spark.createDataFrame([(1, "Savings", D("3.50")), (2, "Current", None)], "type_id bigint, name string, interest_rate decimal(5,2)")
    accounts = spark.createDataFrame(
        [("A1", 1, 1, D(500), "active"), ("A2", 1, 1, D(500), "closed"), ("B1", 2, 2, D(90), "Active"), ("C1", 3, 1, D(7), "active")],
        "account_no string, cust_id bigint, type_id bigint, balance decimal(12,2), status string")
    loans = spark.createDataFrame([(1, D(100), "ACTIVE"), (1, D(50), "active"), (2, D(10), "closed"), (3, D(5), "active")],
                                  "cust_id bigint, principal decimal(12,2), status string")
    ledger = spark.createDataFrame(
        [("T1", "A1", "deposit", D(10), datetime(2025, 1, 5)), ("T1", "A1", "deposit", D(10), datetime(2025, 1, 5)),
         ("T2", "A1", "Withdrawal ", D(4), datetime(2025, 1, 6)), ("T3", "A1", "fee", D(1), datetime(2025, 2, 1)), ("T4", "ZZ", "interest", None, None)],
        "txn_id string, account_no string, type string, amount decimal(12,2), txn_date timestamp_ntz")
    return customers, types, accounts, loans, ledger


def test_bank(banking):
    customers, types, accounts, loans, ledger = banking
    # Ann's two equal savings accounts are one row, which is charged both loans twice
    assert rows(bank.net_worth(customers, accounts, types, loans)) == [("Ann", "Savings", D(500), D(300), D(200)), ("Bo", "Current", D(90), D(0), D(90))]
    # the active accounts' mean is 199
    assert sorted(rows(bank.above_average_accounts(accounts))) == [("A1", D(500)), ("A2", D(500))]
    assert sorted(rows(bank.savers_with_loans(customers, accounts, loans))) == [("Ann", "a@x"), ("Cy", "c@x")]
    board = {r.account_no: r.total_transactions for r in bank.account_dashboard(customers, accounts, types, ledger).collect()}
    assert board == {"A1": 3, "A2": 0, "B1": 0, "C1": 0}
    flow = {(r.account_no, r.month): (r.txn_count, r.credits, r.debits, r.net_flow) for r in bank.monthly_cash_flow(ledger).collect()}
    assert flow[("A1", "2025-01")] == (2, D(10), D(4), D(6)) and flow[("A1", "2025-02")] == (1, D(0), D(0), D(0))


@pytest.fixture(scope="module")
def warehouse(spark):
    products = spark.createDataFrame(
        [(1, "S1", "bolt", 1, D(2), 0, 5, 100), (2, "S2", "nut", 1, D(1), 4, 4, 100), (3, "S3", "cog", 1, D(3), 95, 5, 100), (4, "S4", "rod", 9, D(1), 50, 5, 100)],
        "product_id bigint, sku string, name string, cat_id bigint, cost_price decimal(10,2), stock_qty int, reorder_level int, max_stock int")
    categories = spark.createDataFrame([(1, "parts")], "cat_id bigint, name string")
    orders = spark.createDataFrame([(1, "fulfilled", datetime(2026, 12, 1)), (2, "pending", datetime(2026, 1, 1))], "so_id bigint, status string, order_date timestamp_ntz")
    lines = spark.createDataFrame([(1, 1, 10, D(8)), (1, 2, 15, D(1)), (2, 3, 1, D(5)), (1, 1, 2, None)],
                                  "so_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)")
    return products, categories, orders, lines


def test_warehouse(spark, warehouse):
    products, categories, orders, lines = warehouse
    # 12 bolts sold, two of them without a price: 80 - 10 * 2
    assert rows(inv.product_profitability(products, categories, lines, orders)) == [
        ("S1", "bolt", "parts", 12, D(24), D(80), D(60), D(75)), ("S2", "nut", "parts", 15, D(15), D(15), D(0), D(0))]
    assert rows(inv.slow_movers(products, categories, lines, orders, "2027-01-01 00:00:00")) == [("S3", "cog", 95, 5, "parts")]
    assert rows(inv.reorder_list(products)) == [("S1", "bolt", 0, 5, 5), ("S2", "nut", 4, 4, 0)]
    assert rows(inv.best_seller(products, lines)) == [("bolt", "S1", D(80))]
    assert {r.sku: (r.stock_status, r.inventory_value) for r in inv.stock_status(products, categories).collect()} == {
        "S1": ("OUT OF STOCK", D(0)), "S2": ("LOW STOCK", D(4)), "S3": ("OVERSTOCKED", D(285))}
    # revenues 80, 15 and 5 of 100
    assert rows(inv.abc_analysis(products, lines)) == [
        ("S1", "bolt", D(80), D(80), D(80), "A - High Value"), ("S2", "nut", D(15), D(15), D(95), "B - Medium Value"),
        ("S3", "cog", D(5), D(5), D(100), "C - Low Value")]
    suppliers = spark.createDataFrame([(1, "Sup", "X", D("4.0"))], "supplier_id bigint, name string, city string, rating decimal(3,1)")
    purchases = spark.createDataFrame([(1, 1, "sent"), (2, 1, "Received "), (3, 1, "draft")], "po_id bigint, supplier_id bigint, status string")
    ordered = spark.createDataFrame([(1, 10, 5), (2, 30, 25), (3, 99, 0)], "po_id bigint, quantity int, received_qty int")
    assert rows(inv.supplier_performance(suppliers, purchases, ordered)) == [("Sup", "X", D("4.0"), 2, 40, 30, 75.0)]
