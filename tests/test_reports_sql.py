"""Reports over the raw bank and warehouse tables agree with their SQL statements,
on the regular tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest
from sqlcheck import assert_same, duck

from counterbook.plans import bank, inventory

CASES = [
    (bank.net_worth, bank.NET_WORTH_SQL),
    (bank.above_average_accounts, bank.ABOVE_AVERAGE_ACCOUNTS_SQL),
    (bank.savers_with_loans, bank.SAVERS_WITH_LOANS_SQL),
    (bank.account_dashboard, bank.ACCOUNT_DASHBOARD_SQL),
    (bank.monthly_cash_flow, bank.MONTHLY_CASH_FLOW_SQL),
    (bank.freeze_low_balance, bank.FREEZE_LOW_BALANCE_SQL),
    (bank.instalment_schedule, bank.INSTALMENT_SCHEDULE_SQL),
    (inventory.product_profitability, inventory.PRODUCT_PROFITABILITY_SQL),
    (inventory.slow_movers, inventory.SLOW_MOVERS_SQL),
    (inventory.supplier_performance, inventory.SUPPLIER_PERFORMANCE_SQL),
    (inventory.reorder_list, inventory.REORDER_LIST_SQL),
    (inventory.best_seller, inventory.BEST_SELLER_SQL),
    (inventory.stock_status, inventory.STOCK_STATUS_SQL),
    (inventory.abc_analysis, inventory.ABC_ANALYSIS_SQL),
    (inventory.abc_stock_status, inventory.ABC_STOCK_STATUS_SQL),
    (inventory.reprice_markup, inventory.REPRICE_MARKUP_SQL),
    (inventory.raise_purchase_orders, inventory.RAISE_PURCHASE_ORDERS_SQL),
    (inventory.purge_stale_drafts, inventory.PURGE_STALE_DRAFTS_SQL),
    (inventory.purge_stale_drafts_blocked, inventory.PURGE_STALE_DRAFTS_BLOCKED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)
