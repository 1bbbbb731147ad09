"""Transfer batches equal applying transfers one at a time; layouts keep every row
and let a one-month or one-product lookup skip most files."""

import random
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from counterbook.operators import bank, layout
from counterbook.sources.schemas import ACCOUNTS, SO_ITEMS
from counterbook.sources.tables import read_table

AS_OF = "2027-01-01 00:00:00"


def test_transfers_equal_sequential_application(spark):
    rnd = random.Random(5)
    balances = {f"A{i}": (None if i == 3 else D(rnd.randint(0, 500))) for i in range(6)}
    accounts = spark.createDataFrame([(a, 1, 1, b, "active", None) for a, b in balances.items()], ACCOUNTS.schema)
    names = list(balances) + ["UNKNOWN"]
    reqs = [(s, rnd.choice(names), rnd.choice(names), None if s % 17 == 0 else D(rnd.randint(0, 90)))
            for s in range(1, 120)]
    requests = spark.createDataFrame(reqs, "seq long, from_account string, to_account string, amount decimal(12,2)")
    cur, audit = dict(balances), []
    for seq, src, dst, amt in reqs:
        if amt is None:
            continue
        for acct, delta in ((src, -amt), (dst, amt)):
            if acct in cur:
                old = cur[acct]
                cur[acct] = None if old is None else old + delta
                if old is not None and delta != 0:
                    audit.append((acct, old, cur[acct]))
    after = {r.account_no: r.balance for r in bank.apply_transfers(accounts, requests).collect()}
    assert after == cur
    got = [(r.account_no, r.old_balance, r.new_balance)
           for r in bank.balance_audit(bank.transfer_changes(accounts, requests), AS_OF).orderBy("audit_id").collect()]
    assert got == audit
    known = [a for a, b in balances.items() if b is not None]
    moved_out = sum(amt for _, s, d, amt in reqs if amt is not None and s in known and d not in known)
    moved_in = sum(amt for _, s, d, amt in reqs if amt is not None and d in known and s not in known)
    assert sum(cur[a] for a in known) == sum(balances[a] for a in known) - moved_out + moved_in


def test_transfer_overflow_fails_the_batch(spark):
    accounts = spark.createDataFrame([("A", 1, 1, D("9999999999.00"), "active", None)], ACCOUNTS.schema)
    requests = spark.createDataFrame([(1, "B", "A", D("5.00"))],
                                     "seq long, from_account string, to_account string, amount decimal(12,2)")
    try:
        bank.apply_transfers(accounts, requests).collect()
    except Exception as exc:
        assert "decimal(12,2)" in str(exc)
    else:
        raise AssertionError("overflow was not detected")


def test_ledger_layout_round_trip_and_pruning(spark, data_root):
    ledger = read_table(spark, f"{data_root}/odd", "transactions")
    path = f"{tempfile.mkdtemp(prefix='layout-')}/transactions"
    layout.write_ledger_by_month(ledger, path)
    back = layout.read_ledger_by_month(spark, path, ledger.columns)
    assert back.drop("txn_month").exceptAll(ledger).count() == 0
    assert ledger.exceptAll(back.drop("txn_month")).count() == 0
    one_month = back.filter(F.col("txn_month") == "2025-03")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_month" in plan and "= 2025-03)]" in plan
    assert one_month.count() == ledger.filter(F.date_format("txn_date", "yyyy-MM") == "2025-03").count()


def test_lines_layout_round_trip(spark, data_root):
    lines = read_table(spark, f"{data_root}/odd", "so_items")
    path = f"{tempfile.mkdtemp(prefix='layout-')}/so_items"
    layout.write_clustered(lines, path, "product_id", 8)
    back = spark.read.parquet(path).select(*SO_ITEMS.column_names)
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    plan = back.filter(F.col("product_id") == 1)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,1)]" in plan
