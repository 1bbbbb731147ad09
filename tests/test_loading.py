"""Bulk loading: exact copies collapse, rule breakers are quarantined, links are
checked against the parents as loaded, and the counts add up."""

import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from counterbook.operators.loading import assign_surrogate_ids, fill_defaults, load_tables, rejections
from counterbook.operators.numbering import with_row_number
from counterbook.sources.schemas import ACCOUNT_TYPES, ACCOUNTS, BANK_CUSTOMERS, BANK_TABLES
from counterbook.sources.tables import read_table

AS_OF = "2027-01-01 00:00:00"


def _small_bank(spark):
    customers = spark.createDataFrame([
        (1, "Ann", None, None, None, None, "Verified ", None),
        (1, "Ann", None, None, None, None, "Verified ", None),      # exact copy
        (2, None, None, None, None, None, "pending", None),         # missing name
        (3, "Bo", None, None, None, None, "unknown", None),         # outside the domain
        (4, "Cy", None, None, None, None, "pending", None),
        (4, "Cy2", None, None, None, None, "pending", None),        # key shared by two rows
    ], BANK_CUSTOMERS.schema)
    types = spark.createDataFrame([(1, "Savings", None, D(0))], "type_id long, name string, interest_rate decimal(5,2),"
                                  " min_balance decimal(10,2)")
    accounts = spark.createDataFrame([
        ("A1", 1, 1, D(10), "ACTIVE", None),
        ("A2", 2, 1, D(10), "active", None),       # owner was rejected, so the link fails
        ("A3", 1, 9, D(10), "active", None),       # unknown type
        ("A4" * 11, 1, 1, D(10), "active", None),  # longer than 20 characters
    ], ACCOUNTS.schema)
    empty = spark.createDataFrame([], BANK_TABLES[3].schema)
    ledger = spark.createDataFrame([("T1", "A1 ", "deposit", D(5), None, None, None),
                                    ("T2", "A2", "deposit", D(5), None, None, None)], BANK_TABLES[4].schema)
    return {"bank_customers": customers, "account_types": types, "accounts": accounts, "loans": empty,
            "transactions": ledger}


def test_load_small_bank(spark):
    res = load_tables(_small_bank(spark), BANK_TABLES, tempfile.mkdtemp(prefix="load-"))
    s = {r.table_name: (r.rows_read, r.rows_repeated, r.rows_rejected, r.rows_loaded) for r in res.summary.collect()}
    assert s["bank_customers"] == (6, 1, 4, 1)
    assert s["accounts"] == (4, 0, 3, 1)
    assert s["transactions"] == (2, 0, 1, 1)   # 'A1 ' matches A1 ignoring trailing spaces
    assert [r.kyc_status for r in res.tables["bank_customers"].collect()] == ["verified"]
    assert [r.status for r in res.tables["accounts"].collect()] == ["active"]
    rules = {r.cust_id: sorted(r.rules) for r in res.quarantine["bank_customers"].collect() if r.cust_id != 4}
    assert rules == {2: ["not_null:full_name"], 3: ["domain:kyc_status"]}
    counts = {(r.table_name, r.rule): r.rows_rejected for r in rejections(res.quarantine).collect()}
    assert counts == {("bank_customers", "not_null:full_name"): 1, ("bank_customers", "domain:kyc_status"): 1,
                      ("bank_customers", "unique:cust_id"): 2, ("accounts", "fk:cust_id"): 1, ("accounts", "fk:type_id"): 1,
                      ("accounts", "length:account_no"): 1, ("transactions", "fk:account_no"): 1}


def test_load_counts_add_up_on_odd_tables(spark, data_root):
    raw = {s.name: read_table(spark, f"{data_root}/odd", s.name) for s in BANK_TABLES}
    res = load_tables(raw, BANK_TABLES, tempfile.mkdtemp(prefix="load-"))
    for r in res.summary.collect():
        assert r.rows_read == r.rows_repeated + r.rows_rejected + r.rows_loaded
        assert res.tables[r.table_name].count() == r.rows_loaded
    loaded = res.tables
    orphans = loaded["accounts"].join(loaded["bank_customers"], "cust_id", "left_anti")
    assert orphans.count() == 0


def test_fill_defaults_keeps_explicit_nulls(spark):
    rows = spark.createDataFrame([("A1", 1, 1, None)], "account_no string, cust_id long, type_id long, status string")
    out = fill_defaults(rows, ACCOUNTS, AS_OF).collect()[0]
    assert out.status is None and str(out.balance) == "0.00" and str(out.opened_at) == AS_OF


def test_surrogate_ids_continue_past_existing(spark):
    existing = spark.createDataFrame([(7,), (3,)], "id long")
    rows = spark.createDataFrame([(30,), (10,), (20,)], "old long")
    got = {r.old: r.id for r in assign_surrogate_ids(rows, existing, "id", ["old"], "id").collect()}
    assert got == {10: 8, 20: 9, 30: 10}
    none = spark.createDataFrame([], "id long")
    assert sorted(r.id for r in assign_surrogate_ids(rows, none, "id", ["old"], "id").collect()) == [1, 2, 3]


def test_row_number_matches_single_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    got = {r.id: r.rn for r in with_row_number(df, ["k", "id"], "rn", partitions=13).collect()}
    assert sorted(got.values()) == list(range(1, 5001))
    ordered = sorted(df.collect(), key=lambda r: (r.k, r.id))
    assert all(got[r.id] == i + 1 for i, r in enumerate(ordered))
    assert ACCOUNT_TYPES.key == "type_id"
