"""Retail bank: reports, account maintenance and the fund-transfer batch.

Tables follow ``counterbook.sources.schemas``. Enumerated columns are compared in
canonical form (lower case, trailing spaces removed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from counterbook.functions import canon
from counterbook.operators.numbering import with_row_number, with_running_totals

MONEY = DecimalType(38, 2)
BALANCE = DecimalType(12, 2)
CREDIT_TYPES = ("deposit", "transfer_in")
DEBIT_TYPES = ("withdrawal", "transfer_out")
SAVINGS_TYPE = 1


# ---------------------------------------------------------------- reports

def net_worth(customers: DataFrame, accounts: DataFrame, account_types: DataFrame, loans: DataFrame) -> DataFrame:
    """Per KYC-verified customer, account type name and balance: balance minus the
    customer's active loan principal, charged once per account merged into the row.

    Loans are summed per customer before the join, so the join never fans out.
    """
    verified = customers.filter(canon("kyc_status") == "verified").select("cust_id", "full_name")
    types = account_types.select("type_id", F.col("name").alias("account_type"))
    rows = (accounts.select("cust_id", "type_id", "balance")
            .join(verified, "cust_id").join(types, "type_id")
            .groupBy("cust_id", "full_name", "account_type", "balance")
            .agg(F.count(F.lit(1)).alias("_accounts")))
    active = (loans.filter(canon("status") == "active")
              .groupBy("cust_id").agg(F.sum("principal").alias("_principal")))
    total = (F.col("_accounts") * F.coalesce(F.col("_principal"), F.lit(0))).cast(MONEY)
    return (rows.join(active, "cust_id", "left")
            .select("full_name", "account_type", "balance", total.alias("total_loans"),
                    (F.col("balance") - total).cast(MONEY).alias("net_worth"))
            .orderBy(F.col("net_worth").desc_nulls_last()))


def above_average_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts of any status whose balance is above the mean balance of active
    accounts. The comparison is exact: balance * count > sum."""
    active = accounts.filter((canon("status") == "active") & F.col("balance").isNotNull())
    total = active.select(F.sum("balance")).scalar()
    count = active.select(F.count("balance")).scalar()
    return (accounts.filter(F.col("balance") * count > total)
            .select("account_no", "balance").orderBy(F.col("balance").desc()))


def savers_with_loans(customers: DataFrame, accounts: DataFrame, loans: DataFrame,
                      savings_type: int = SAVINGS_TYPE) -> DataFrame:
    """Customers holding a savings account (any status) and an active loan."""
    savers = accounts.filter(F.col("type_id") == savings_type).select("cust_id")
    borrowers = loans.filter(canon("status") == "active").select("cust_id")
    return (customers.join(savers, "cust_id", "left_semi").join(borrowers, "cust_id", "left_semi")
            .select("full_name", "email"))


def distinct_ledger(transactions: DataFrame) -> DataFrame:
    """The ledger with redelivered exact copies collapsed to one row."""
    return transactions.distinct()


def account_dashboard(customers: DataFrame, accounts: DataFrame, account_types: DataFrame,
                      transactions: DataFrame) -> DataFrame:
    """One row per account with owner, type, rate and number of distinct ledger rows."""
    counts = distinct_ledger(transactions).groupBy("account_no").agg(F.count(F.lit(1)).alias("_n"))
    return (accounts.join(customers.select("cust_id", "full_name", "email"), "cust_id")
            .join(account_types.select("type_id", F.col("name").alias("account_type"), "interest_rate"), "type_id")
            .join(counts, "account_no", "left")
            .select("full_name", "email", "account_no", "account_type", "balance", "status", "interest_rate",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_transactions")))


def _typed_sum(kinds, amount: Column) -> Column:
    """Sum of amount over rows of the given types: 0 when there is no such row,
    NULL when every such row has a NULL amount."""
    match = canon("type").isin(list(kinds))
    return F.when(F.count(F.when(match, 1)) == 0, F.lit(0)).otherwise(F.sum(F.when(match, amount))).cast(MONEY)


def monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    """Per account and 'yyyy-MM' month: row count, credits, debits and net flow."""
    ledger = distinct_ledger(transactions).withColumn("month", F.date_format("txn_date", "yyyy-MM"))
    return (ledger.groupBy("account_no", "month")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 _typed_sum(CREDIT_TYPES, F.col("amount")).alias("credits"),
                 _typed_sum(DEBIT_TYPES, F.col("amount")).alias("debits"))
            .withColumn("net_flow", (F.col("credits") - F.col("debits")).cast(MONEY))
            .orderBy("account_no", "month"))


def active_accounts_approx(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts with a transaction, per month (HyperLogLog++)."""
    return (transactions.filter(F.col("txn_date").isNotNull())
            .groupBy(F.date_format("txn_date", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("account_no", rsd).cast("double").alias("active_accounts"))
            .orderBy("month"))


# ---------------------------------------------------------------- maintenance

def verify_kyc(customers: DataFrame, cust_ids: DataFrame) -> DataFrame:
    """Next customer snapshot with the given customers marked verified."""
    hits = cust_ids.select("cust_id").distinct().withColumn("_hit", F.lit(True))
    return (customers.join(hits, "cust_id", "left")
            .withColumn("kyc_status", F.when(F.col("_hit"), F.lit("verified")).otherwise(F.col("kyc_status")))
            .select(*customers.columns))


def freeze_low_balance(accounts: DataFrame, below: int = 1000, savings_type: int = SAVINGS_TYPE) -> DataFrame:
    """Next account snapshot with savings accounts under ``below`` frozen, whatever
    their status (the type's own minimum balance is not consulted)."""
    low = (F.col("type_id") == savings_type) & (F.col("balance") < below)
    return accounts.withColumn("status", F.when(low, F.lit("frozen")).otherwise(F.col("status")))


# ---------------------------------------------------------------- fund transfers

def _checked_balance(c: Column) -> Column:
    """Cast to decimal(12,2), failing the whole job if the value does not fit."""
    limit = F.lit(10 ** 10).cast(MONEY)
    return (F.when(F.abs(c) >= limit, F.raise_error(F.lit("a balance leaves decimal(12,2); batch rejected")))
            .otherwise(c).cast(BALANCE))


def transfer_outcomes(requests: DataFrame) -> DataFrame:
    """One message per request: a NULL amount fails; everything else succeeds,
    unknown accounts and self-transfers included."""
    msg = F.when(F.col("amount").isNull(), F.lit("Transfer Failed")).otherwise(F.lit("Transfer Successful"))
    return requests.select("seq", "from_account", "to_account", "amount", msg.alias("message")).orderBy("seq")


def transfer_changes(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """The change set of a transfer batch: one row per applied leg on a known account,
    in (seq, leg) order, leg 1 debiting and leg 2 crediting, with the balance
    before and after the leg (NULL when the stored balance is NULL)."""
    ok = requests.filter(F.col("amount").isNotNull())
    legs = ok.select("seq", F.explode(F.array(
        F.struct(F.lit(1).alias("leg"), F.col("from_account").alias("account_no"),
                 (-F.col("amount")).cast(MONEY).alias("delta")),
        F.struct(F.lit(2).alias("leg"), F.col("to_account").alias("account_no"),
                 F.col("amount").cast(MONEY).alias("delta")))).alias("l")).select("seq", "l.*")
    run = with_running_totals(legs.withColumn("_ord", F.col("seq") * 2 + F.col("leg")), {"_moved": F.col("delta")},
                              ["account_no"], "_ord",
                              facts=accounts.select("account_no", F.col("balance").alias("_b0")))
    new = (F.col("_b0") + F.col("_moved")).cast(MONEY)
    old = (new - F.col("delta")).cast(MONEY)
    return run.select("seq", "leg", "account_no", _checked_balance(old).alias("old_balance"),
                      _checked_balance(new).alias("new_balance"))


def apply_transfers(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Account snapshot after a transfer batch: stored balance minus outgoing plus
    incoming successful amounts. A NULL balance stays NULL; unknown accounts skip
    their leg. Net movement per account is summed before the join."""
    ok = requests.filter(F.col("amount").isNotNull())
    moves = (ok.select(F.col("from_account").alias("account_no"), (-F.col("amount")).alias("d"))
             .unionByName(ok.select(F.col("to_account").alias("account_no"), F.col("amount").alias("d")))
             .groupBy("account_no").agg(F.sum("d").alias("_d")))
    new = (F.col("balance") + F.coalesce(F.col("_d"), F.lit(0))).cast(MONEY)
    return (accounts.join(moves, "account_no", "left")
            .withColumn("balance", _checked_balance(new))
            .select(*accounts.columns))


def balance_audit(changes: DataFrame, as_of: str) -> DataFrame:
    """Audit rows for a change set: every leg whose balance really changed
    (both sides known and different), numbered from 1 in (seq, leg) order."""
    rows = changes.filter(F.col("old_balance").isNotNull() & F.col("new_balance").isNotNull()
                          & (F.col("old_balance") != F.col("new_balance")))
    rows = with_row_number(rows, ["seq", "leg"], "audit_id")
    return rows.select("audit_id", "account_no", "old_balance", "new_balance",
                       F.lit(as_of).cast("timestamp_ntz").alias("changed_at"))


def snapshot_balance_changes(before: DataFrame, after: DataFrame, as_of: str) -> DataFrame:
    """Balance changes between two account snapshots; steps in between are invisible
    and changes to or from NULL are not reported."""
    return (before.select("account_no", F.col("balance").alias("old_balance"))
            .join(after.select("account_no", F.col("balance").alias("new_balance")), "account_no")
            .filter(F.col("old_balance") != F.col("new_balance"))
            .select("account_no", "old_balance", "new_balance",
                    F.lit(as_of).cast("timestamp_ntz").alias("changed_at")))
