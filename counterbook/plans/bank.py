"""Bank queries over the raw bank tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterbook.operators import bank, identities, instalments, interest, tracing
from counterbook.plans._io import write_snapshot
from counterbook.session import run_dir
from counterbook.sources.tables import append_log, read_table, write_version


def _t(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    c, a, t, l = _t(spark, data_dir, "bank_customers", "accounts", "account_types", "loans")
    return bank.net_worth(c, a, t, l)


def above_average_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    (a,) = _t(spark, data_dir, "accounts")
    return bank.above_average_accounts(a)


def savers_with_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    c, a, l = _t(spark, data_dir, "bank_customers", "accounts", "loans")
    return bank.savers_with_loans(c, a, l)


def account_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    c, a, t, x = _t(spark, data_dir, "bank_customers", "accounts", "account_types", "transactions")
    return bank.account_dashboard(c, a, t, x)


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    (x,) = _t(spark, data_dir, "transactions")
    return bank.monthly_cash_flow(x)


def active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    (x,) = _t(spark, data_dir, "transactions")
    return bank.active_accounts_approx(x)


def freeze_low_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    (a,) = _t(spark, data_dir, "accounts")
    return write_snapshot(spark, bank.freeze_low_balance(a), "freeze_low_balance", "accounts")


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customer records belong to one person, by shared tax ids and emails."""
    return identities.customer_identities(*_t(spark, data_dir, "bank_customers"))


def traced_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that money from frozen accounts may have reached, when first and from whom."""
    return tracing.trace_funds(*_t(spark, data_dir, "accounts", "transactions"))


TRACED_FUNDS_SQL = """
WITH RECURSIVE frozen AS (SELECT DISTINCT account_no FROM accounts WHERE lower(rtrim(status)) = 'frozen'),
moved AS (
  SELECT DISTINCT account_no AS sender, substr(description, 13) AS receiver, txn_date FROM transactions
  WHERE lower(rtrim(type)) = 'transfer_out' AND starts_with(description, 'Transfer to ') AND amount > 0 AND txn_date IS NOT NULL),
traced AS (
  SELECT m.* FROM moved m JOIN frozen f ON f.account_no = m.sender
  UNION
  SELECT m.* FROM traced t JOIN moved m ON m.sender = t.receiver AND m.txn_date > t.txn_date)
SELECT receiver AS account_no, min(txn_date) AS reached_at, arg_min(sender, (txn_date, sender)) AS from_account
FROM traced WHERE receiver NOT IN (SELECT account_no FROM frozen WHERE account_no IS NOT NULL) GROUP BY receiver
"""


def quarterly_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the last quarter's interest and return what was posted."""
    root = run_dir(spark, "interest")
    tables = _t(spark, data_dir, "accounts", "account_types", "transactions")
    interest.post_interest(spark, root, *tables, date(2026, 10, 1), date(2026, 12, 31))
    return interest.read_postings(spark, root).select(
        "account_no", *[F.col(old).cast("decimal(38,2)").alias(new) for old, new in (("amount", "interest"), ("balance_after", "balance_after"))])


QUARTERLY_INTEREST_SQL = """
WITH moved AS (
  SELECT account_no, txn_date, CASE WHEN lower(rtrim(type)) IN ('deposit', 'transfer_in', 'interest') THEN amount
                                    WHEN lower(rtrim(type)) IN ('withdrawal', 'transfer_out') THEN -amount END AS net
  FROM (SELECT DISTINCT * FROM transactions) WHERE txn_date < TIMESTAMP '2027-01-01'),
earning AS (
  SELECT account_no, balance, interest_rate FROM accounts JOIN account_types USING (type_id)
  WHERE balance IS NOT NULL AND interest_rate > 0 AND coalesce(lower(rtrim(status)), '') <> 'closed'),
nets AS (SELECT account_no, CAST(txn_date AS DATE) AS day, sum(net) AS net FROM moved GROUP BY ALL),
closing AS (
  SELECT e.account_no, d.day, any_value(e.balance) - coalesce(sum(n.net), 0) AS closing
  FROM earning e CROSS JOIN (SELECT CAST(unnest(range(DATE '2026-10-01', DATE '2027-01-01', INTERVAL 1 DAY)) AS DATE) AS day) d
  LEFT JOIN nets n ON n.account_no = e.account_no AND n.day > d.day GROUP BY e.account_no, d.day),
total AS (SELECT account_no, CAST(sum(greatest(closing, 0)) * 100 AS HUGEINT) AS cents FROM closing GROUP BY account_no),
earned AS (
  SELECT account_no, balance, CAST((2 * cents * CAST(interest_rate * 100 AS HUGEINT) + 3650000) // 7300000 AS DECIMAL(38,2)) / 100 AS interest
  FROM total JOIN earning USING (account_no))
SELECT account_no, CAST(interest AS DECIMAL(38,2)) AS interest, CAST(balance + CAST(interest AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS balance_after
FROM earned WHERE interest > 0
"""

CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE held AS (
  SELECT cust_id, 'pan ' || lower(rtrim(pan_number)) AS v FROM bank_customers WHERE trim(pan_number) <> ''
  UNION ALL SELECT cust_id, 'email ' || lower(rtrim(email)) FROM bank_customers WHERE trim(email) <> ''),
links AS (SELECT DISTINCT a.cust_id AS a, b.cust_id AS b FROM held a JOIN held b USING (v) WHERE a.cust_id <> b.cust_id),
reached AS (
  SELECT cust_id, cust_id AS other FROM bank_customers
  UNION SELECT r.cust_id, l.b FROM reached r JOIN links l ON l.a = r.other),
person AS (SELECT cust_id, min(other) AS person_id FROM reached GROUP BY cust_id)
SELECT cust_id, person_id, count(*) OVER (PARTITION BY person_id) AS records
FROM bank_customers JOIN person USING (cust_id)
"""

NET_WORTH_SQL = """
WITH verified AS (
  SELECT cust_id, full_name FROM bank_customers WHERE lower(rtrim(kyc_status)) = 'verified'),
grp AS (
  SELECT v.cust_id, v.full_name, t.name AS account_type, a.balance, count(*) AS n
  FROM accounts a JOIN verified v ON a.cust_id = v.cust_id JOIN account_types t ON a.type_id = t.type_id
  GROUP BY v.cust_id, v.full_name, t.name, a.balance),
ln AS (
  SELECT cust_id, sum(principal) AS p FROM loans WHERE lower(rtrim(status)) = 'active' GROUP BY cust_id)
SELECT full_name, account_type, balance,
       CAST(n * coalesce(ln.p, 0) AS DECIMAL(38,2)) AS total_loans,
       CAST(balance - n * coalesce(ln.p, 0) AS DECIMAL(38,2)) AS net_worth
FROM grp LEFT JOIN ln ON grp.cust_id = ln.cust_id
ORDER BY net_worth DESC NULLS LAST
"""

INSTALMENT_SCHEDULE_SQL = """
WITH RECURSIVE terms AS (
  SELECT loan_id, disbursed_on, tenure_months AS n, CAST(principal * 100 AS HUGEINT) AS p,
         CAST(interest_rate * 100 AS HUGEINT) AS r, CAST(emi_amount * 100 AS HUGEINT) AS e
  FROM loans WHERE principal > 0 AND tenure_months > 0 AND interest_rate >= 0 AND disbursed_on IS NOT NULL),
s AS (
  SELECT loan_id, disbursed_on, n, r, e, 0 AS k, p AS b, CAST(0 AS HUGEINT) AS paid, CAST(0 AS HUGEINT) AS i
  FROM terms WHERE e > (2 * p * r + 120000) // 240000
  UNION ALL
  SELECT loan_id, disbursed_on, n, r, e, k + 1,
         CASE WHEN k + 1 = n OR e >= b + x THEN 0 ELSE b + x - e END,
         CASE WHEN k + 1 = n OR e >= b + x THEN b + x ELSE e END, x
  FROM (SELECT *, (2 * b * r + 120000) // 240000 AS x FROM s WHERE b > 0))
SELECT loan_id, k AS instalment_no, CAST(disbursed_on + to_months(k) AS DATE) AS due_date,
       CAST(CAST(paid AS DECIMAL(20,0)) / 100 AS DECIMAL(14,2)) AS amount,
       CAST(CAST(i AS DECIMAL(20,0)) / 100 AS DECIMAL(14,2)) AS interest,
       CAST(CAST(paid - i AS DECIMAL(20,0)) / 100 AS DECIMAL(14,2)) AS principal_part,
       CAST(CAST(b AS DECIMAL(20,0)) / 100 AS DECIMAL(14,2)) AS balance_after
FROM s WHERE k > 0
"""

ABOVE_AVERAGE_ACCOUNTS_SQL = """
WITH m AS (SELECT sum(balance) AS s, count(balance) AS n FROM accounts
           WHERE lower(rtrim(status)) = 'active' AND balance IS NOT NULL)
SELECT account_no, balance FROM accounts, m WHERE balance * m.n > m.s ORDER BY balance DESC
"""

SAVERS_WITH_LOANS_SQL = """
SELECT full_name, email FROM bank_customers c
WHERE cust_id IN (SELECT cust_id FROM accounts WHERE type_id = 1)
  AND cust_id IN (SELECT cust_id FROM loans WHERE lower(rtrim(status)) = 'active')
"""

ACCOUNT_DASHBOARD_SQL = """
WITH n AS (SELECT account_no, count(*) AS n FROM (SELECT DISTINCT * FROM transactions) GROUP BY account_no)
SELECT c.full_name, c.email, a.account_no, t.name AS account_type, a.balance, a.status, t.interest_rate,
       CAST(coalesce(n.n, 0) AS BIGINT) AS total_transactions
FROM accounts a JOIN bank_customers c ON a.cust_id = c.cust_id JOIN account_types t ON a.type_id = t.type_id
LEFT JOIN n ON n.account_no = a.account_no
"""

MONTHLY_CASH_FLOW_SQL = """
WITH d AS (SELECT DISTINCT * FROM transactions),
g AS (
  SELECT account_no, strftime(txn_date, '%Y-%m') AS month, count(*) AS txn_count,
         CASE WHEN count(CASE WHEN lower(rtrim(type)) IN ('deposit', 'transfer_in') THEN 1 END) = 0 THEN 0
              ELSE sum(CASE WHEN lower(rtrim(type)) IN ('deposit', 'transfer_in') THEN amount END) END AS credits,
         CASE WHEN count(CASE WHEN lower(rtrim(type)) IN ('withdrawal', 'transfer_out') THEN 1 END) = 0 THEN 0
              ELSE sum(CASE WHEN lower(rtrim(type)) IN ('withdrawal', 'transfer_out') THEN amount END) END AS debits
  FROM d GROUP BY account_no, strftime(txn_date, '%Y-%m'))
SELECT account_no, month, CAST(txn_count AS BIGINT) AS txn_count, CAST(credits AS DECIMAL(38,2)) AS credits,
       CAST(debits AS DECIMAL(38,2)) AS debits, CAST(credits - debits AS DECIMAL(38,2)) AS net_flow
FROM g ORDER BY account_no, month
"""

FREEZE_LOW_BALANCE_SQL = """
SELECT account_no, cust_id, type_id, balance,
       CASE WHEN type_id = 1 AND balance < 1000 THEN 'frozen' ELSE status END AS status, opened_at
FROM accounts
"""


def fund_transfer_paths(spark: SparkSession, accounts: DataFrame, requests: DataFrame,
                        as_of: str) -> dict[str, str]:
    """Apply a transfer batch and write the accounts snapshot and the balance audit
    together. Both results are materialised before anything is written, so a
    balance overflow fails the batch with nothing written; a run folder counts as
    complete only once its _COMMITTED marker exists."""
    changes = bank.transfer_changes(accounts, requests).checkpoint(eager=True)
    after = bank.apply_transfers(accounts, requests).checkpoint(eager=True)
    audit = bank.balance_audit(changes, as_of)
    root = run_dir(spark, "fund_transfers")
    paths = {
        "accounts": write_version(after, root, "accounts", 1),
        "changes": write_version(changes, root, "balance_changes", 1),
        "transaction_audit": append_log(audit, root, "transaction_audit", "transfers"),
        "outcomes": write_version(bank.transfer_outcomes(requests), root, "transfer_outcomes", 1),
    }
    spark.createDataFrame([(as_of,)], "as_of string").write.parquet(f"{root}/_COMMITTED")
    return paths


def run_fund_transfers(spark: SparkSession, accounts: DataFrame, requests: DataFrame,
                       as_of: str) -> dict[str, DataFrame]:
    paths = fund_transfer_paths(spark, accounts, requests, as_of)
    return {k: spark.read.parquet(v) for k, v in paths.items()}


def instalment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every loan's repayment schedule, and the loans that have none to a table of
    their own; returns the schedule read back."""
    loans, root = read_table(spark, data_dir, "loans"), run_dir(spark, "instalments")
    write_version(loans.where(~instalments.schedulable()), root, "unschedulable_loans", 1)
    return spark.read.parquet(write_version(instalments.instalment_schedule(loans), root, "schedule", 1))
