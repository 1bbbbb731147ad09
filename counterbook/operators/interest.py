"""Interest on the balance of every day, as the ledger implies it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from counterbook.functions import canon
from counterbook.operators.bank import CREDIT_TYPES, DEBIT_TYPES, MONEY, distinct_ledger
from counterbook.sources.schemas import ACCOUNTS, TRANSACTIONS
from counterbook.sources.tables import conform
from counterbook.streaming.store import Store

WHOLE = DecimalType(38, 0)
ADDING = [*CREDIT_TYPES, "interest"]


def daily_interest(accounts: DataFrame, account_types: DataFrame, transactions: DataFrame, first: date, last: date) -> DataFrame:
    """``account_no``, ``interest`` earned from ``first`` to ``last``, and ``balance_after`` it.

    ``balance`` is that at the end of ``last``. Earlier closing balances follow by undoing the
    movements after them; a negative one earns nothing. Closed accounts, those without a
    balance and types without a positive rate earn none. Movements are summed up per day
    first, so an account with very many of them has one row a day. The result is rounded
    once, half away from zero, to cents."""
    signed = (F.when(canon("type").isin(ADDING), F.col("amount")).when(canon("type").isin(list(DEBIT_TYPES)), -F.col("amount")))
    day = F.to_date("txn_date")
    moved = (distinct_ledger(transactions).where((day > F.lit(first)) & (day <= F.lit(last)))
             .groupBy("account_no", day.alias("day")).agg(F.sum(signed).alias("net")))
    rates = account_types.where("interest_rate > 0").select("type_id", "interest_rate")
    earning = (accounts.where(F.col("balance").isNotNull() & ~F.coalesce(canon("status") == "closed", F.lit(False)))
               .join(rates, "type_id").select("account_no", "balance", "interest_rate"))
    days = earning.select("account_no", F.lit(first).alias("day"), F.lit(0).cast(MONEY).alias("net")).unionByName(moved)
    order = Window.partitionBy("account_no").orderBy("day")
    until = F.coalesce(F.lead("day").over(order), F.lit(last + timedelta(days=1)))
    undone = F.coalesce(F.sum("net").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    stretches = days.select("account_no", F.datediff(until, "day").alias("days"), undone.alias("undone"))
    cents = F.greatest((F.col("balance") - F.col("undone")) * 100, F.lit(0)).cast(WHOLE) * F.col("days")
    earned = (stretches.join(earning, "account_no").groupBy("account_no", "balance", "interest_rate").agg(F.sum(cents).cast("decimal(30,0)").alias("cents")))
    parts, of = F.col("cents") * (F.col("interest_rate") * 100).cast("decimal(7,0)"), 365 * 100 * 100  # a rate is in percent a year
    interest = (F.call_function("div", parts * 2 + of, F.lit(2 * of).cast(WHOLE)).cast(WHOLE) / 100).cast(MONEY)
    return (earned.select("account_no", "balance", interest.alias("interest")).where("interest > 0")
            .select("account_no", "interest", (F.col("balance") + F.col("interest")).cast(MONEY).alias("balance_after")))


def post_interest(spark: SparkSession, root: str, accounts: DataFrame, account_types: DataFrame, transactions: DataFrame,
                  first: date, last: date) -> None:
    """Post the interest from ``first`` to ``last`` to the store under ``root``: the next ``accounts``
    snapshot and one row per account in ``postings``, ledger rows of type 'interest'.

    Both appear together, with the last day posted, so a run that is repeated, or begins
    again after a stop, posts nothing twice."""
    store = Store(spark, root)
    if store.facts.get("posted", "") >= last.isoformat():
        return
    earned = daily_interest(accounts, account_types, transactions, first, last).checkpoint(eager=True)
    postings = earned.select(
        F.concat(F.lit(f"INT{last:%Y%m%d}-"), "account_no").alias("txn_id"), "account_no", F.lit("interest").alias("type"),
        F.col("interest").alias("amount"), "balance_after", F.lit(f"Interest {first} to {last}").alias("description"),
        F.lit(last + timedelta(days=1)).cast("timestamp_ntz").alias("txn_date"))
    after = (accounts.join(earned.select("account_no", "balance_after"), "account_no", "left")
             .withColumn("balance", F.coalesce("balance_after", "balance")))
    store.commit(store.append("postings", conform(postings, TRANSACTIONS), "account_no"),
                 store.write("accounts", conform(after, ACCOUNTS).withColumn("bucket", store.bucket("account_no")), "account_no", range(store.buckets)),
                 posted=last.isoformat())


def read_postings(spark: SparkSession, root: str) -> DataFrame:
    """All interest posted so far, as ledger rows."""
    return Store(spark, root).read("postings", TRANSACTIONS.schema).drop("bucket")


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The accounts after the last posting."""
    return Store(spark, root).read("accounts", ACCOUNTS.schema).drop("bucket")
