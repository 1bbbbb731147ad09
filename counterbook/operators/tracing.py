"""Following money from account to account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterbook.functions import canon
from counterbook.session import shared_dir

_TO = "Transfer to "


def transfers(transactions: DataFrame) -> DataFrame:
    """Distinct ``sender``, ``receiver`` and ``txn_date`` of outgoing transfers in the ledger.

    The receiver is named in the description. Rows without date or sender, or without an
    amount above 0, are no transfers."""
    made = (canon("type") == "transfer_out") & F.col("description").startswith(_TO) & (F.col("amount") > 0)
    return (transactions.where(made & F.col("txn_date").isNotNull() & F.col("account_no").isNotNull())
            .select(F.col("account_no").alias("sender"), F.expr(f"substring(description, {len(_TO) + 1})").alias("receiver"), "txn_date")
            .distinct())


def trace_funds(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accounts that money from frozen accounts may have reached: ``account_no``,
    ``reached_at`` and ``from_account``, which sent it first (the smallest of several).

    All transfers of a frozen account carry such money, and those of another account from
    the moment after it was first reached. Frozen accounts themselves are left out.

    Each round follows the transfers of the accounts that the last one reached, or reached
    earlier than known before, and of these only transfers not followed yet. So every
    transfer is followed once, and there are about as many rounds as transfers in the
    longest chain. Arrivals are combined before they are shuffled, and adaptive execution
    splits the transfers of a very busy sender. Rounds are checkpointed: a lost executor
    costs one of them at most."""
    shared_dir(accounts.sparkSession)
    moved = transfers(transactions).checkpoint()
    frozen = accounts.where((canon("status") == "frozen") & F.col("account_no").isNotNull()).select("account_no").distinct()
    # A frozen account has no date, which sorts before all others, so nothing reaches it earlier.
    arrival = F.struct(F.lit(None).cast("timestamp_ntz").alias("reached_at"), F.lit(None).cast("string").alias("from_account"))
    reached = frozen.select("account_no", arrival.alias("first"), F.lit(None).cast("timestamp_ntz").alias("before"),
                            F.lit(True).alias("new")).checkpoint()
    while not reached.where("new").isEmpty():
        senders = reached.where("new").select(F.col("account_no").alias("sender"), F.col("first.reached_at").alias("since"), "before")
        followed = moved.join(senders, "sender").where("(since IS NULL OR txn_date > since) AND (before IS NULL OR txn_date <= before)")
        arrivals = followed.select(F.col("receiver").alias("account_no"), F.struct(F.col("txn_date").alias("reached_at"), F.col("sender").alias("from_account")).alias("first"),
                                   F.lit(None).cast("timestamp_ntz").alias("before"), F.lit(False).alias("known"))
        known = reached.select("account_no", "first", F.col("first.reached_at").alias("before"), F.lit(True).alias("known"))
        reached = (known.unionByName(arrivals).groupBy("account_no")
                   .agg(F.min("first").alias("first"), F.max("before").alias("before"), F.max("known").alias("known"))
                   .select("account_no", "first", "before", (~F.col("known") | F.coalesce(F.col("first.reached_at") < F.col("before"), F.lit(False))).alias("new"))
                   .checkpoint())
    return reached.where("first.reached_at IS NOT NULL").select("account_no", "first.reached_at", "first.from_account")
