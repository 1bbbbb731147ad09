"""Repayment schedules of loans."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 10_000
CENTS = "decimal(14,2)"


def schedulable() -> Column:
    """Whether a loan can be repaid by its instalments: complete terms, and an instalment
    above the first month's interest."""
    first_interest = F.round(F.col("principal") * F.col("interest_rate") / 1200, 2)
    return F.coalesce((F.col("principal") > 0) & (F.col("tenure_months") > 0) & (F.col("interest_rate") >= 0)
                      & F.col("disbursed_on").isNotNull() & (F.col("emi_amount") > first_interest), F.lit(False))


def instalment_cents(principal: int, rate: int, months: int, amount: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Number, amount, interest, principal part and remaining balance of each instalment,
    in cents; ``rate`` is the yearly interest in hundredths of a percent. Interest is
    rounded half up. The last instalment pays whatever is left."""
    balance, k = principal, 0
    while balance > 0:
        k += 1
        interest = (2 * balance * rate + 120_000) // 240_000
        paid = balance + interest if k == months or amount >= balance + interest else amount
        balance -= paid - interest
        yield k, paid, interest, paid - interest, balance


def instalment_schedule(loans: DataFrame) -> DataFrame:
    """One row per instalment of every loan that can be scheduled, due monthly from the
    disbursement date (on the last day of a month that is too short)."""
    terms = loans.where(schedulable()).select(
        "loan_id", "disbursed_on", "tenure_months",
        *[(F.col(c) * 100).cast("bigint").alias(c) for c in ("principal", "interest_rate", "emi_amount")])
    names = ["loan_id", "disbursed_on", "instalment_no", "amount", "interest", "principal_part", "balance_after"]
    kinds = [pa.int64(), pa.date32(), pa.int32(), *[pa.int64()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

        for loan in (row for b in batches for row in b.to_pylist()):
            for part in instalment_cents(loan["principal"], loan["interest_rate"], loan["tenure_months"], loan["emi_amount"]):
                rows.append((loan["loan_id"], loan["disbursed_on"], *part))
                if len(rows) == ROWS:
                    yield batch()
                    rows.clear()
        if rows:
            yield batch()

    parts = terms.mapInArrow(run, "loan_id bigint, disbursed_on date, instalment_no int, amount bigint, "
                                  "interest bigint, principal_part bigint, balance_after bigint")
    return parts.select("loan_id", "instalment_no", F.add_months("disbursed_on", F.col("instalment_no")).alias("due_date"),
                        *[(F.col(c).cast("decimal(20,0)") / 100).cast(CENTS).alias(c) for c in names[3:]])
