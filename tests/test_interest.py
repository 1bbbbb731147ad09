"""Interest equals that of walking through the days one at a time, and is posted once."""

import random
import tempfile
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from counterbook.operators import interest
from counterbook.plans import bank
from counterbook.sources.schemas import ACCOUNTS, TRANSACTIONS
from sqlcheck import assert_same, duck

FIRST, LAST = date(2026, 10, 1), date(2026, 12, 31)


def test_equals_walking_through_the_days(spark):
    # made-up accounts and movements, some outside the quarter and some delivered twice
    draw = random.Random(12)
    accounts = [(f"A{i}", 1, draw.choice([1, 2, 3, 9]), draw.choice([None, Decimal(draw.randint(-5000, 90_000)) / 7]),
                 draw.choice(["active", "Closed ", None, "frozen"]), None) for i in range(90)]
    accounts = [(*a[:3], a[3] and round(a[3], 2), *a[4:]) for a in accounts]
    rates = {1: Decimal("3.65"), 2: Decimal("0.07"), 3: Decimal(0)}
    kinds = ["deposit", "Withdrawal ", "transfer_in", "transfer_out", "interest", "fee", None]
    ledger = [(f"T{i}", f"A{draw.randrange(92)}", draw.choice(kinds), draw.choice([None, Decimal(draw.randint(1, 900_000)) / 100]), None, None,
               draw.choice([None, datetime(2026, 9, 20) + timedelta(minutes=draw.randrange(120 * 1440))])) for i in range(1500)]
    want = []
    for no, _, kind, balance, status, _ in accounts:
        if balance is not None and rates.get(kind) and (status or "").strip().lower() != "closed":
            total, day = Decimal(0), LAST
            while day >= FIRST:
                later = [(k.strip().lower(), n) for _, a, k, n, _, _, at in ledger if a == no and k and n and at and day < at.date() <= LAST]
                total += max(Decimal(0), balance - sum(n if k in ("deposit", "transfer_in", "interest") else -n for k, n in later if k != "fee"))
                day -= timedelta(days=1)
            earned = (total * rates[kind] / 36500).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if earned:
                want.append((no, earned, balance + earned))
    tables = (spark.createDataFrame(accounts, ACCOUNTS.schema),
              spark.createDataFrame([*rates.items()], "type_id bigint, interest_rate decimal(5,2)"),
              spark.createDataFrame(ledger + ledger[:200], TRANSACTIONS.schema))
    assert sorted(map(tuple, interest.daily_interest(*tables, FIRST, LAST).collect())) == sorted(want) and len(want) > 9

    root = tempfile.mkdtemp(prefix="interest-")
    for _ in range(2):
        interest.post_interest(spark, root, *tables, FIRST, LAST)
    assert sorted((r.account_no, r.amount, r.balance_after) for r in interest.read_postings(spark, root).collect()) == sorted(want)
    after = {r.account_no: r.balance for r in interest.read_accounts(spark, root).collect()}
    assert after == {a[0]: a[3] for a in accounts} | {no: balance for no, _, balance in want}


def test_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(bank.quarterly_interest(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), bank.QUARTERLY_INTEREST_SQL)
