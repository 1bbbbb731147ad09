"""Traced money is found as by going through all transfers in order of time."""

import random
from datetime import datetime, timedelta

from counterbook.operators.tracing import trace_funds
from counterbook.plans import bank
from sqlcheck import assert_same, duck

START = datetime(2026, 1, 1)


def plain(frozen, moves):
    reached = {}
    for at in sorted({m[2] for m in moves}):
        # Money that arrives at a moment can only leave later.
        now = [(a, b) for a, b, t in moves if t == at and (a in frozen or a in reached)]
        for a, b in sorted(now):
            if b not in frozen:
                reached.setdefault(b, (at, a))
    return sorted((b, *found) for b, found in reached.items())


def check(spark, frozen, moves, extra=()):
    # made-up accounts and transfers
    accounts = spark.createDataFrame([(a, "FROZEN ", 1) for a in frozen] * 2 + [("calm", "active", 1), (None, "frozen", 1)],
                                     "account_no string, status string, sender int")
    rows = [(a, "transfer_out", 5.0, f"Transfer to {b}", START + timedelta(hours=t)) for a, b, t in moves]
    ledger = spark.createDataFrame([*rows, *extra], "account_no string, type string, amount double, description string, txn_date timestamp_ntz")
    want = [(b, START + timedelta(hours=t), a) for b, t, a in plain(set(frozen), moves)]
    assert sorted(map(tuple, trace_funds(accounts, ledger).collect())) == want


def test_random_transfers_with_ties_and_loops(spark):
    draw = random.Random(5)
    names = [f"a{i}" for i in range(60)]
    moves = [(draw.choice(names), draw.choice(names), draw.randrange(40)) for _ in range(150)]
    check(spark, names[:3], moves + moves[:20])


def test_an_earlier_arrival_by_a_longer_way(spark):
    check(spark, ["f"], [("f", "z", 50), ("f", "a", 1), ("a", "b", 2), ("b", "z", 3), ("z", "y", 10), ("z", "x", 3), ("z", "w", 60), ("y", "f", 70)])


def test_rows_that_are_no_transfers(spark):
    extra = [("f", "transfer_out", 0.0, "Transfer to b", START), ("f", "transfer_out", None, "Transfer to b", START), ("f", "deposit", 1.0, "Transfer to b", START),
             ("f", "transfer_out", 1.0, None, START), ("f", "transfer_out", 1.0, "Transfer to b", None), (None, "transfer_out", 1.0, "Transfer to b", START)]
    check(spark, ["f"], [("f", "a", 3)], extra)
    check(spark, [], [("f", "a", 3)])
    check(spark, ["f"], [])


def test_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(bank.traced_funds(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), bank.TRACED_FUNDS_SQL)
