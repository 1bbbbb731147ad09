"""Customers of one person are found as by joining sets one link after the other."""

import random

from counterbook.operators.identities import customer_identities
from counterbook.plans import bank
from sqlcheck import assert_same, duck

SCHEMA = "cust_id bigint, pan_number string, email string, root string"


def plain(rows):
    root = {r[0]: r[0] for r in rows if r[0] is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    first = {}
    for i, *values in rows:
        for column, v in enumerate(values):
            if i is not None and v and v.strip():
                a, b = find(i), find(first.setdefault((column, v.rstrip(" ").lower()), i))
                root[max(a, b)] = min(a, b)
    people = [None if r[0] is None else find(r[0]) for r in rows]
    return sorted(((r[0], p, 1 if p is None else people.count(p)) for r, p in zip(rows, people)), key=str)


def check(spark, rows):
    got = customer_identities(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


def test_long_chains_and_common_values(spark):
    # made-up customers
    draw = random.Random(2)
    ids = draw.sample(range(10**12), 3000)
    chain = [(i, f"pan{n // 2}", f"mail{(n + 1) // 2}@x") for n, i in enumerate(ids[:700])]  # each linked to the next only
    common = [(i, "SHARED " if n % 2 else "shared", None) for n, i in enumerate(ids[700:2000])]
    loose = [(i, draw.choice([None, "", "  ", f"p{draw.randrange(900)}"]), draw.choice([None, f"P{draw.randrange(900)}"])) for i in ids[2000:]]
    rows = chain + common + loose + [(None, "shared", None), (None, None, None), loose[0]]
    draw.shuffle(rows)
    check(spark, rows)


def test_no_links_and_no_rows(spark):
    check(spark, [(1, "a", "b"), (2, "b", "a"), (3, None, None)])
    check(spark, [])


def test_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(bank.customer_identities(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), bank.CUSTOMER_IDENTITIES_SQL)
