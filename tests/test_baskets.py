"""Companions equal those of counting all pairs of every order."""

import random
from collections import Counter
from itertools import permutations

from counterbook.operators.baskets import bought_together
from counterbook.plans import inventory
from sqlcheck import assert_same, duck


def plain(lines):
    orders = {}
    for order, product in lines:
        if order is not None and product is not None:
            orders.setdefault(order, set()).add(product)
    pairs = Counter(p for held in orders.values() for p in permutations(held, 2))
    sold = Counter(p for held in orders.values() for p in held)
    found = []
    for product in sold:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == product)[:3]
        found += [(product, b, i + 1, -n, sold[product]) for i, (n, b) in enumerate(best)]
    return sorted(found)


def test_ties_repeats_and_one_very_large_order(spark):
    # made-up sales lines; order 0 has 150 products, far more than a slice holds
    draw = random.Random(4)
    lines = [(draw.randrange(1, 300), draw.choice([1, 2, draw.randrange(150)])) for _ in range(1500)]
    lines += [(0, p) for p in range(150)] + lines[:50] + [(None, 1), (5, None), (None, None), (999, 149)]
    df = spark.createDataFrame([(*line, 0) for line in lines], "so_id bigint, product_id bigint, slice int")
    assert sorted(map(tuple, bought_together(df, slice_products=20).collect())) == plain(lines)
    assert sorted(map(tuple, bought_together(df).collect())) == plain(lines)
    assert bought_together(df.limit(0)).count() == 0


def test_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(inventory.bought_together(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), inventory.BOUGHT_TOGETHER_SQL)
