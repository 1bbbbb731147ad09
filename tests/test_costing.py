"""Costs equal those of taking units from a queue one at a time."""

import random
from collections import defaultdict, deque
from datetime import datetime
from decimal import Decimal

from counterbook.operators.costing import first_in_first_out
from counterbook.plans import inventory
from sqlcheck import assert_same, duck


def test_equals_a_queue_of_single_units(spark):
    # made-up purchases and sales; product 1 has most of both
    draw = random.Random(11)
    dates = [None, *(datetime(2025, 1, d) for d in range(1, 9))]
    bought = [(i, draw.choice(dates), draw.choice(["sent", "Received ", "draft", None])) for i in range(60)]
    sold = [(i, draw.choice(dates), draw.choice(["fulfilled", "FULFILLED", "pending"])) for i in range(200)]
    receipts = [(i, draw.randrange(62), draw.choice([1, 1, 2, 3, None]), draw.choice([0, None, 1, 40, 300]), draw.choice([None, Decimal("1.25"), Decimal(i)]))
                for i in range(250)]
    lines = [(i, draw.randrange(203), draw.choice([1, 1, 1, 2, 4, None]), draw.choice([None, -1, 0, 3, 17, 60])) for i in range(600)]

    def order(orders, wanted):
        return {i: (d is not None, d or 0) for i, d, s in orders if s and s.strip().lower() in wanted}
    known, queue = order(bought, ("sent", "received")), defaultdict(deque)
    for i, po, product, n, cost in sorted((r for r in receipts if r[1] in known), key=lambda r: (*map(str, known[r[1]]), r[0])):
        if product and n and cost is not None:
            queue[product].extend([cost] * n)
    known, want = order(sold, ("fulfilled",)), []
    for i, so, product, n in sorted((r for r in lines if r[1] in known), key=lambda r: (*map(str, known[r[1]]), r[0])):
        if product and n and n > 0:
            costs = [queue[product].popleft() for _ in range(min(n, len(queue[product])))]
            want.append((i, product, n, len(costs), sum(costs, Decimal(0))))

    got = first_in_first_out(
        spark.createDataFrame(lines, "so_item_id bigint, so_id bigint, product_id bigint, quantity int"),
        spark.createDataFrame(sold, "so_id bigint, order_date timestamp_ntz, status string"),
        spark.createDataFrame(receipts, "po_item_id bigint, po_id bigint, product_id bigint, received_qty int, unit_cost decimal(10,2)"),
        spark.createDataFrame(bought, "po_id bigint, order_date timestamp_ntz, status string"), block_units=50)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert any(w[3] < w[2] for w in want) and any(w[3] for w in want)


def test_equals_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        assert_same(inventory.fifo_costs(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), inventory.FIFO_COSTS_SQL)
