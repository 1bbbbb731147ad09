"""Sales-order fulfilment and the allocation fold equal a one-request-at-a-time loop."""

import random

import pytest
from seqmodel import allocate, fulfil

from counterbook.operators.allocation import allocate_in_sequence
from counterbook.operators.inventory import fulfil_pending_orders
from counterbook.sources.schemas import PRODUCTS_INV, SALES_ORDERS, SO_ITEMS

AS_OF = "2027-01-01 00:00:00"


def _run(spark, products, orders, items):
    p = spark.createDataFrame(
        [(pid, f"SKU-{pid}", None, 1, "pc", None, None, s, lvl, 500) for pid, (s, lvl) in products.items()],
        PRODUCTS_INV.schema)
    o = spark.createDataFrame([(so, None, None, st, None) for so, st in orders.items()], SALES_ORDERS.schema)
    i = spark.createDataFrame([(a, b, c, d, None) for a, b, c, d in items], SO_ITEMS.schema)
    return fulfil_pending_orders(p, o, i, AS_OF)


def _check(spark, products, orders, items):
    f = _run(spark, products, orders, items)
    outcomes, stock, movements, alerts = fulfil(products, orders, items)
    assert {r.so_id: (r.status, r.message) for r in f.outcomes.collect()} == outcomes
    assert {r.product_id: r.stock_qty for r in f.products.collect()} == stock
    got_moves = sorted((r.movement_id, r.product_id, r.quantity, r.reference_id) for r in f.movements.collect())
    assert got_moves == movements
    got_alerts = sorted((r.reorder_id, r.product_id, r.stock_at_trigger, r.reorder_qty) for r in f.alerts.collect())
    assert got_alerts == alerts
    status = {r.so_id: r.status for r in f.sales_orders.collect()}
    for so, st in orders.items():
        assert status[so] == (outcomes[so][0] if so in outcomes else st)


def test_rejected_request_uses_no_stock(spark):
    # stock 10; lines of 7, 5 and 3 are accepted, rejected, accepted
    _check(spark, {1: (10, 2)}, {1: "pending"}, [(1, 1, 1, 7), (2, 1, 1, 5), (3, 1, 1, 3)])


def test_edge_lines(spark):
    products = {1: (12, 10), 2: (None, 5), 3: (-1, 0), 4: (5, 1)}
    orders = {1: "Pending ", 2: "pending", 3: "fulfilled", 4: "pending", 5: None, 6: "PENDING"}
    items = [
        (1, 1, 1, 2), (2, 1, 1, 2), (3, 1, 1, 2), (4, 2, 1, -7), (5, 2, 1, 6),  # crosses the level twice
        (6, 2, 2, 4), (7, 2, 3, 0), (8, 2, None, 1), (9, 2, 99, 1),             # unknown stock, short lines
        (10, 3, 1, 1),                                                           # not pending
        (11, 6, 4, None), (12, 6, 4, 100),                                       # unknown quantity
    ]
    _check(spark, products, orders, items)


def test_many_short_lines_cut_message(spark):
    items = [(i, 1, 100000 + i, 1) for i in range(1, 30)]
    _check(spark, {1: (1, 0)}, {1: "pending"}, items)


def test_random_batches(spark):
    rnd = random.Random(7)
    products = {p: (rnd.choice([None, -2, 0, 5, 20, 60]), rnd.choice([None, 3, 10])) for p in range(1, 9)}
    orders = {so: rnd.choice(["pending", "pending", "Pending ", "fulfilled", None]) for so in range(1, 40)}
    items = [(i, rnd.randint(1, 45), rnd.choice([None, 99] + list(range(1, 9)) * 3),
              rnd.choice([None, -3, 0] + list(range(1, 12)) * 4)) for i in range(1, 300)]
    _check(spark, products, orders, items)


@pytest.mark.parametrize("block_rows", [1, 7, 60, 1 << 16])
def test_allocation_does_not_depend_on_blocks(spark, block_rows):
    rnd = random.Random(block_rows)
    stock = {0: None, 1: -1, 2: 0, 3: 15, 4: 40, 5: 300, 6: 200}
    # products 5 and 6 are hot: both are restocked now and then, and 6 has an unknown quantity late on
    reqs = [(seq, k, rnd.choice([-20, 0, 1, 2, 3, 7, 12, 30]) if k > 4 else rnd.choice([None, -2, 0, 1, 3, 7, 12]))
            for seq in range(1, 400) for k in [rnd.choice([5, 6]) if seq % 3 else rnd.randint(0, 4)]]
    reqs.append((400, 6, None))
    reqs += [(seq, 6, 1000) for seq in range(401, 410)]
    df = allocate_in_sequence(
        spark.createDataFrame(reqs + [(410, 77, 1), (411, None, 1)], "seq long, k long, q long"),
        spark.createDataFrame(list(stock.items()), "k long, s long"), "k", "seq", "q", "s", block_rows)
    want, _ = allocate(stock, reqs)
    got = {r.seq: (r.accepted, r.stock_before, r.stock_after) for r in df.collect()}
    assert got == want | {410: (False, None, None), 411: (False, None, None)}  # no such products


def test_fulfilment_on_tables(spark, data_root):
    from counterbook.sources.tables import read_table
    d = f"{data_root}/sf0.01"
    p, o, i = (read_table(spark, d, n) for n in ("products_inv", "sales_orders", "so_items"))
    products = {r.product_id: (r.stock_qty, r.reorder_level) for r in p.collect()}
    orders = {r.so_id: r.status for r in o.collect()}
    items = [(r.so_item_id, r.so_id, r.product_id, r.quantity) for r in i.collect()]
    outcomes, stock, movements, alerts = fulfil(products, orders, items)
    f = fulfil_pending_orders(p, o, i, AS_OF)
    assert {r.so_id: (r.status, r.message) for r in f.outcomes.collect()} == outcomes
    assert {r.product_id: r.stock_qty for r in f.products.collect()} == stock
    assert sorted((r.movement_id, r.product_id, r.quantity, r.reference_id) for r in f.movements.collect()) == movements
    assert sorted((r.reorder_id, r.product_id, r.stock_at_trigger, r.reorder_qty) for r in f.alerts.collect()) == alerts
