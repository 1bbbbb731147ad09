"""However requests arrive, the outcome is that of serving them one at a time."""

import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from counterbook.streaming.orders import REQUEST, order_outcomes, place_arriving_orders
from counterbook.streaming.store import Store

PRODUCTS = {1: 40, 2: 7, 3: 0, 4: None, 5: 300}
CUSTOMERS = {10, 11}


def made_up_requests(n=150, seed=3):
    draw = random.Random(seed)
    return [(i + 1, draw.choice([10, 11, 11, 12, None]) if i % 5 == 0 else 10, draw.choice([1, 1, 1, 2, 3, 4, 5, 6, None]),
             draw.choice([None, 0, -2]) if i % 11 == 0 else draw.randint(1, 9)) for i in range(n)]


def plain(requests, order=500):
    stock, out = dict(PRODUCTS), []
    for seq, customer, product, quantity in requests:
        placed = 0
        if customer not in CUSTOMERS or quantity is None:
            message = "ERROR: Invalid request"
        elif stock.get(product) is None:
            message = "ERROR: Product not found"
        elif stock[product] < quantity:
            message = "ERROR: Not enough stock"
        else:
            stock[product] -= quantity
            order += 1
            placed, message = order, "SUCCESS: Order placed"
        out.append((seq, product, quantity, placed, message, stock.get(product)))
    return out


class Shop:
    def __init__(self, spark):
        self.spark, self.root = spark, tempfile.mkdtemp(prefix="orders-")
        self.customers = spark.createDataFrame([(c,) for c in CUSTOMERS], "customer_id bigint")
        self.products = spark.createDataFrame([(p, f"p{p}", Decimal("2.50"), s) for p, s in PRODUCTS.items()],
                                              "product_id bigint, name string, price decimal(10,2), stock_qty int")

    def arrive(self, requests):
        self.spark.createDataFrame(requests, REQUEST).coalesce(1).write.mode("append").parquet(f"{self.root}/in")
        self.run()

    def run(self):
        place_arriving_orders(self.spark, f"{self.root}/in", self.customers, self.products, 500, f"{self.root}/out",
                              f"{self.root}/ck", "2027-01-01 00:00:00")

    def outcomes(self):
        return sorted(map(tuple, order_outcomes(self.spark, f"{self.root}/out").collect()))


def test_arrivals_and_repetitions(spark):
    requests, shop = made_up_requests(), Shop(spark)
    shop.arrive(requests[:60])
    assert shop.outcomes() == plain(requests[:60])
    shop.arrive(requests[40:61])  # all but the last are known
    shop.arrive(requests[61:] + requests[61:90])
    shop.run()
    assert shop.outcomes() == plain(requests)
    placed = {o[3] for o in plain(requests)} - {0}
    for table in ("orders", "order_items"):
        got = Store(spark, f"{shop.root}/out").read(table, spark.createDataFrame([], "order_id bigint").schema)
        assert sorted(r.order_id for r in got.collect()) == sorted(placed)


def test_a_stop_before_the_commit(spark, monkeypatch):
    requests, shop = made_up_requests(60, seed=8), Shop(spark)
    shop.arrive(requests[:30])

    def stop(self, *changes, **facts):
        raise InterruptedError("stopped for the test")
    monkeypatch.setattr(Store, "commit", stop)
    with pytest.raises(StreamingQueryException):
        shop.arrive(requests[30:])
    monkeypatch.undo()
    assert shop.outcomes() == plain(requests[:30])
    shop.run()
    assert shop.outcomes() == plain(requests)
