"""Shop and hospital jobs on small made-up rows covering their easy-to-miss rules."""

import datetime as dt
from decimal import Decimal as D

from counterbook.operators import ecommerce as shop

AS_OF = "2027-01-01 00:00:00"
DAY = dt.datetime(2024, 5, 1)

CUSTOMERS = "customer_id long, full_name string, email string"
ORDERS = "order_id long, customer_id long, order_date timestamp_ntz, status string, total_amount decimal(10,2)"
PAYMENTS = "payment_id long, order_id long, amount decimal(10,2), status string, paid_at timestamp_ntz"
PRODUCTS = "product_id long, name string, category_id int, price decimal(10,2), stock_qty int"


def test_spending_counts_each_payment(spark):
    # an order of 600 with a failed and a completed payment: two pairs, 1200, 'failed'
    c = spark.createDataFrame([(1, "A", "a@x")], CUSTOMERS)
    o = spark.createDataFrame([(10, 1, DAY, "delivered", D("600.00")), (11, 1, DAY, "pending", D("5.00"))], ORDERS)
    p = spark.createDataFrame([(1, 10, D("600.00"), "failed", None), (2, 10, D("600.00"), "completed", DAY)],
                              PAYMENTS)
    rows = shop.customer_spending(c, o, p, 1000).collect()
    assert [(r.total_orders, r.total_spent, r.payment_status) for r in rows] == [(2, D("1200.00"), "failed")]


def test_ratings_truncate_and_count_null_ratings(spark):
    products = spark.createDataFrame([(1, "P", 1, D("1.00"), 5), (2, "Q", 1, D("1.00"), 5)], PRODUCTS)
    cats = spark.createDataFrame([(1, "C")], "category_id int, name string")
    reviews = spark.createDataFrame([(1, 4), (1, 5), (1, None)], "product_id long, rating int")
    got = {r.product_name: (r.avg_rating, r.total_reviews) for r in shop.product_ratings(products, cats, reviews).collect()}
    assert got == {"P": (4, 3), "Q": (None, 0)}


def test_top_customers_keep_ties_and_skip_unknown_status(spark):
    c = spark.createDataFrame([(i, f"C{i}", None) for i in range(1, 6)], CUSTOMERS)
    spends = [(1, "9"), (2, "8"), (3, "7"), (4, "7")]
    o = spark.createDataFrame([(i, cid, DAY, "shipped", D(v)) for i, (cid, v) in enumerate(spends)]
                              + [(99, 5, DAY, None, D("100"))], ORDERS)
    got = sorted((r.customer_id, r.rnk) for r in shop.top_customers(c, o, 3).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 3)]


def test_above_average_compares_single_orders(spark):
    # A has three orders of 10, B one of 20: the mean is 12.5, so only B
    c = spark.createDataFrame([(1, "A", None), (2, "B", None)], CUSTOMERS)
    o = spark.createDataFrame([(1, 1, DAY, "x", D(10)), (2, 1, DAY, "x", D(10)), (3, 1, DAY, "x", D(10)),
                               (4, 2, DAY, "x", D(20))], ORDERS)
    assert [r.full_name for r in shop.above_average_spenders(c, o).collect()] == ["B"]


def test_purge_keeps_referenced_and_recent(spark):
    as_of = "2024-03-01 00:00:00"
    o = spark.createDataFrame([
        (1, 1, dt.datetime(2024, 1, 31), "cancelled", D(1)),   # exactly 30 days old: kept
        (2, 1, dt.datetime(2024, 1, 1), "cancelled", D(1)),    # old, has a line: blocked
        (3, 1, dt.datetime(2024, 1, 1), "Cancelled ", D(1)),   # old, no children: deleted
        (4, 1, None, "cancelled", D(1)),                        # unknown date: kept
    ], ORDERS)
    lines = spark.createDataFrame([(2, 7, 1, D(1))], "order_id long, product_id long, quantity int, unit_price decimal(10,2)")
    pay = spark.createDataFrame([], PAYMENTS)
    keep, blocked = shop.purge_cancelled(o, lines, pay, as_of, 30)
    assert sorted(r.order_id for r in keep.collect()) == [1, 2, 4]
    assert [(r.order_id, r.lines, r.has_payment) for r in blocked.collect()] == [(2, 1, False)]


def test_place_orders_rules(spark):
    c = spark.createDataFrame([(1, "A", None)], CUSTOMERS)
    p = spark.createDataFrame([(1, "P", 1, D("2.50"), 10), (2, "Q", 1, D("1.00"), None)], PRODUCTS)
    o = spark.createDataFrame([(40, 1, DAY, "x", D(1))], ORDERS)
    reqs = spark.createDataFrame([(1, 1, 1, 7), (2, 1, 1, 5), (3, 1, 1, 3), (4, 9, 1, 1), (5, 1, 2, 1),
                                  (6, 1, 3, 1), (7, 1, 1, None), (8, 1, 1, 0)],
                                 "seq long, customer_id long, product_id long, quantity int")
    res = shop.place_orders(reqs, c, p, o, AS_OF)
    got = {r.seq: (r.order_id, r.message) for r in res.outcomes.collect()}
    assert got == {1: (41, "SUCCESS: Order placed"), 2: (0, "ERROR: Not enough stock"),
                   3: (42, "SUCCESS: Order placed"), 4: (0, "ERROR: Invalid request"),
                   5: (0, "ERROR: Product not found"), 6: (0, "ERROR: Product not found"),
                   7: (0, "ERROR: Invalid request"), 8: (43, "SUCCESS: Order placed")}
    assert {r.product_id: r.stock_qty for r in res.products.collect()} == {1: 0, 2: None}
    assert [(r.audit_id, r.old_stock, r.new_stock, r.action_type) for r in res.stock_audit.orderBy("audit_id").collect()] \
        == [(1, 10, 3, "STOCK_REDUCED"), (2, 3, 0, "STOCK_REDUCED")]
    assert [r.total_amount for r in res.new_orders.orderBy("order_id").collect()] == [D("17.50"), D("7.50"), D("0.00")]


def _hospital(spark):
    patients = spark.createDataFrame([(1, "P1", "+911", "O+"), (2, "P2", "+912", "A+"), (3, "P3", "+913", "B+")],
                                     "patient_id long, full_name string, phone string, blood_group string")
    appts = spark.createDataFrame([(1, 1, DAY, "scheduled"), (2, 1, DAY, "completed"), (3, 2, DAY, "Scheduled")],
                                  "appt_id long, patient_id long, appt_date timestamp_ntz, status string")
    labs = spark.createDataFrame([(1, 1, D("100.00")), (2, 1, D("50.00")), (3, 1, D("50.00")), (3, 1, D("50.00"))],
                                 "test_id long, patient_id long, cost decimal(10,2)")
    bills = spark.createDataFrame([(7, 1, 1, D("100.00"), "unpaid")],
                                  "bill_id long, patient_id long, appt_id long, total_amount decimal(10,2), "
                                  "payment_status string")
    return patients, appts, labs, bills
