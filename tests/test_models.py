"""Forecast equals a brute-force zero-filled least-squares fit; the default model
separates held-out loans on made-up data with a planted signal."""

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from counterbook.operators.forecast import demand_forecast
from counterbook.operators.scoring import fit_default_model, loan_features
from counterbook.sources.schemas import ACCOUNTS, BANK_CUSTOMERS, LOANS, PRODUCTS_INV, SALES_ORDERS, SO_ITEMS, TRANSACTIONS

AS_OF = "2027-01-01 00:00:00"


def test_forecast_matches_least_squares(spark):
    rnd = random.Random(3)
    orders, items, sid, iid = [], [], 0, 0
    history = {}
    for pid in (1, 2, 3):
        for m in range(2024 * 12, 2026 * 12 + 12):
            if rnd.random() < 0.4:
                continue  # a month without sales counts as zero
            sid += 1
            y, mo = divmod(m, 12)
            orders.append((sid, None, dt.datetime(y, mo + 1, 15), rnd.choice(["fulfilled", "pending"]), None))
            q = rnd.randint(1, 9) + pid * (m - 2024 * 12) // 6
            iid += 1
            items.append((iid, sid, pid, q, D("1.00")))
            history.setdefault(pid, {})[m] = history.get(pid, {}).get(m, 0) + q
    # a cancelled order and a line of an unknown product add nothing
    orders.append((sid + 1, None, dt.datetime(2026, 5, 1), "cancelled", None))
    items += [(iid + 1, sid + 1, 1, 500, D("1.00")), (iid + 2, 1, None, 7, D("1.00"))]
    products = spark.createDataFrame([(p, f"S{p}", None, 1, None, None, None, 0, 0, 0) for p in (1, 2, 3)],
                                     PRODUCTS_INV.schema)
    got = {r.product_id: r for r in demand_forecast(
        products, spark.createDataFrame(items, SO_ITEMS.schema),
        spark.createDataFrame(orders, SALES_ORDERS.schema), AS_OF).collect()}
    target = 2027 * 12
    for pid, h in history.items():
        m0 = min(h)
        xs = np.arange(target - m0)
        ys = np.array([h.get(m0 + x, 0) for x in xs], dtype=float)
        slope, intercept = np.polyfit(xs, ys, 1)
        assert abs(got[pid].trend_per_month - slope) < 1e-6
        assert abs(got[pid].forecast_units - max(0.0, intercept + slope * len(xs))) < 1e-6


def test_default_model_separates_held_out_loans(spark):
    # made-up borrowers: high rates and many withdrawals default
    rnd = random.Random(11)
    customers, accounts, loans, ledger = [], [], [], []
    for c in range(1, 801):
        risky = rnd.random() < 0.4
        customers.append((c, f"name {c}", None, None, None, None, "verified", None))
        accounts.append((f"AC{c}", c, 1, D(rnd.randint(-500, 500) if risky else rnd.randint(1000, 9000)), "active",
                         None))
        for t in range(5):
            kind = "withdrawal" if risky or rnd.random() < 0.3 else "deposit"
            ledger.append((f"T{c}-{t}", f"AC{c}", kind, D(10), None, None, None))
        status = ("defaulted" if risky else "closed") if c <= 600 else "active"
        rate = D(rnd.randint(14, 20) if risky else rnd.randint(6, 12))
        loans.append((c, c, rnd.choice(["home", "personal"]), D(10000), rate, 24, D(500), None, status))
    feats = loan_features(spark.createDataFrame(loans, LOANS.schema),
                          spark.createDataFrame(customers, BANK_CUSTOMERS.schema),
                          spark.createDataFrame(accounts, ACCOUNTS.schema),
                          spark.createDataFrame(ledger, TRANSACTIONS.schema))
    labelled = feats.filter(F.col("status") != "active")
    train = labelled.filter(F.col("loan_id") % 4 != 0)
    held_out = (labelled.filter(F.col("loan_id") % 4 == 0)
                .withColumn("label", (F.col("status") == "defaulted").cast("double")))
    model = fit_default_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.9
