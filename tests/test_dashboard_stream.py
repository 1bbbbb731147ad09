"""After each arrival the stored dashboard is the full report over all rows received."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from counterbook.operators.bank import account_dashboard
from counterbook.sources.tables import read_table
from counterbook.streaming.dashboard import read_dashboard, update_dashboard
from counterbook.streaming.store import Store


def test_equals_the_full_report_after_each_arrival(spark, data_root, monkeypatch):
    customers, accounts, types, rows = (read_table(spark, f"{data_root}/odd", t)
                                        for t in ("bank_customers", "accounts", "account_types", "transactions"))
    work = tempfile.mkdtemp(prefix="dashboard-")
    part = F.pmod(F.xxhash64("txn_id", "amount"), F.lit(3))
    # copies of the first arrival come again with the third
    arrivals = [rows.where(part == 0), rows.where(part == 1), rows.where(part != 1)]

    def run():
        update_dashboard(spark, f"{work}/in", customers, accounts, types, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)

    def same():
        want = account_dashboard(customers, accounts, types, spark.read.schema(rows.schema).parquet(f"{work}/in"))
        got = read_dashboard(spark, f"{work}/out")
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)

    for i, arrived in enumerate(arrivals):
        arrived.coalesce(2 - i % 2).write.mode("append").parquet(f"{work}/in")
        if i == 1:  # stopped once everything is written but before it is committed
            with monkeypatch.context() as m, pytest.raises(StreamingQueryException):
                m.setattr(Store, "commit", lambda *_, **__: 1 / 0)
                run()
        run()
        same()
    kept = {f for f in read_dashboard(spark, f"{work}/out").inputFiles()}
    rows.limit(5).coalesce(1).write.mode("append").parquet(f"{work}/in")
    run()  # nothing new
    assert {f for f in read_dashboard(spark, f"{work}/out").inputFiles()} == kept
