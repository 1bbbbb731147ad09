"""Streaming jobs give the batch answer, survive a restart and never count twice."""

import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from counterbook.operators import bank, inventory
from counterbook.sources.schemas import SO_ITEMS, TRANSACTIONS
from counterbook.sources.tables import read_table
from counterbook.streaming import audits, ledger, revenue
from counterbook.streaming.store import Store


def _stage(df, folder, parts):
    """Add ``df`` to the source folder as ``parts`` new files, like arrivals over time."""
    df.repartition(parts).write.mode("append").parquet(folder)


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def _ledger(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "transactions")


def test_ingest_equals_batch_and_resumes(spark, data_root):
    rows = _ledger(spark, data_root)
    work = tempfile.mkdtemp(prefix="ingest-")
    first, second = rows.filter(F.xxhash64("txn_id") % 2 == 0), rows.filter(F.xxhash64("txn_id") % 2 != 0)
    # the redelivered copies and conflicting versions of a txn_id land in different runs
    _stage(first.unionByName(second.limit(50)), f"{work}/in", 3)
    ledger.ingest_ledger(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    _stage(second, f"{work}/in", 3)
    ledger.ingest_ledger(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    ledger.ingest_ledger(spark, f"{work}/in", f"{work}/out", f"{work}/ck")  # nothing new: no change
    got = ledger.clean_ledger(spark, f"{work}/out")
    d = rows.distinct()
    single = d.groupBy("txn_id").count().filter("count = 1").select("txn_id")
    want = (d.join(single, "txn_id", "left_semi")
            .filter(F.col("amount").isNotNull() & F.col("txn_date").isNotNull()
                    & F.lower(F.rtrim("type")).isin("deposit", "withdrawal", "transfer_in", "transfer_out",
                                                      "interest"))
            .withColumn("type", F.lower(F.rtrim("type"))).select(*TRANSACTIONS.column_names))
    _same(got, want)
    kept_out = ledger.quarantined_ledger(spark, f"{work}/out")
    assert kept_out.count() + got.count() == d.count()
    assert not kept_out.join(got, "txn_id", "left_semi").count()


def test_every_version_of_a_conflicting_row_is_quarantined(spark):
    # made-up ledger rows: T1 arrives in three versions over two runs, T2 twice unchanged
    work = tempfile.mkdtemp(prefix="versions-")
    schema = TRANSACTIONS.schema

    def arrive(*rows):
        found = [(t, "A", kind, Decimal(amount), None, None, datetime(2025, 1, 1)) for t, kind, amount in rows]
        _stage(spark.createDataFrame(found, schema), f"{work}/in", 1)
        ledger.ingest_ledger(spark, f"{work}/in", f"{work}/out", f"{work}/ck")

    arrive(("T1", "deposit", 1), ("T2", "Deposit ", 5), ("T3", "gift", 7))
    assert {r.txn_id for r in ledger.clean_ledger(spark, f"{work}/out").collect()} == {"T1", "T2"}
    arrive(("T1", "deposit", 2), ("T1", "deposit", 3), ("T2", "Deposit ", 5))
    assert [(r.txn_id, r.type) for r in ledger.clean_ledger(spark, f"{work}/out").collect()] == [("T2", "deposit")]
    kept_out = {(r.txn_id, int(r.amount), r.reason) for r in ledger.quarantined_ledger(spark, f"{work}/out").collect()}
    assert kept_out == {("T1", 1, "conflict"), ("T1", 2, "conflict"), ("T1", 3, "conflict"), ("T3", 7, "type")}


def _transactions(spark, ids, amount=1):
    """Made-up deposits."""
    rows = [(f"TXN{i:014d}", "A", "deposit", Decimal(amount), None, None, datetime(2025, 1, 1)) for i in ids]
    return spark.createDataFrame(rows, TRANSACTIONS.schema)


def _ids(df):
    return sorted(int(r.txn_id[3:]) for r in df.select("txn_id").collect())


@pytest.mark.parametrize("stop", ["write", "commit"])
def test_a_stop_loses_and_repeats_nothing(spark, monkeypatch, stop):
    work = tempfile.mkdtemp(prefix="stopped-")
    everything = range(0, 400_000, 5_000)
    _stage(_transactions(spark, everything), f"{work}/in", 4)
    whole, calls = getattr(Store, stop), []

    def stopping(self, *args, **how):
        calls.append(args)
        if len(calls) == 3:
            if stop == "write":  # some files of the third arrival are there, but not all
                whole(self, args[0], args[1].limit(3), *args[2:], **how)
            raise InterruptedError("stopped for the test")
        return whole(self, *args, **how)
    monkeypatch.setattr(Store, stop, stopping)
    with pytest.raises(StreamingQueryException):
        ledger.ingest_ledger(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    before = _ids(ledger.clean_ledger(spark, f"{work}/out"))
    assert 0 < len(before) < len(everything)
    monkeypatch.undo()
    ledger.ingest_ledger(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    assert _ids(ledger.clean_ledger(spark, f"{work}/out")) == list(everything)
    # all of it once more, from a checkpoint that knows of nothing
    ledger.ingest_ledger(spark, f"{work}/in", f"{work}/out", f"{work}/ck2")
    assert _ids(ledger.clean_ledger(spark, f"{work}/out")) == list(everything)


def test_an_arrival_rewrites_only_its_buckets(spark):
    work = tempfile.mkdtemp(prefix="buckets-")
    _stage(_transactions(spark, range(0, 1_000_000, 10_000)), f"{work}/in", 1)
    ledger.ingest_ledger(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    before = {f for f in ledger.clean_ledger(spark, f"{work}/out").inputFiles()}
    _stage(_transactions(spark, range(1_000_000, 1_000_100)), f"{work}/in", 1)
    ledger.ingest_ledger(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    after = {f for f in ledger.clean_ledger(spark, f"{work}/out").inputFiles()}
    assert len({f.rsplit("/", 2)[1] for f in after - before}) == 1 and len(before - after) <= 1 < len(before)
    assert ledger.clean_ledger(spark, f"{work}/out").count() == 200


def test_no_arrivals(spark):
    work = tempfile.mkdtemp(prefix="nothing-")
    _transactions(spark, []).write.parquet(f"{work}/in")
    ledger.ingest_ledger(spark, f"{work}/in", f"{work}/out", f"{work}/ck")
    assert not ledger.clean_ledger(spark, f"{work}/out").count() and not ledger.quarantined_ledger(spark, f"{work}/out").count()


def test_cash_flow_stream_equals_batch(spark, data_root):
    rows = _ledger(spark, data_root)
    work = tempfile.mkdtemp(prefix="cashflow-")
    _stage(rows, f"{work}/in", 4)
    ledger.cash_flow_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    # every row delivered again later: exact copies must not count twice
    _stage(rows, f"{work}/in", 2)
    ledger.cash_flow_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    _same(ledger.cash_flow_table(spark, f"{work}/out"), bank.monthly_cash_flow(rows))


def test_revenue_stream_equals_batch(spark, data_root):
    lines = read_table(spark, f"{data_root}/odd", "so_items")
    work = tempfile.mkdtemp(prefix="revenue-")
    _stage(lines, f"{work}/in", 3)
    revenue.product_revenue_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=2)
    got = revenue.product_revenue_table(spark, f"{work}/out").select("product_id", "lines", "units", "revenue")
    want = inventory.running_product_revenue(lines).select("product_id", "lines", "units", "revenue")
    _same(got, want)
    assert SO_ITEMS.key == "so_item_id"
    # restarted after more lines have arrived, and once more for nothing
    _stage(lines.limit(100), f"{work}/in", 2)
    for _ in range(2):
        revenue.product_revenue_stream(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    want = inventory.running_product_revenue(spark.read.schema(lines.schema).parquet(f"{work}/in"))
    _same(revenue.product_revenue_table(spark, f"{work}/out"), want.select("product_id", "lines", "units", "revenue"))


def test_audit_stream_goes_on_after_a_restart(spark):
    # made-up stock changes; one of them changes nothing
    work, schema = tempfile.mkdtemp(prefix="audit-"), "seq bigint, product_id bigint, old_stock int, new_stock int"
    changes = [(i, i % 3, 10, 10 + (-1) ** i * (i != 4)) for i in range(1, 9)]
    for part in (changes[4:], changes[:4], []):
        if part:
            _stage(spark.createDataFrame(part, schema), f"{work}/in", 2)
        audits.run_audit_stream(spark, f"{work}/in", spark.createDataFrame([], schema).schema, audits.stock_rule, "2027-01-01 00:00:00",
                                f"{work}/log", f"{work}/ck", max_files_per_trigger=1)
    log = audits.read_audit_log(spark, f"{work}/log", ["seq"], "audit_id").orderBy("audit_id").collect()
    assert [(r.audit_id, r.product_id, r.action_type) for r in log] == [
        (n + 1, p, "STOCK_REDUCED" if new < old else "STOCK_ADDED") for n, (_, p, old, new) in enumerate(c for c in changes if c[2] != c[3])]
