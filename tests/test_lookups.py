"""Tables written for lookups keep their rows, and a lookup reads a small part of them."""

import tempfile

from pyspark.sql import functions as F

from counterbook.operators.layout import write_for_lookups, write_lookup_tables


def rows_read(spark, path, column, value):
    """The rows that the scan hands on, and those that the lookup is after."""
    found = spark.read.parquet(path).where(F.col(column) == value)
    rows = len(found.collect())
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return scan.metrics().apply("numOutputRows").value(), rows


def order_lines(spark, n=400_000):
    """Made-up lines; a tenth of them are of one product, and some lack a key."""
    line = F.col("id")
    return spark.range(n, numPartitions=8).select(
        F.when(line % 997 != 0, F.floor(line / 4) * 3).alias("order_id"),
        F.when(line % 10 == 0, 7).when(line % 991 != 0, F.pmod(F.xxhash64("id"), F.lit(20_000))).alias("product_id"),
        (line % 9).alias("quantity"))


def test_both_keys_find_their_rows_in_a_small_part(spark):
    lines, path = order_lines(spark), tempfile.mkdtemp(prefix="lookups-") + "/lines"
    write_for_lookups(lines, path, ["order_id", "product_id"], files=8)
    assert not spark.read.parquet(path).exceptAll(lines).count() and spark.read.parquet(path).count() == lines.count()
    for column, value in (("order_id", 3 * 50_000), ("order_id", 3), ("product_id", 11_111), ("product_id", 19_000)):
        read, rows = rows_read(spark, path, column, value)
        assert 0 < rows <= read <= 0.2 * 400_000, (column, value, read)
    read, rows = rows_read(spark, path, "product_id", 7)
    assert 40_000 <= rows <= read <= 0.3 * 400_000


def test_one_key_and_odd_tables(spark):
    root = tempfile.mkdtemp(prefix="lookups-")
    lines = order_lines(spark, 100_000)
    nobody = spark.createDataFrame([(None, None, "a")] * 3, "x bigint, y bigint, _z string")
    report = write_lookup_tables({"lines": (lines, ["product_id"]), "nobody": (nobody, ["x", "y"]), "empty": (nobody.limit(0), ["x", "y"])}, root)
    known = lines.select(F.countDistinct("product_id")).first()[0]
    assert sorted(map(tuple, report.collect())) == [("empty", "x", 0, 0), ("empty", "y", 0, 0), ("lines", "product_id", 100_000, known),
                                                    ("nobody", "x", 3, 0), ("nobody", "y", 3, 0)]
    assert rows_read(spark, f"{root}/lines", "product_id", 5_000)[0] <= 0.1 * 100_000
