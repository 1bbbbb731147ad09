"""Records that belong together: groups of rows linked by shared values.

Nothing here is ever shuffled by a shared value, a record or a person alone. Rows of one key
are spread over slots, each slot is summed up on its own, and only these sums meet. So a tax
id that half of all customers have, or a person with very many records, fills no single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterbook.functions import canon
from counterbook.session import shared_dir

SLOTS = 256


def with_group_value(rows: DataFrame, key: str, spread_by: str, name: str, fold: Callable[[Column], Column], value: Column,
                     merge: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add ``name`` = ``fold(value)`` over all rows with the same ``key``, where ``merge``
    (by default ``fold``) combines the results of parts of a group."""
    rows = rows.withColumn("_slot", F.pmod(F.xxhash64(spread_by), F.lit(SLOTS)))
    parts = rows.groupBy(key, "_slot").agg(fold(value).alias("_part"))
    whole = (merge or fold)(F.col("_part")).over(Window.partitionBy(key))
    return rows.join(parts.select(key, "_slot", whole.alias(name)), [key, "_slot"]).drop("_slot")


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it can reach, for every node in the links
    ``a`` - ``b`` that is not a root itself.

    Two steps alternate: every node hands its smallest neighbour to the larger ones, then to
    the smaller ones. Each shortens all paths, so that long chains take few rounds, and
    what is left are stars around the roots. Every step is checkpointed, so a lost executor
    costs one step at most."""
    shared_dir(links.sparkSession)

    def settled(a: Column, b: Column, rows: DataFrame) -> DataFrame:
        pairs = rows.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b")
        return pairs.distinct().checkpoint(eager=True)

    def digest(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = settled(F.col("a"), F.col("b"), links)
    before, state = None, digest(now)
    while state != before:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = with_group_value(both, "a", "b", "least", F.min, F.least("a", "b"))
        now = settled(F.col("b"), F.col("least"), near.where("b > a"))
        near = with_group_value(now, "a", "b", "least", F.min, F.col("b"))
        other = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        now = settled(other, F.col("least"), near)
        before, state = state, digest(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def customer_identities(customers: DataFrame, shared: Sequence[str] = ("pan_number", "email")) -> DataFrame:
    """``person_id`` and number of ``records`` of the person behind every customer record.

    Records are linked, directly or through others, by a value that they share in one of the
    columns ``shared``, whatever its case and trailing spaces; null and blank values link
    nobody. ``person_id`` is the smallest ``cust_id`` of the person's records. A record
    without ``cust_id`` can't be told apart from others and counts as a person of its own."""
    values = F.array(*[F.struct(F.lit(c).alias("column"), canon(c).alias("value")) for c in shared])
    held = (customers.where("cust_id is not null").select("cust_id", F.explode(values).alias("held"))
            .where("held.value <> ''").select("cust_id", F.to_json("held").alias("held")))
    links = with_group_value(held, "held", "cust_id", "b", F.min, F.col("cust_id")).select(F.col("cust_id").alias("a"), "b")
    roots = linked_groups(links).select(F.col("node").alias("cust_id"), "root")
    people = (customers.select("cust_id", F.monotonically_increasing_id().alias("row")).join(roots, "cust_id", "left")
              .select("cust_id", "row", F.coalesce("root", "cust_id").alias("person_id")))
    counted = with_group_value(people.where("person_id is not null"), "person_id", "row", "records",
                               lambda _: F.count(F.lit(1)), F.lit(1), F.sum)
    alone = people.where("person_id is null").withColumn("records", F.lit(1).cast("bigint"))
    columns = ["cust_id", "person_id", "records"]
    return counted.select(columns).unionByName(alone.select(columns))
