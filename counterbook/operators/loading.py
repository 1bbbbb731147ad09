"""Bulk loading: declared defaults, surrogate keys and rule-checked table loads."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterbook.functions import canon
from counterbook.operators.numbering import with_row_number
from counterbook.operators.quality import compared_form, link_key, row_rules
from counterbook.sources.schemas import CLOCK, TableSpec


def fill_defaults(rows: DataFrame, spec: TableSpec, as_of: str) -> DataFrame:
    """Complete rows to the full schema. Columns the rows omit get their declared
    default (the clock for time stamps); a column that is present, even as NULL,
    is never filled."""
    out = []
    for c, t in spec.columns:
        if c in rows.columns:
            out.append(F.col(c).cast(t).alias(c))
        elif c in spec.defaults:
            v = spec.defaults[c]
            out.append(F.lit(as_of if v == CLOCK else v).cast(t).alias(c))
        else:
            out.append(F.lit(None).cast(t).alias(c))
    return rows.select(*out)


def assign_surrogate_ids(rows: DataFrame, existing: DataFrame, key: str, order_by: list, name: str) -> DataFrame:
    """Number appended rows max(existing key) + 1, + 2, ... in ``order_by`` order,
    dense and without gaps; with no existing rows numbering starts at 1."""
    base = existing.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    return with_row_number(rows, order_by, name, start=base + 1)


def rejection_rules(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> Column:
    """Array of the rules a row breaks: NULL keys, out-of-domain values, over-long
    strings, links to no loaded parent, and keys shared with another distinct row."""
    hits = row_rules(spec)
    hits += [F.when(F.col(f"_orphan_{fk.column}"), F.lit(f"fk:{fk.column}"))
             for fk in spec.foreign_keys if fk.parent in parents]
    hits += [F.when((F.col(f"_dup_{c}") > 1) & (F.col(c).isNotNull() | F.lit(c == spec.key)), F.lit(f"unique:{c}"))
             for c in (spec.key, *spec.load_unique)]
    return F.filter(F.array(*hits), lambda h: h.isNotNull())


def flag_rows(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of one table, how often each was delivered (``_copies``), and the rules
    that it breaks (``_rules``)."""
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    for fk in spec.foreign_keys:
        if fk.parent not in parents:
            continue
        keys = (parents[fk.parent].select(link_key(F.col(fk.parent_column), fk).alias(f"_pk_{fk.column}"))
                .distinct().withColumn(f"_hit_{fk.column}", F.lit(True)))
        rows = (rows.join(keys, link_key(F.col(fk.column), fk) == F.col(f"_pk_{fk.column}"), "left")
                .withColumn(f"_orphan_{fk.column}",
                            F.col(fk.column).isNotNull() & F.col(f"_hit_{fk.column}").isNull())
                .drop(f"_pk_{fk.column}", f"_hit_{fk.column}"))
    for c in (spec.key, *spec.load_unique):
        form = compared_form(rows, c)
        counts = rows.groupBy(form.alias(f"_k_{c}")).agg(F.count(F.lit(1)).alias(f"_dup_{c}"))
        rows = rows.join(counts, form.eqNullSafe(F.col(f"_k_{c}")), "left").drop(f"_k_{c}")
    return rows.withColumn("_rules", rejection_rules(rows, spec, parents))


def canonical(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Loaded rows keep their values, with enumerations stored in canonical form."""
    return df.select(*[(canon(c) if c in spec.domains else F.col(c)).alias(c) for c in spec.column_names])


@dataclass
class LoadResult:
    tables: dict[str, DataFrame]
    quarantine: dict[str, DataFrame]
    summary: DataFrame


def load_tables(raw: dict[str, DataFrame], specs, root: str) -> LoadResult:
    """Load tables parents-first: collapse exact copies, reject rows that break a
    declared rule (links are checked against the parents as loaded), write the
    loaded tables and a quarantine of rejected rows with their rules under ``root``,
    and summarise rows read, repeated, rejected and loaded per table."""
    spark = next(iter(raw.values())).sparkSession
    loaded, quarantine, counts = {}, {}, []
    for spec in specs:
        df = raw[spec.name]
        flagged = flag_rows(df, spec, loaded).checkpoint(eager=True)
        clean_path = f"{root}/tables/{spec.name}"
        bad_path = f"{root}/quarantine/{spec.name}"
        canonical(flagged.filter(F.size("_rules") == 0), spec).write.mode("overwrite").parquet(clean_path)
        (flagged.filter(F.size("_rules") > 0).select(*spec.column_names, F.col("_rules").alias("rules"))
         .write.mode("overwrite").parquet(bad_path))
        loaded[spec.name] = spark.read.parquet(clean_path)
        quarantine[spec.name] = spark.read.parquet(bad_path)
        counts.append(flagged.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_read"), F.count(F.lit(1)).alias("_distinct"),
                                  F.count(F.when(F.size("_rules") > 0, 1)).alias("rows_rejected"))
                      .select(F.lit(spec.name).alias("table_name"), "rows_read", "_distinct", "rows_rejected"))
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    summary = summary.select("table_name", "rows_read", (F.col("rows_read") - F.col("_distinct")).alias("rows_repeated"),
                             F.col("rows_rejected").cast("bigint"),
                             (F.col("_distinct") - F.col("rows_rejected")).alias("rows_loaded"))
    return LoadResult(loaded, quarantine, summary)


def rejections(quarantine: dict[str, DataFrame]) -> DataFrame:
    """How many rows each rule has kept out of each table; a row counts under every rule it breaks."""
    rows = [q.select(F.lit(name).alias("table_name"), F.explode("rules").alias("rule")) for name, q in quarantine.items()]
    return reduce(DataFrame.unionByName, rows).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("rows_rejected"))
