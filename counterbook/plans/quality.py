"""Data-quality and loading queries over the raw bank and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterbook.operators import loading, quality
from counterbook.session import run_dir
from counterbook.sources.schemas import ALL_TABLES, BANK_TABLES, INVENTORY_TABLES
from counterbook.sources.tables import read_table, write_version


def _tables(spark, data_dir, specs):
    return {s.name: read_table(spark, data_dir, s.name) for s in specs}


def _quarantined(spark, df, job):
    """Write the violations to a quarantine table and return it read back."""
    return spark.read.parquet(write_version(df, run_dir(spark, job), "quarantine", 1))


def not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = quality.check_all(_tables(spark, data_dir, ALL_TABLES), ALL_TABLES, quality.not_null_violations)
    return _quarantined(spark, rows, "dq_not_null")


def domains(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = quality.check_all(_tables(spark, data_dir, ALL_TABLES), ALL_TABLES, quality.domain_violations)
    return _quarantined(spark, rows, "dq_domains")


def unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_all(_tables(spark, data_dir, ALL_TABLES), ALL_TABLES, quality.unique_violations)


def foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = quality.check_foreign_keys(_tables(spark, data_dir, ALL_TABLES), ALL_TABLES)
    return _quarantined(spark, rows, "dq_foreign_keys")


def type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = quality.check_all(_tables(spark, data_dir, ALL_TABLES), ALL_TABLES, quality.length_violations)
    return _quarantined(spark, rows, "dq_type_bounds")


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_summary(_tables(spark, data_dir, ALL_TABLES), ALL_TABLES)


def load_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    res = loading.load_tables(_tables(spark, data_dir, BANK_TABLES), BANK_TABLES, run_dir(spark, "load_bank"))
    return res.summary


def load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    res = loading.load_tables(_tables(spark, data_dir, INVENTORY_TABLES), INVENTORY_TABLES,
                              run_dir(spark, "load_inventory"))
    return res.summary


def inventory_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the inventory load rejects, per table and broken rule, read from its quarantine."""
    res = loading.load_tables(_tables(spark, data_dir, INVENTORY_TABLES), INVENTORY_TABLES,
                              run_dir(spark, "load_inventory"))
    return loading.rejections(res.quarantine)


def _union_sql(parts):
    return "\nUNION ALL\n".join(parts)


def _key(spec):
    return f"CAST({spec.key} AS VARCHAR)"


NOT_NULL_SQL = _union_sql([
    f"SELECT '{s.name}' AS table_name, 'not_null:{c}' AS rule, {_key(s)} AS row_key FROM {s.name} WHERE {c} IS NULL"
    for s in ALL_TABLES for c in s.not_null])

DOMAINS_SQL = _union_sql([
    f"SELECT '{s.name}' AS table_name, 'domain:{c}' AS rule, {_key(s)} AS row_key, {c} AS value FROM {s.name} "
    f"WHERE {c} IS NOT NULL AND lower(rtrim({c})) NOT IN ({', '.join(repr(v) for v in vals)})"
    for s in ALL_TABLES for c, vals in s.domains.items()])

TYPE_BOUNDS_SQL = _union_sql([
    f"SELECT '{s.name}' AS table_name, 'length:{c}' AS rule, {_key(s)} AS row_key, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {s.name} WHERE length({c}) > {n}"
    for s in ALL_TABLES for c, n in s.max_length.items()])


def _fk_sql(s, fk):
    ck = f"rtrim(c.{fk.column})" if fk.trim else f"c.{fk.column}"
    pk = f"rtrim(p.{fk.parent_column})" if fk.trim else f"p.{fk.parent_column}"
    return (f"SELECT '{s.name}' AS table_name, 'fk:{fk.column}' AS rule, CAST(c.{s.key} AS VARCHAR) AS row_key, "
            f"CAST(c.{fk.column} AS VARCHAR) AS value FROM {s.name} c WHERE c.{fk.column} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE {pk} = {ck})")


FOREIGN_KEYS_SQL = _union_sql([_fk_sql(s, fk) for s in ALL_TABLES for fk in s.foreign_keys])


def _unique_sql(s, c):
    string_cols = {n for n, t in s.columns if t == "string"}
    form = f"lower(rtrim({c}))" if c in string_cols else f"CAST({c} AS VARCHAR)"
    return (f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, {form} AS key_value, "
            f"count(*) AS occurrences FROM {s.name} GROUP BY {form} HAVING count(*) > 1")


UNIQUE_SQL = _union_sql([_unique_sql(s, c) for s in ALL_TABLES for c in (s.key, *s.unique)])

QUALITY_SUMMARY_SQL = f"""
WITH v AS (
  SELECT table_name, rule, row_key FROM ({NOT_NULL_SQL})
  UNION ALL SELECT table_name, rule, row_key FROM ({DOMAINS_SQL})
  UNION ALL SELECT table_name, rule, row_key FROM ({FOREIGN_KEYS_SQL})
  UNION ALL SELECT table_name, rule, row_key FROM ({TYPE_BOUNDS_SQL}))
SELECT table_name, rule, count(*) AS violations, count(DISTINCT row_key) AS rows_affected
FROM v GROUP BY table_name, rule
"""
