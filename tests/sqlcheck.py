"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize())
    if isinstance(v, float):
        return ("n", Decimal(repr(round(v, 6))).normalize())
    if isinstance(v, bool) or v is None:
        return ("v", v)
    if isinstance(v, int):
        return ("n", Decimal(v))
    return ("v", v)


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, skip=()):
    got_cols = df.columns
    exp = con.execute(sql)
    exp_cols = [d[0] for d in exp.description]
    assert got_cols == exp_cols, (got_cols, exp_cols)
    keep = [i for i, c in enumerate(got_cols) if c not in skip]
    got = sorted((tuple(r[i] for i in keep) for r in rows_of_spark(df)), key=_key)
    want = sorted((tuple(r[i] for i in keep) for r in rows_of_sql(con, sql)), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
