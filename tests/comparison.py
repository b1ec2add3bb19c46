"""Rows of DataFrames, and their comparison with SQL that DuckDB runs.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import os

import duckdb


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_rows(folder: str, sql: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, collections.Counter(tuple(norm(v) for v in r) for r in res.fetchall())


def assert_same_as_sql(df, folder: str, sql: str) -> None:
    cols, want = duck_rows(folder, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])
