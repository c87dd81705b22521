"""Comparison of a Spark result with SQL run on DuckDB over the same parquet files."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql):
    got = Counter(rows_of_spark(df))
    want = Counter(rows_of_sql(con, sql))
    extra = got - want
    missing = want - got
    assert not extra and not missing, (
        f"spark has {sum(extra.values())} rows not in sql, e.g. {list(extra)[:3]}; "
        f"sql has {sum(missing.values())} rows not in spark, e.g. {list(missing)[:3]}"
    )
