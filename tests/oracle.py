"""Run SQL over the same Parquet tables in DuckDB and compare with a Spark result."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_multiset(rows, digits=6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, base_dir: str, sql: str, digits: int = 6):
    cols, expected = duckdb_rows(base_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    g, e = as_multiset(got, digits), as_multiset(expected, digits)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)}; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
