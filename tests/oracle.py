"""Run reference SQL on DuckDB over the parquet tables and compare its rows
with a Spark DataFrame, ignoring row order."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, tables_dir: str, sql: str) -> str | None:
    """None when equal, else a short description of the first difference."""
    cols, expected = duckdb_rows(tables_dir, sql)
    if list(spark_df.columns) != cols:
        return f"columns {spark_df.columns} != {cols}"
    got = normalized(spark_df.collect())
    want = normalized(expected)
    if got == want:
        return None
    if len(got) != len(want):
        extra = [r for r in got if r not in set(want)][:3]
        missing = [r for r in want if r not in set(got)][:3]
        return f"{len(got)} rows != {len(want)}; extra {extra}; missing {missing}"
    for a, b in zip(got, want):
        if a != b:
            return f"first difference: {a} != {b}"
    return "differs"
