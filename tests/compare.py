"""Compare a Spark DataFrame with the answer of a DuckDB query over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _cell(x, digits):
    if x is None:
        return (0, "")
    if isinstance(x, (list, tuple)) or (type(x).__module__ == "numpy" and getattr(x, "ndim", 0) > 0):
        return (6, tuple(_cell(v, digits) for v in list(x)))
    if isinstance(x, bool):
        return (5, x)
    if isinstance(x, (int, float)) or type(x).__module__ == "numpy":
        x = float(x)
        if math.isnan(x):
            return (1, "nan")
        return (2, round(x, digits) if digits is not None else x)
    if hasattr(x, "isoformat"):
        return (3, pd.Timestamp(x).tz_localize(None).isoformat() if pd.Timestamp(x).tzinfo else pd.Timestamp(x).isoformat())
    return (4, x)


def rows(df: pd.DataFrame, digits=None) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    out = [tuple(_cell(v, digits) for v in r) for r in df.values.tolist()]
    return sorted(out, key=repr)


def assert_same(spark_df, tables_dir: str, sql: str, tables: list[str], digits=None) -> None:
    got = spark_df.toPandas()
    want = duck(tables_dir, sql, tables)[list(got.columns)]
    a, b = rows(got, digits), rows(want, digits)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in Spark: {list(sa - sb)[:3]}; "
            f"only expected: {list(sb - sa)[:3]}"
        )
