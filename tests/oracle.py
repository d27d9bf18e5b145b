"""Compare a Spark result with equivalent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["series_catalog", "series_fetches", "event_lines", "event_archives", "prediction_log"]


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if not isinstance(v, (str, bytes, list, tuple, dict)) and pd.isna(v) is True:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    df = df[cols]
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, cols: list[str] | None = None, rel=1e-9):
    got_pd = spark_df.toPandas()
    cols = cols or list(got_pd.columns)
    want_pd = run_sql(tables_dir, sql)
    got = rows(got_pd, cols)
    want = rows(want_pd, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(x, y, rel) for x, y in zip(g, w)), f"{g} != {w}"
