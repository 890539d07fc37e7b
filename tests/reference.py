"""Helpers to compare a Spark job's result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "loan_records", "loan_applications", "loan_csv_lines", "model_scores", "staged_margins",
    "tracked_runs", "tracked_params", "tracked_metrics",
]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        v = float(v)
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        v = round(v, 6)
        return int(v) if v.is_integer() else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _equal(x, y) -> bool:
    # Values on either side of a rounding step differ by one unit of the last digit.
    return x == y or (isinstance(x, float | int) and isinstance(y, float | int) and abs(x - y) < 1.5e-6)


def assert_same(spark_df: pd.DataFrame, ref_df: pd.DataFrame) -> None:
    assert list(spark_df.columns) == list(ref_df.columns), (list(spark_df.columns), list(ref_df.columns))
    assert len(spark_df) == len(ref_df), (len(spark_df), len(ref_df))
    a = normalized_rows(spark_df, list(spark_df.columns))
    b = normalized_rows(ref_df, list(ref_df.columns))
    bad = [(x, y) for x, y in zip(a, b) if not all(map(_equal, x, y))]
    assert not bad, bad[:5]
