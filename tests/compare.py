"""Comparison of a Spark result with a DuckDB reference result, as multisets of rows.

Rows are normalized (NULL-like values to None, whole numbers to int, timestamps to
dates), sorted, and compared pairwise; doubles match within a relative tolerance, since
a parallel sum adds in a different order than a serial one.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("price_observations", "price_archives", "survey_manifest", "landed_files", "quality_checks")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (float, np.floating)):
        value = float(value)
        if math.isnan(value):
            return None
        return int(value) if value.is_integer() and abs(value) < 2**53 else value
    if isinstance(value, (int, np.integer)):
        return int(value)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        return value.date()
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__ == "float"), v if not isinstance(v, tuple) else str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalized_rows(frame: pd.DataFrame) -> list[tuple]:
    records = [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)]
    return sorted(records, key=_key)


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)


def mismatch(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both results hold the same rows; otherwise a short description."""
    got = spark_frame(spark_df)
    if list(expected.columns) != list(got.columns):
        return f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    a, b = normalized_rows(got), normalized_rows(expected)
    if len(a) != len(b):
        return f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        if not all(_close(u, v, rel) for u, v in zip(x, y)):
            return f"first difference: {x} vs {y}"
    return None
