"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("trips", "trip_archives", "bucket_listings")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.generic):  # object columns can hold numpy's own numbers
        v = v.item()
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, pd.Timestamp):
        return (1, v.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (1, datetime.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return (1, tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, bool):
        return (1, int(v))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, int):
        return (1, float(v))
    return (1, v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same(df: DataFrame, expected: pd.DataFrame) -> None:
    got = df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"\n got      {a}\n expected {b}"
