"""Compare a Spark result with the DuckDB statement of what it should be, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("vehicle_events", "event_messages", "parking_messages")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 9)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, dt.date):
        return pd.Timestamp(v).value // 1000
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in rec) for rec in pdf[columns].itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    return df.columns, sorted(rows, key=repr)


def assert_same(df, data_dir: str, sql: str) -> None:
    columns, got = spark_rows(df)
    ref = duckdb_result(data_dir, sql)
    assert list(ref.columns) == columns, (list(ref.columns), columns)
    want = rows_of(ref, columns) if len(ref) else []
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatches, mismatches[:3]
