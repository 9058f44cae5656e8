"""Helpers shared by the tests: a DuckDB view of the tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = [
    "flight_feed", "weather_feed", "airport_snapshots", "board_csv", "web_pages",
    "catalog_pages", "airport_lists", "country_list", "flight_boards", "airport_positions",
]


def data_root() -> str:
    """Folder that holds sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each table of `folder` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None):
    """Assert that a Spark result and a pandas frame hold the same multiset of rows."""
    from pyspark.sql.types import DateType

    columns = columns or spark_df.columns
    expected = expected.copy()
    for f in spark_df.schema.fields:
        if isinstance(f.dataType, DateType) and f.name in expected.columns:
            expected[f.name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in expected[f.name]]
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    if got != want:
        gs, ws = set(got), set(want)
        missing = [r for r in want if r not in gs][:5]
        extra = [r for r in got if r not in ws][:5]
        raise AssertionError(
            f"rows differ: got {len(got)}, want {len(want)}\n missing: {missing}\n extra: {extra}")


def assert_matches_sql(spark_df, sql: str, folder: str):
    """Compare a Spark result with reference SQL run by DuckDB over the same tables."""
    expected = duck(folder).execute(sql).df()
    assert list(expected.columns) == spark_df.columns, (list(expected.columns), spark_df.columns)
    assert_same_rows(spark_df, expected)
