"""Helpers shared by the tests: data folders, DuckDB views and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from strata.sources.schemas import BRONZE


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each bronze table registered as a view under its name."""
    con = duckdb.connect()
    for table in list(BRONZE) + ["extract_lines"]:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_bag(spark_rows: list[tuple], oracle_rows: list[tuple]) -> None:
    """Equal as multisets of rows (order ignored)."""
    a, b = Counter(spark_rows), Counter(oracle_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{len(spark_rows)} vs {len(oracle_rows)} rows; only in spark: {only_a}; "
            f"only in oracle: {only_b}")
