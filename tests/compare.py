"""Helpers to compare a Spark result with a DuckDB reference as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["persons", "investigators", "suspects", "cases", "assignments", "evidence",
          "evidence_links", "clues", "custody_log", "lab_requests", "users", "change_feed",
          "physical_states", "case_records", "nominations", "admin_feed"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def rows_of(seq) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in seq), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5):
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return {"spark_only": sorted(sa - sb, key=repr)[:limit],
            "sql_only": sorted(sb - sa, key=repr)[:limit], "n_spark": len(a), "n_sql": len(b)}
