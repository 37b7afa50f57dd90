"""Compare a Spark result with the same question asked of DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "organizations", "storage_records", "warehouse_storages", "storage_links", "storage_requests",
    "user_accounts", "account_roles", "role_members", "api_keys", "resource_settings", "retain_emails",
    "account_snapshots", "enum_labels", "customer", "orders", "lineitem", "part", "supplier", "nation", "region", "events",
]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if a == b:
        return True, ""
    if len(a) != len(b):
        return False, f"{len(a)} rows in Spark, {len(b)} in DuckDB"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: {x} != {y}"
    return False, "differ"
