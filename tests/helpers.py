"""Shared test helpers: the data folder and result comparison."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "institutions", "fx_rates", "accounts", "transfers", "account_updates",
    "case_reviews", "feed_messages", "instant_payments", "region", "nation", "customer", "supplier", "part",
    "orders", "lineitem",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    v = _plain(v)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _close(a, b, rel: float) -> bool:
    a, b = _plain(a), _plain(b)
    if isinstance(a, Decimal):
        a = float(a)
    if isinstance(b, Decimal):
        b = float(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple((x is None, str(_norm(x, 6))) for x in row)


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-6, key_len: int | None = None):
    """Order-insensitive comparison with a relative tolerance on floats."""
    a = sorted((tuple(r) for r in spark_rows), key=lambda r: sort_key(r[:key_len]) if key_len else sort_key(r))
    b = sorted((tuple(r) for r in duck_rows), key=lambda r: sort_key(r[:key_len]) if key_len else sort_key(r))
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"widths differ: {x} vs {y}"
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"rows differ:\n{x}\n{y}"
