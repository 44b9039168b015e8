"""Sample tables, small made-up tables and result comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb
from wrenchworks.schema import TABLES
from wrenchworks.sources.tables import Workshop

ROOT = Path(__file__).resolve().parents[1]

SQL_DIR = ROOT / "wrenchworks" / "plans"


def data_dir(scale: str) -> str:
    """A folder of raw tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_db(spark, **tables: list[dict]) -> Workshop:
    """A bundle of small tables built from rows; absent columns are NULL."""
    out = {}
    for name, rows in tables.items():
        spec = TABLES[name]
        full = [tuple(r.get(c) for c in spec.columns) for r in rows]
        out[name] = spark.createDataFrame(full, spec.schema)
    return Workshop(out)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(Path(base_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def D(x: str) -> decimal.Decimal:
    return decimal.Decimal(x)
