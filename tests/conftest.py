"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("invoice_lines", "product_reviews", "stock_counts", "supplier_offers", "sentiment_words")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="shelfwise-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_run(sql: str, data_dir: str) -> pd.DataFrame:
    """Run SQL in DuckDB with each input table registered as a view of its Parquet file."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime()
    if type(v).__name__ == "date":
        return pd.Timestamp(v).to_pydatetime()
    if type(v).__name__ == "datetime":
        return v.replace(tzinfo=None)
    if pd.isna(v) if not isinstance(v, (list, dict, tuple)) else False:
        return None
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, and the same rows as a multiset, with a relative tolerance for numbers."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_rows, e_rows = _rows(actual, actual.columns), _rows(expected, actual.columns)
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        same = all(_close(x, y, rel) for x, y in zip(ra, re_))
        assert same, f"row {i} differs:\n spark: {ra}\n  sql: {re_}"
