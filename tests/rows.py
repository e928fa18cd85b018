"""Builders for small made-up tables used by the tests."""

from __future__ import annotations

import datetime as dt

from shelfwise.schema import RAW_COLUMNS, RAW_SCHEMA

BASE = {
    "invoice_no": "500001",
    "stock_code": "10001A",
    "description": "TEST MUG",
    "quantity": 1,
    "invoice_date": "1/2/2024 10:00",
    "unit_price": 2.5,
    "customer_id": "20001.0",
    "country": "Testland",
}


def raw_lines(spark, rows):
    """Raw invoice lines; each row is a dict overriding the defaults above."""
    data = [tuple({**BASE, **r}[c] for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def daily_series(spark, code, start, units):
    """A daily series for one code starting at ``start`` (a date)."""
    data = [(code, start + dt.timedelta(days=i), int(u)) for i, u in enumerate(units)]
    return spark.createDataFrame(data, "stock_code string, ds date, units bigint")
