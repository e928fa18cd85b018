"""Column names and types of the raw and cleaned sales tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The eight columns of the raw sales export, in their usual order.
RAW_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Cleaned invoice lines: the input of every later job.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue", T.DecimalType(38, 4)),
        T.StructField("is_bulk_anomaly", T.BooleanType()),
    ]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# The eight converted columns that identify a distinct line.
LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)
LINE_SCHEMA = T.StructType([CLEAN_SCHEMA[c] for c in LINE_COLUMNS])

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("review_ts", T.TimestampNTZType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("review_text", T.StringType()),
    ]
)
REVIEW_COLUMNS = tuple(f.name for f in REVIEW_SCHEMA.fields)

OFFER_COLUMNS = ("offer_id", "stock_code", "supplier", "valid_from", "unit_cost", "lead_days", "min_units")
STOCK_COUNT_COLUMNS = ("count_id", "stock_code", "counted_at", "on_hand")
LEXICON_COLUMNS = ("token", "kind", "valence")


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Fail early, by name, when a table lacks a required column."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{table} is missing required column(s): {', '.join(missing)}")
    return df
