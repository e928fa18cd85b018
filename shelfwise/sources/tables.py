"""Readers for the Parquet tables the jobs consume.

Each reader selects the columns it needs by name (so the scan prunes every
other column) and checks that they exist before any work starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schema import (
    LEXICON_COLUMNS,
    OFFER_COLUMNS,
    RAW_COLUMNS,
    REVIEW_COLUMNS,
    STOCK_COUNT_COLUMNS,
    require_columns,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally selecting named columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        require_columns(df, columns, name)
        df = df.select(*columns)
    return df


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales export, one row per invoice line."""
    return read_table(spark, data_dir, "invoice_lines", RAW_COLUMNS)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review feed (replayed deliveries included)."""
    return read_table(spark, data_dir, "product_reviews", REVIEW_COLUMNS)


def read_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse stock counts."""
    return read_table(spark, data_dir, "stock_counts", STOCK_COUNT_COLUMNS)


def read_supplier_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers' price offers."""
    return read_table(spark, data_dir, "supplier_offers", OFFER_COLUMNS)


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment word list."""
    return read_table(spark, data_dir, "sentiment_words", LEXICON_COLUMNS)
