"""Sales rankings, product selection and daily demand series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.joins import broadcast_bounded

DEFAULT_TOP_PRODUCTS = 5
DEFAULT_TOP_COUNTRIES = 10


def _with_key(grouped: DataFrame, counted: str) -> DataFrame:
    """Groups whose key is not null, told by a count of the key.

    A plain null filter would move below the cleaning's de-duplication in one
    of its two branches, and the lines would be read and de-duplicated twice.
    """
    return grouped.filter(F.col(counted) > 0).drop(counted)


def top_products(tx: DataFrame, n: int = DEFAULT_TOP_PRODUCTS) -> DataFrame:
    """Best-selling (SKU, description) pairs by capped units.

    A code sold under two descriptions forms two groups. Ties go to the
    smaller code, then the smaller description. The ordered limit runs as a
    per-partition top-n followed by one small merge.
    """
    totals = _with_key(
        tx.groupBy("stock_code", "description").agg(
            F.sum("quantity").cast("long").alias("total_units"), F.count("stock_code").alias("_coded")
        ),
        "_coded",
    )
    top = totals.orderBy(F.desc("total_units"), "stock_code", "description").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_units"), "stock_code", "description"))
    return top.select(
        rank.cast("int").alias("product_rank"), "stock_code", "description", "total_units"
    )


def top_product_codes(top: DataFrame) -> DataFrame:
    """Distinct stock codes of a top-products table, each with its best rank."""
    return top.groupBy("stock_code").agg(F.min("product_rank").alias("best_rank"))


def top_countries(tx: DataFrame, n: int = DEFAULT_TOP_COUNTRIES) -> DataFrame:
    """Countries by cleaned revenue; country text is compared exactly."""
    totals = _with_key(
        tx.groupBy("country").agg(
            F.sum("revenue").cast("decimal(38,4)").alias("revenue"), F.count("country").alias("_named")
        ),
        "_named",
    )
    top = totals.orderBy(F.desc("revenue"), "country").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), "country"))
    return top.select(rank.cast("int").alias("country_rank"), "country", "revenue")


def lines_for_products(tx: DataFrame, products: DataFrame, max_products: int) -> DataFrame:
    """All lines whose stock code equals a chosen product's code, each line once.

    ``products`` is bounded by ``max_products`` rows (a top-n list), so it is
    broadcast and the semi join never shuffles the lines.
    """
    codes = products.select("stock_code").distinct()
    return tx.join(broadcast_bounded(codes, max_products), "stock_code", "left_semi").select(*tx.columns)


def _fill_days(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Each day's units, followed by a zero row for every day up to the next one.

    One pass over the daily totals: a day's own row generates the gap after it.
    """
    following = F.lead("ds").over(Window.partitionBy(*keys).orderBy("ds"))
    spans = daily.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.col("ds")))
    days = spans.withColumn("_day", F.explode(F.sequence("ds", "_until")))
    units = F.when(F.col("_day") == F.col("ds"), F.col("units")).otherwise(F.lit(0))
    return days.select(*keys, F.col("_day").alias("ds"), units.cast("long").alias("units"))


def daily_total_demand(tx: DataFrame) -> DataFrame:
    """Units per calendar day over all lines, zero for days without lines."""
    return _fill_days(tx.groupBy(F.to_date("invoice_ts").alias("ds")).agg(F.sum("quantity").alias("units")), [])


def daily_units(tx: DataFrame) -> DataFrame:
    """Units per non-null SKU and calendar day with at least one line."""
    return _with_key(
        tx.groupBy("stock_code", F.to_date("invoice_ts").alias("ds")).agg(
            F.sum("quantity").cast("long").alias("units"), F.count("stock_code").alias("_coded")
        ),
        "_coded",
    )


def fill_calendar_gaps(daily: DataFrame) -> DataFrame:
    """Zero rows for every day between each SKU's own first and last day."""
    return _fill_days(daily, ["stock_code"])


def daily_sku_demand(tx: DataFrame) -> DataFrame:
    """Gap-filled daily units per SKU from its own first to its own last sale day."""
    return fill_calendar_gaps(daily_units(tx))


def monthly_sales(tx: DataFrame) -> DataFrame:
    """Per calendar month (its first day): revenue, units, lines, invoices and customers.

    The sales trend behind the dashboard's overview; distinct counts are exact.
    """
    return (
        tx.groupBy(F.trunc(F.to_date("invoice_ts"), "month").alias("month"))
        .agg(
            F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
            F.sum("quantity").cast("long").alias("units"),
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.countDistinct("invoice_no").cast("long").alias("invoices"),
            F.countDistinct("customer_id").cast("long").alias("customers"),
        )
    )
