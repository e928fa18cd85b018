"""Approximate profiles for very large inputs, with stated error bounds.

* distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) at
  1% relative standard deviation; sketches merge map-side, so no shuffle
  carries the distinct values themselves;
* per-SKU quantile caps use Greenwald-Khanna summaries
  (``percentile_approx``) whose rank error is at most n / accuracy;
* top products sum units in one aggregation with map-side partial sums and
  keep only a per-partition top-n before the final merge; the totals are
  exact, which is within any stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.sales import top_products

from shelfwise.operators.cleaning import CAP_QUANTILE

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_dataset_profile(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers, products, countries and invoices."""
    return tx.agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.approx_count_distinct("stock_code", rsd).cast("double").alias("approx_products"),
        F.approx_count_distinct("country", rsd).cast("double").alias("approx_countries"),
        F.approx_count_distinct("invoice_no", rsd).cast("double").alias("approx_invoices"),
    )


def approx_quantity_caps(lines: DataFrame, q: float = CAP_QUANTILE, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per SKU: exact line count and a quantity whose rank is within n / accuracy of q (n - 1)."""
    return (
        lines.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_lines"),
            F.percentile_approx("quantity", q, accuracy).cast("long").alias("approx_cap"),
        )
    )


def approx_top_products(tx: DataFrame, n: int = 5) -> DataFrame:
    """The n (code, description) groups with the most units, with their totals."""
    return top_products(tx, n).orderBy("product_rank").select(
        "stock_code", "description", F.col("total_units").cast("double").alias("approx_units")
    )
