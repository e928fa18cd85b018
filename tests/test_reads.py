"""The raw table is read once by every job that ranks or totals cleaned lines."""

from __future__ import annotations

import pytest

from shelfwise.operators import cleaning, unusual
from shelfwise.plans import jobs
from shelfwise.sources.tables import read_invoice_lines


def _scans(df) -> int:
    """Table scans in the plan that ran; a reused shuffle prints no scan of its own."""
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    final = execution.executedPlan().toString().split("Initial Plan")[0]
    return final.count("FileScan parquet")


@pytest.mark.parametrize("name", ["clean_transactions", "quantity_caps", "top_products", "top_countries",
                                  "monthly_sales", "daily_total_demand", "daily_sku_demand",
                                  "weekly_price_quantity", "price_elasticity", "current_price",
                                  "approx_top_products", "bulk_order_anomalies"])
def test_raw_lines_are_read_once(spark, data_root, name):
    assert _scans(getattr(jobs, name)(spark, f"{data_root}/sf0.001")) == 1


def test_order_figures_read_lines_once(spark, data_root):
    lines = cleaning.drop_copies(cleaning.passing_lines(read_invoice_lines(spark, f"{data_root}/sf0.001")))
    assert _scans(unusual.order_figures(lines.withColumnRenamed("quantity", "original_quantity"))) == 1
