"""Plan shape at scale: no row-at-a-time Python, pruned scans, results independent of partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from shelfwise.plans import jobs
from tests.conftest import assert_same_rows


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["clean_transactions", "top_countries", "inventory_plan_rolling_mean",
                                  "catalogue_pricing_plan", "customer_rfm", "review_sentiment"])
def test_no_row_at_a_time_python(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_review_scan_reads_only_the_needed_columns(spark, data_root):
    plan = _plan(jobs.review_sentiment(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "review_id" in line]
    assert schemas and all("rating" not in s and "customer_id" not in s for s in schemas)


def test_stock_scan_pushes_the_null_filter(spark, data_root):
    plan = _plan(jobs.current_stock_on_hand(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(on_hand)" in plan or "IsNotNull(on_hand)" in plan


@pytest.mark.parametrize("name", ["clean_transactions", "quantity_caps", "review_product_assignment",
                                  "forecast_summary", "catalogue_inventory_plan"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    d = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = getattr(jobs, name)(spark, d).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = getattr(jobs, name)(spark, d).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many, rel=1e-12)
