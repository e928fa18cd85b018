"""Merges and streams: batches without kept lines, and reads limited to the partitions a batch touches."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, customers
from shelfwise.plans import incremental, jobs
from shelfwise.plans.store import rows_near, write_table
from tests.conftest import assert_same_rows
from tests.rows import raw_lines

REJECTED = [{"invoice_no": "C1", "quantity": -1}, {"invoice_no": "2", "customer_id": None}]
KEPT = [{"invoice_no": "3", "quantity": 4}, {"invoice_no": "4", "stock_code": None}]


@pytest.mark.parametrize("first", [[], REJECTED])
def test_merge_after_a_batch_without_kept_lines(spark, first):
    root = tempfile.mkdtemp() + "/merged"
    incremental.merge_batch(spark, root, raw_lines(spark, first))
    assert incremental.cleaned_table(spark, root).count() == 0
    incremental.merge_batch(spark, root, raw_lines(spark, KEPT))
    incremental.merge_batch(spark, root, raw_lines(spark, KEPT))
    whole = cleaning.clean_transactions(raw_lines(spark, first + KEPT))
    assert_same_rows(incremental.cleaned_table(spark, root).toPandas(), whole.toPandas())


def test_a_merge_moves_lines_once(spark):
    lines = cleaning.passing_lines(raw_lines(spark, KEPT + KEPT)).withColumn("sale_day", F.to_date("invoice_ts"))
    fresh = incremental.new_lines(lines, lines.where("invoice_no = '3'"), parts=4)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert [r.invoice_no for r in fresh.collect()] == ["4"]


def test_a_merge_reads_and_writes_only_its_partitions(spark):
    path = tempfile.mkdtemp() + "/table"
    table = spark.range(0, 1000, 1, 8).selectExpr("id", "cast(id % 10 as int) as part")
    write_table(table, path, partition_by=["part"])
    assert len(spark.read.parquet(path).inputFiles()) == 10  # one file a partition
    near = rows_near(spark.read.parquet(path), table.where("id < 2"), "part")
    assert near.count() == 200
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part" in plan or "PartitionFilters: [isnotnull(part" in plan, plan
    nulls = table.selectExpr("id", "cast(null as int) as part")
    write_table(nulls, path, mode="append", partition_by=["part"])
    assert rows_near(spark.read.parquet(path), nulls, "part").count() == 1000


def test_repeat_purchases_within_exact_windows(spark):
    """Customer 1 returns 30 days and 23 hours later, 2 after exactly 30 days, 3 never; 4 is too new to judge."""
    tx = cleaning.clean_transactions(raw_lines(spark, [
        {"customer_id": "1", "invoice_no": "1", "invoice_date": "1/1/2024 0:00"},
        {"customer_id": "1", "invoice_no": "2", "invoice_date": "1/31/2024 23:00"},
        {"customer_id": "2", "invoice_no": "3", "invoice_date": "1/1/2024 0:00"},
        {"customer_id": "2", "invoice_no": "4", "invoice_date": "1/31/2024 0:00"},
        {"customer_id": "3", "invoice_no": "5", "invoice_date": "1/2/2024 0:00"},
        {"customer_id": "4", "invoice_no": "6", "invoice_date": "3/10/2024 0:00"},
    ]))
    rows = {r.window_days: (r.customers, r.repeat_customers) for r in customers.repeat_purchase_rate(tx).collect()}
    assert rows == {30: (3, 1), 60: (3, 2), 90: (0, 0)}


def test_each_run_returns_only_its_own_table(spark):
    """The folder is used twice with different made-up counts: the first run's product is gone."""
    folder = tempfile.mkdtemp()
    columns = "cast(1 as bigint) as count_id, '{}' as stock_code, timestamp_ntz'2024-01-01' as counted_at, cast(5 as bigint) as on_hand"
    for code in ("OLD", "NEW"):
        spark.range(1).selectExpr(*columns.format(code).split(", ")).write.mode("overwrite").parquet(
            f"{folder}/stock_counts.parquet")
        assert [r.stock_code for r in jobs.current_stock_on_hand(spark, folder).collect()] == [code]
