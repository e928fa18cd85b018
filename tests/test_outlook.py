"""Forecasts of the shop, of customers and of streamed demand, and unusual orders, on made-up sales."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, forecast, sales
from shelfwise.plans import jobs
from shelfwise.session import fresh_key, work_path
from shelfwise.operators.shop_forecast import consistent_forecasts
from shelfwise.operators.unusual import unusual_orders
from shelfwise.streaming import demand
from tests.rows import raw_lines


def test_product_forecasts_add_up_and_ignore_later_days(spark):
    draw = np.random.default_rng(1)
    rows = [(code, dt.date(2024, 1, 1) + dt.timedelta(days=d), int(draw.poisson(rate * (0 if d % 7 == 5 else 1.5 if d % 7 == 0 else 1))))
            for code, rate in (("A", 30), ("B", 4), ("C", 0.3)) for d in range(120)]
    rows = [r for r in rows if r[2]] + [("NEW", dt.date(2024, 4, 28), 5)]
    schema = "stock_code string, ds date, units long"
    got = consistent_forecasts(spark.createDataFrame(rows, schema)).collect()
    last = max(r[1] for r in rows)
    assert len(got) == 14 * 4 + 14 * 3 and {r.ds > last for r in got} == {True, False}
    true = {r[:2]: r[2] for r in rows}
    for day in {r.ds for r in got}:
        own = [r for r in got if r.ds == day]
        assert math.isclose(sum(r.forecast_units for r in own), own[0].total_forecast, abs_tol=1e-9) and min(r.forecast_units for r in own) >= 0
        assert all(r.units == (None if day > last else true.get((r.stock_code, day), 0)) for r in own)
        assert (own[0].total_forecast == 0) == (day.weekday() == 5)
    checked = [r for r in got if r.ds <= last]
    assert abs(sum(r.forecast_units - r.units for r in checked)) < 0.2 * sum(r.units for r in checked)
    changed = [(c, d, n * 9 if d > last - dt.timedelta(days=14) else n) for c, d, n in rows]
    again = {(r.stock_code, r.ds): r.forecast_units for r in consistent_forecasts(spark.createDataFrame(changed, schema)).collect()}
    assert all(math.isclose(again[r.stock_code, r.ds], r.forecast_units, abs_tol=1e-9) for r in checked)
    assert consistent_forecasts(spark.createDataFrame([], schema)).count() == 0


def orders(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, invoice_no string, invoice_ts timestamp_ntz, revenue double").withColumn("revenue", F.col("revenue").cast("decimal(38,4)"))


def test_planted_orders_rank_first(spark):
    draw = random.Random(8)
    price = {f"P{i}": draw.uniform(1, 30) for i in range(200)}
    rows = []
    for order in range(2000):
        planted = order % 1000 == 500
        hour = 3 if planted else int(min(18, max(8, draw.gauss(13, 2))))
        for code in draw.sample(sorted(price), 20 if planted else draw.randrange(1, 40)):
            cost = price[code] * draw.uniform(0.9, 1.1) * (0.01 if planted else 1)
            rows.append({"invoice_no": f"{order:05}", "stock_code": code, "quantity": draw.choice([1, 2, 6, 12]), "unit_price": round(cost, 4), "invoice_date": f"{1 + order % 12}/5/2024 {hour}:{order % 60:02}"})
    raw = raw_lines(spark, rows)
    found = []
    for table in (raw, raw.union(raw.limit(500)).repartition(13)):
        lines = cleaning.distinct_lines(table).withColumnRenamed("quantity", "original_quantity")
        found.append(sorted(map(tuple, unusual_orders(lines).collect())))
    assert found[0] == found[1] and sorted(r[4] for r in found[0]) == list(range(1, 2001))
    planted = [r for r in found[0] if r[0] in ("00500", "01500")]
    assert all(r[4] <= 40 for r in planted) and all(0 <= r[3] <= 1 for r in found[0])


def test_streamed_forecasts_do_not_depend_on_batches(spark):
    draw = random.Random(2)
    rows = [{"invoice_no": str(d * 10 + i), "stock_code": code, "quantity": draw.randrange(1, 9), "invoice_date": f"{1 + d // 28}/{1 + d % 28}/2024 10:00"}
            for d in range(84) for i, code in enumerate("AB") if code == "A" or d < 50]
    rows.append({"stock_code": "THIN"})
    whole, source, root = raw_lines(spark, rows), tempfile.mkdtemp(), tempfile.mkdtemp() + "/demand"
    late = rows[5:9]
    for number, part in enumerate(([r for r in rows if r not in late][:120], [r for r in rows if r not in late][100:], late)):
        raw_lines(spark, part).write.parquet(f"{source}/invoice_lines_{number}.parquet")
        demand.run_demand_forecast(spark, source, root)
    got = {(r.stock_code, r.step): (r.ds, r.baseline_units) for r in demand.streamed_forecasts(spark, root).collect()}
    lines = cleaning.distinct_lines(whole)
    expected = forecast.rolling_mean_forecast(sales.daily_sku_demand(lines).where("stock_code != 'THIN'"))
    assert got == {(r.stock_code, r.step): (r.ds, r.forecast_units) for r in expected.collect()} and len(got) == 28
    before = sorted(map(tuple, demand.streamed_forecasts(spark, root).collect()))
    demand.run_demand_forecast(spark, source, root)
    assert sorted(map(tuple, demand.streamed_forecasts(spark, root).collect())) == before


def test_value_forecast_stores_only_the_columns_it_reads(spark, tmp_path, monkeypatch):
    raw_lines(spark, [{"invoice_date": f"1/{day}/2024 9:00"} for day in range(1, 9)]).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    key = fresh_key()
    monkeypatch.setattr(jobs, "fresh_key", lambda: key)
    assert jobs.customer_value_forecast(spark, str(tmp_path)).count() == 1
    stored = spark.read.parquet(work_path(spark, "cleaned_lines", key))
    assert set(stored.columns) == {"customer_id", "invoice_no", "invoice_ts", "revenue"}
