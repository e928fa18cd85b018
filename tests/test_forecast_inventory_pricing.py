"""Features, forecasts, stock policy and pricing on small made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import features, forecast, inventory, pricing, sales
from shelfwise.operators.boosting import BoostedTrees, BoostParams, fit_together, predict_each
from tests.rows import daily_series, raw_lines
from shelfwise.operators import cleaning

START = dt.date(2024, 1, 1)


def test_gap_filling_per_code(spark):
    raw = raw_lines(spark, [
        {"quantity": 5, "invoice_date": "1/1/2024 9:00"}, {"quantity": 3, "invoice_date": "1/4/2024 9:00"},
        {"stock_code": "OTHER", "quantity": 2, "invoice_date": "1/3/2024 9:00"},
    ])
    rows = sales.daily_sku_demand(cleaning.clean_transactions(raw)).orderBy("stock_code", "ds").collect()
    assert [(r.stock_code, r.units) for r in rows] == [("10001A", 5), ("10001A", 0), ("10001A", 0), ("10001A", 3),
                                                       ("OTHER", 2)]


def test_ramp_features_and_baseline(spark):
    series = daily_series(spark, "RAMP", START, range(1, 45))
    feats = features.forecast_features(series).orderBy("ds").collect()
    assert len(feats) == 30 and sum(r.is_train for r in feats) == 25
    day15 = feats[0]
    assert day15.ds == START + dt.timedelta(days=14) and day15.lag_14 == 1 and day15.rolling_7 == 11
    assert day15.dow == day15.ds.weekday()
    base = features.baseline_holdout_error(features.forecast_features(series)).collect()[0]
    assert base.holdout_rows == 5 and base.mae_baseline == 4.0


def test_eligibility_needs_a_44_day_span(spark):
    short = daily_series(spark, "SHORT", START, [1] * 43)
    enough = daily_series(spark, "ENOUGH", START, [1] * 44)
    rows = {r.stock_code: r for r in features.forecast_eligibility(short.unionByName(enough)).collect()}
    assert not rows["SHORT"].eligible and rows["SHORT"].train_rows == 0 and rows["SHORT"].feature_rows == 29
    assert rows["ENOUGH"].eligible and (rows["ENOUGH"].train_rows, rows["ENOUGH"].holdout_rows) == (25, 5)


def test_rolling_mean_forecast_of_a_constant_is_constant(spark):
    series = daily_series(spark, "FLAT", START, [3] * 30 + [7] * 14)
    rows = forecast.rolling_mean_forecast(series, 14).orderBy("step").collect()
    assert [r.forecast_units for r in rows] == [7.0] * 14
    assert rows[0].ds == START + dt.timedelta(days=44)


def test_rolling_mean_forecast_recursion(spark):
    tail = [1, 2, 3, 4, 5, 6, 7]
    series = daily_series(spark, "R", START, [0] * 37 + tail)
    got = [r.forecast_units for r in forecast.rolling_mean_forecast(series, 7).orderBy("step").collect()]
    window, expected = list(map(float, tail)), []
    for _ in range(7):
        value = sum(window[-7:]) / 7
        expected.append(value)
        window.append(value)
    assert got == pytest.approx(expected, rel=1e-12)
    with pytest.raises(ValueError):
        forecast.rolling_mean_forecast(series, 6)


def test_boosted_model_beats_the_mean_on_a_weekly_pattern():
    rng = np.random.default_rng(7)
    days = np.arange(400)
    y = 20 + 15 * (days % 7 < 5) + rng.normal(0, 1, len(days))
    X = np.column_stack([days % 7, days % 30, (days // 30) % 12, np.roll(y, 1), np.roll(y, 2), np.roll(y, 3),
                         np.roll(y, 7), np.roll(y, 14), np.roll(y, 1)])
    train, test = slice(20, 340), slice(340, 400)
    model = BoostedTrees(BoostParams()).fit(X[train], y[train])
    mae = np.abs(model.predict(X[test]) - y[test]).mean()
    assert mae < 0.5 * np.abs(y[train].mean() - y[test]).mean()


def test_boosted_output_shape_and_holdout_invariance(spark):
    units = [10 + (i % 7) * 3 for i in range(80)]
    feats = features.forecast_features(daily_series(spark, "WEEKLY", START, units))
    out = forecast.boosted_model_output(feats, 14)
    fc = forecast.model_forecast(out).collect()
    assert len(fc) == 14 and all(r.forecast_units >= 0 for r in fc)
    assert sorted(r.step for r in fc) == list(range(1, 15))
    hold = {r.ds: r.prediction for r in forecast.holdout_predictions(out).collect()}
    changed = feats.withColumn("units", F.when(F.col("is_train"), F.col("units")).otherwise(F.col("units") * 100))
    hold2 = {r.ds: r.prediction for r in forecast.holdout_predictions(forecast.boosted_model_output(changed, 14)).collect()}
    assert hold == hold2


def test_models_fitted_together_equal_models_fitted_alone():
    rng = np.random.default_rng(3)
    data = [(rng.integers(0, 40, (n, 9)).astype(float), rng.integers(0, 90, n).astype(float)) for n in (25, 140, 300, 140)]
    models, rows = fit_together(data), rng.integers(0, 40, (4, 9)).astype(float)
    for (X, y), together, row, own in zip(data, models, rows, predict_each(models, rows)):
        alone = BoostedTrees().fit(X, y)
        assert np.array_equal(alone.predict(X), together.predict(X)) and alone.predict(row)[0] == own


def test_series_are_fitted_whole_however_rows_arrive(spark, monkeypatch):
    several = [daily_series(spark, f"S{i}", START, [5 + (d * (i + 2)) % 11 for d in range(50 + 9 * i)]) for i in range(5)]
    feats = [features.forecast_features(s).checkpoint() for s in several]
    alone = {tuple(r) for f in feats for r in forecast.model_forecast(forecast.boosted_model_output(f)).collect()}
    monkeypatch.setattr(forecast, "MODELS_AT_ONCE", 1)
    monkeypatch.setattr(forecast, "MODEL_PARTITIONS_PER_CORE", 0)
    together = feats[0].union(feats[1]).union(feats[2]).union(feats[3]).union(feats[4])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        rows = forecast.model_forecast(forecast.boosted_model_output(together)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len(rows) == 5 * 14 and {tuple(r) for r in rows} == alone


def _plan(spark, mean, std, f, stock=None):
    stats = spark.createDataFrame([("S", mean, std)], "stock_code string, mean_units double, std_units double")
    summary = spark.createDataFrame([("S", "DESC", f)], "stock_code string, description string, avg_daily_forecast double")
    return inventory.inventory_plan(stats, summary, stock).collect()[0]


def test_ramp_inventory_figures(spark):
    series = daily_series(spark, "RAMP", START, range(1, 45))
    st = features.demand_stats(series).collect()[0]
    row = _plan(spark, st.mean_units, st.std_units, 40.0)
    assert (row.avg_daily_demand, row.safety_stock, row.reorder_point, row.stock_on_hand) == (22.5, 56, 336, 472)
    assert row.days_of_cover == 11.8 and row.status == "healthy"


@pytest.mark.parametrize("f, status", [(472 / 6.99, "understock"), (472 / 7, "healthy"), (472 / 45, "healthy"),
                                        (472 / 45.01, "overstock")])
def test_cover_limits(spark, f, status):
    assert _plan(spark, 22.5, 12.0, f).status == status


def test_no_demand_is_overstock_with_null_cover(spark):
    row = _plan(spark, 0.0, 0.0, 0.0)
    assert row.days_of_cover is None and row.status == "overstock"


def test_counted_stock_replaces_the_proxy(spark):
    stock = spark.createDataFrame([("S", -5)], "stock_code string, on_hand bigint")
    row = _plan(spark, 22.5, 12.0, 40.0, stock)
    assert row.stock_on_hand == -5 and row.stock_source == "count" and row.status == "understock"


def _weekly(spark, prices, units):
    weeks = [dt.date(2024, 1, 7) + dt.timedelta(weeks=i) for i in range(len(prices))]
    return spark.createDataFrame(
        [("E", w, int(u), 1, float(p)) for w, p, u in zip(weeks, prices, units)],
        "stock_code string, week_end date, units bigint, lines bigint, price double",
    )


@pytest.mark.parametrize(
    "prices, units, elasticity, action",
    [
        ([1, 2, 3, 4, 5, 6], [3600 / p**2 for p in [1, 2, 3, 4, 5, 6]], -2.0, "decrease"),
        ([1, 2, 3, 4, 5, 6], [60 / p for p in [1, 2, 3, 4, 5, 6]], -1.0, "increase"),
        ([1, 2, 3, 4, 5], [60 / p for p in [1, 2, 3, 4, 5]], None, "insufficient_data"),
        ([2, 2, 2, 2, 2, 2], [5, 6, 7, 8, 9, 10], None, "insufficient_data"),
    ],
)
def test_elasticity_and_action(spark, prices, units, elasticity, action):
    el = pricing.price_elasticity(_weekly(spark, prices, units)).collect()[0]
    assert el.elasticity == elasticity
    prices_df = spark.createDataFrame([("E", 2, 3.5)], "stock_code string, lines long, current_price double").select(
        "stock_code", "lines", F.col("current_price").cast("decimal(18,2)").alias("current_price"))
    advice = pricing.pricing_advice(prices_df, pricing.price_elasticity(_weekly(spark, prices, units))).collect()[0]
    assert advice.action == action
    if action == "increase":
        assert float(advice.recommended_price) == 3.57


def test_rounded_elasticity_is_classified(spark):
    e = spark.createDataFrame([(-1.004,), (-0.2,), (1.5,), (None,)], "e double").select(F.round("e", 2).alias("e"))
    rows = e.select(*pricing.price_action(F.col("e"))).collect()
    assert [tuple(r) for r in rows] == [("increase", 2.0), ("hold", 0.0), ("hold", 0.0), ("insufficient_data", 0.0)]


def test_week_edges(spark):
    raw = raw_lines(spark, [{"invoice_date": "1/7/2024 23:59", "invoice_no": "1"},
                            {"invoice_date": "1/8/2024 0:00", "invoice_no": "2"}])
    weeks = sorted(r.week_end for r in pricing.weekly_price_quantity(cleaning.clean_transactions(raw)).collect())
    assert weeks == [dt.date(2024, 1, 7), dt.date(2024, 1, 14)]
