"""The DataFrame-level stages compose the same way the jobs do."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from shelfwise.plans import jobs, stages
from shelfwise.sources.tables import read_invoice_lines, read_lexicon, read_reviews
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def tx(spark, data_root):
    return cleaning.clean_transactions(read_invoice_lines(spark, f"{data_root}/sf0.001"))


def test_rolling_forecast_stage_matches_the_job(spark, data_root, tx):
    fc = stages.demand_forecast(tx, 5, 14, stages.ROLLING_MEAN)
    assert_same_rows(fc.summary.toPandas(), jobs.forecast_summary_rolling_mean(spark, f"{data_root}/sf0.001").toPandas())
    assert fc.forecast.groupBy("stock_code").count().filter("count != 14").count() == 0


def test_stock_policy_with_counts_and_parameters(spark, tx):
    fc = stages.demand_forecast(tx, 3, 7, stages.ROLLING_MEAN)
    codes = [r.stock_code for r in fc.summary.select("stock_code").collect()]
    counted = spark.createDataFrame([(codes[0], 0)], "stock_code string, on_hand bigint")
    plan = {r.stock_code: r for r in stages.stock_policy(fc, counted, lead_time=10, z=2.0).collect()}
    assert plan[codes[0]].stock_source == "count" and plan[codes[0]].stock_on_hand == 0
    assert all(plan[c].stock_source == "proxy" for c in codes[1:])
    with pytest.raises(ValueError):
        stages.demand_forecast(tx, 3, 7, "prophet")


def test_price_advice_and_review_scores(spark, data_root, tx):
    products = jobs.top_products(spark, f"{data_root}/sf0.001")
    advice = stages.price_advice(tx, products, 5)
    assert advice.count() == products.count()
    feed = read_reviews(spark, f"{data_root}/sf0.001")
    scored = stages.review_scores(feed, read_lexicon(spark, f"{data_root}/sf0.001"), products, 5)
    assert scored.count() == feed.select("review_id").distinct().count()
    assert scored.filter(F.col("product_code").isNull()).count() == 0
