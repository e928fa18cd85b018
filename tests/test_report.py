"""Management summary and display tables on small made-up results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.plans.report import display_tables, executive_summary


def _inputs(spark, vip: bool):
    profile = spark.createDataFrame(
        [(1000, 3, 800, 200, 20.0, dt.date(2024, 1, 1), dt.date(2024, 12, 1), 50, 120, 4, 300, Decimal("12345.67"))],
        "rows_in long, anomalies_capped long, rows_after_cleaning long, rows_removed long, pct_removed double, "
        "first_date date, last_date date, n_customers long, n_products long, n_countries long, n_invoices long, "
        "total_revenue decimal(38,2)",
    )
    risk = spark.createDataFrame([(5, 1, 2)], "skus_analysed long, understocked long, overstocked long")
    overview = spark.createDataFrame([(5, 3, -3.0, 2.0)], "skus_priced long, with_elasticity long, "
                                                          "min_change_pct double, max_change_pct double")
    vip_rows = [(0, 11, 1234.5)] if vip else []
    vip_df = spark.createDataFrame(vip_rows, "segment int, customers long, avg_monetary double")
    share = spark.createDataFrame([(8, 5, 62.0)], "reviews long, positive long, positive_pct double")
    return profile, risk, overview, vip_df, share


def test_summary_has_six_lines_with_a_vip_and_five_without(spark):
    with_vip = executive_summary(*_inputs(spark, True)).orderBy("line_no").collect()
    without = executive_summary(*_inputs(spark, False)).collect()
    assert len(with_vip) == 6 and len(without) == 5
    assert [r.topic for r in with_vip] == ["sales", "stock", "prices", "customers", "reviews", "data"]
    assert {r.topic for r in without} == {"sales", "stock", "prices", "reviews", "data"}
    text = {r.topic: r.text for r in with_vip}
    assert "12,346" in text["sales"] and "now: 1 products" in text["stock"] and "are: 2." in text["stock"]
    assert "-3%" in text["prices"] and "+2%" in text["prices"] and "history: 2" in text["prices"]
    assert "11 customers" in text["customers"] and "5 in 8 (62%)" in text["reviews"]
    assert "used: 800" in text["data"] and "out: 200" in text["data"] and "lowered: 3" in text["data"]


def test_display_rows_use_labels_and_na(spark):
    inv = spark.createDataFrame(
        [("S1", "A VERY LONG PRODUCT DESCRIPTION INDEED", 1.0, 0.0, 5, 10, 20, None, "overstock")],
        "stock_code string, description string, avg_daily_demand double, forecast_daily_demand double, "
        "safety_stock long, reorder_point long, stock_on_hand long, days_of_cover double, status string",
    )
    price = spark.createDataFrame(
        [(1, "S1", "MUG", Decimal("3.50"), None, 0.0, Decimal("3.50"), "insufficient_data")],
        "product_rank int, stock_code string, description string, current_price decimal(18,2), elasticity double, "
        "change_pct double, recommended_price decimal(18,2), action string",
    )
    personas = spark.createDataFrame([(0, 10, 5.0, 2.0, 100.0, "vip")], "segment int, customers long, "
                                     "avg_recency_days double, avg_frequency double, avg_monetary double, persona string")
    scored = spark.createDataFrame([(1, None, 0.5, "Positive")], "review_id long, stock_code string, compound double, "
                                                                 "sentiment string")
    rows = {r.table: r["values"] for r in display_tables(inv, price, personas, scored).collect()}
    assert rows["inventory_plan"]["days_of_cover"] == "n/a" and rows["inventory_plan"]["status"] == "Overstock risk"
    assert len(rows["inventory_plan"]["description"]) == 24
    assert rows["pricing_plan"]["elasticity"] == "n/a" and rows["pricing_plan"]["change"] == "+0%"
    assert rows["segment_personas"]["persona"] == "Top spenders" and rows["review_sentiment"]["product"] == "n/a"
