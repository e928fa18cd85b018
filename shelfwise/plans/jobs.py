"""Runnable jobs: each takes a session and a folder of input tables and returns a DataFrame.

A folder holds ``invoice_lines``, ``product_reviews``, ``stock_counts`` and
``sentiment_words`` as Parquet. Parameters default to the standard run:
5 top products, a 14-day horizon, 4 customer segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import approx, baskets, cancellations, cleaning, costs, customer_value, customers, features, forecast, inventory, pricing, recommend, reviews, sales, shop_forecast, trailing, unusual
from shelfwise.plans import analysis, stages
from shelfwise.plans.store import materialize, read_table_or_empty, write_table
from shelfwise.session import ensure_checkpoint_dir, fresh_key, stable_key, work_path
from shelfwise.sources.tables import read_invoice_lines, read_lexicon, read_reviews, read_stock_counts, read_supplier_offers

N_TOP = sales.DEFAULT_TOP_PRODUCTS
HORIZON = forecast.DEFAULT_HORIZON
K = customers.DEFAULT_K


# ---------------------------------------------------------------- shared steps

def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_invoice_lines(spark, data_dir))


def top_and_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The top products, and the cleaned lines of their codes alone.

    A SKU's repeats and cap depend on its own lines only, so once the codes
    are known no other line is cleaned again.
    """
    raw = read_invoice_lines(spark, data_dir)
    top = sales.top_products(cleaning.described_units(raw), N_TOP).checkpoint()
    lines = sales.lines_for_products(raw, top, N_TOP)
    return top, cleaning.clean_transactions(lines)


def _top_forecast(spark: SparkSession, data_dir: str, model: str) -> stages.DemandForecast:
    top, lines = top_and_lines(spark, data_dir)
    return stages.forecast_from_series(sales.daily_sku_demand(lines), top, HORIZON, model)


def _boosted(spark: SparkSession, data_dir: str) -> stages.DemandForecast:
    return _top_forecast(spark, data_dir, stages.BOOSTED)


def _rolling(spark: SparkSession, data_dir: str) -> stages.DemandForecast:
    return _top_forecast(spark, data_dir, stages.ROLLING_MEAN)


def _top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sku_demand(top_and_lines(spark, data_dir)[1]).checkpoint()


# ---------------------------------------------------------------- cleaning

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, write the cleaned lines and the cleaning record, return the cleaned lines."""
    raw = read_invoice_lines(spark, data_dir)
    root = work_path(spark, "clean_transactions", fresh_key())
    tx = materialize(cleaning.clean_transactions(raw), f"{root}/lines")
    profile = cleaning.cleaning_profile(raw, tx)
    profile.coalesce(1).write.json(f"{root}/profile")
    return tx


def cleaning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_invoice_lines(spark, data_dir)
    return cleaning.cleaning_profile(raw, cleaning.clean_transactions(raw))


def lenient_cleaning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.lenient_cleaning_profile(read_invoice_lines(spark, data_dir))


def raw_line_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_invoice_lines(spark, data_dir)
    return cleaning.raw_line_issue_counts(raw, cleaning.clean_transactions(raw))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected raw lines with their reason to the quarantine table and return it."""
    path = work_path(spark, "quarantine", fresh_key())
    return materialize(cleaning.quarantine_rejected_lines(read_invoice_lines(spark, data_dir)), path)


def quantity_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quantity_caps(cleaning.distinct_lines(read_invoice_lines(spark, data_dir)))


def bulk_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.bulk_order_anomalies(read_invoice_lines(spark, data_dir))


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders by how unusual they are, to review fraud and entry errors that caps miss."""
    lines = cleaning.distinct_passing_lines(read_invoice_lines(spark, data_dir)).withColumnRenamed("quantity", "original_quantity")
    return unusual.unusual_orders(lines)


def invoice_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.invoice_date_check(read_invoice_lines(spark, data_dir))


# ---------------------------------------------------------------- sales

def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products(cleaned(spark, data_dir), N_TOP)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_countries(cleaned(spark, data_dir))


def lines_for_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_and_lines(spark, data_dir)[1]


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought on the same invoices as each top product, for bundling advice."""
    ensure_checkpoint_dir(spark)
    top = sales.top_products(cleaned(spark, data_dir), N_TOP).checkpoint()
    return baskets.basket_pairs(cleaning.passing_lines(read_invoice_lines(spark, data_dir)), top, N_TOP)


def cancelled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancellation with the sale it reverses, so that demand can leave out orders that never stood."""
    return cancellations.cancelled_sales(read_invoice_lines(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(cleaned(spark, data_dir))


def trailing_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers, products and orders of the last 7, 30 and 90 days, for every day, from stored daily summaries."""
    path = work_path(spark, "daily_summaries", fresh_key())
    trailing.add_daily_summaries(cleaned(spark, data_dir), path)
    return trailing.trailing_distinct_counts(trailing.daily_summaries(spark, path))


def daily_total_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_total_demand(cleaned(spark, data_dir))


def daily_sku_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sku_demand(cleaned(spark, data_dir))


# ---------------------------------------------------------------- features and forecasts

def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.forecast_features(_top_series(spark, data_dir))


def forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.forecast_eligibility(_top_series(spark, data_dir))


def baseline_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.baseline_holdout_error(features.forecast_features(_top_series(spark, data_dir)))


def demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.demand_stats(_rolling(spark, data_dir).eligible_series)


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.recent_history(_rolling(spark, data_dir).eligible_series)


def rolling_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir).forecast


def forecast_summary_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir).summary


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _boosted(spark, data_dir).holdout


def sku_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _boosted(spark, data_dir).forecast


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _boosted(spark, data_dir).summary


def history_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = _boosted(spark, data_dir)
    history = features.recent_history(fc.eligible_series).select(
        "stock_code", "ds", F.lit("history").alias("kind"), F.col("units").cast("double").alias("units")
    )
    future = fc.forecast.select(
        "stock_code", "ds", F.lit("forecast").alias("kind"), F.col("forecast_units").alias("units")
    )
    return history.unionByName(future)


def catalogue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted model per SKU of the whole catalogue with a span of at least 44 days."""
    return stages.catalogue_forecast(cleaned(spark, data_dir), HORIZON, stages.BOOSTED).summary


def forecast_accuracy_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the boosted model beats the 7-day mean: holdout errors of the whole catalogue by units sold."""
    fc = stages.catalogue_forecast(cleaned(spark, data_dir), HORIZON, stages.BOOSTED)
    return forecast.accuracy_by_volume(fc.series, fc.features, fc.holdout)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's forecasts from three past dates, compared with what was sold."""
    return stages.forecast_backtest(sales.daily_sku_demand(cleaned(spark, data_dir)), HORIZON)


def consistent_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two weeks of daily forecasts for every product, adding up to the shop's own forecast."""
    return shop_forecast.consistent_forecasts(sales.daily_units(cleaned(spark, data_dir)))


# ---------------------------------------------------------------- inventory

def inventory_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.stock_policy(_boosted(spark, data_dir))


def inventory_plan_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.stock_policy(_rolling(spark, data_dir))


def stock_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_at_risk(inventory_plan_rolling_mean(spark, data_dir))


def stock_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_risk_counts(inventory_plan_rolling_mean(spark, data_dir))


def current_stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stock-count feed into a new stock table and return its latest-per-SKU view."""
    path = work_path(spark, "current_stock", fresh_key())
    counts = read_stock_counts(spark, data_dir)
    write_table(inventory.latest_stock_counts(counts), path, mode="append")
    return inventory.latest_stock_counts(spark.read.parquet(path))


def inventory_with_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = inventory.latest_stock_counts(read_stock_counts(spark, data_dir))
    return stages.stock_policy(_rolling(spark, data_dir), stock)


def catalogue_inventory_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    fc = stages.catalogue_forecast(cleaned(spark, data_dir), HORIZON, stages.ROLLING_MEAN)
    return stages.stock_policy(fc)


def purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order what counted stock lacks to its reorder point, for the whole catalogue.

    Orders are kept in one table for each folder of input tables, so a stock
    count is ordered for once, however often the job runs. Returns the orders
    that the latest counts have led to.
    """
    path = work_path(spark, "purchase_orders", stable_key(data_dir))
    stock = inventory.latest_stock_counts(read_stock_counts(spark, data_dir))
    orders = inventory.purchase_orders(catalogue_inventory_plan(spark, data_dir), stock)
    inventory.place_orders(spark, path, orders)
    placed = read_table_or_empty(spark, path, orders.schema).select(orders.columns)
    return placed.join(stock.select("stock_code", "counted_at"), ["stock_code", "counted_at"], "left_semi").select(orders.columns)


def safety_stock_from_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety stock that covers 95% of each product's forecast errors, checked on later dates."""
    return inventory.safety_stock_from_errors(sales.daily_sku_demand(cleaned(spark, data_dir)))


# ---------------------------------------------------------------- purchase costs

def _cleaned_once(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    """The cleaned lines, stored for several uses, and the day of the latest one."""
    tx = materialize(cleaned(spark, data_dir), work_path(spark, "cleaned_lines", fresh_key()))
    return tx, tx.select(F.to_date(F.max("invoice_ts"))).scalar()


def _rolling_plan(tx: DataFrame) -> DataFrame:
    return stages.stock_policy(stages.catalogue_forecast(tx, HORIZON, stages.ROLLING_MEAN))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin of each product and month, at the purchase cost of the day of sale."""
    return costs.product_margin(cleaned(spark, data_dir), read_supplier_offers(spark, data_dir))


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted stock at today's purchase cost, what holding it costs a year, and what is tied up in overstock."""
    tx, today = _cleaned_once(spark, data_dir)
    stock = inventory.latest_stock_counts(read_stock_counts(spark, data_dir))
    return costs.stock_valuation(stock, read_supplier_offers(spark, data_dir), _rolling_plan(tx), today)


def supplier_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to order from: the cheapest supplier in time for each purchase order, or else the fastest."""
    tx, today = _cleaned_once(spark, data_dir)
    plan = _rolling_plan(tx).checkpoint()
    orders = inventory.purchase_orders(plan, inventory.latest_stock_counts(read_stock_counts(spark, data_dir)))
    return costs.supplier_recommendations(orders, read_supplier_offers(spark, data_dir), plan, today)


def clearance_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices that should sell each product's overstock in time, but not below purchase cost."""
    tx, today = _cleaned_once(spark, data_dir)
    plan = _rolling_plan(tx).checkpoint()
    totals = pricing.weekly_totals(tx).checkpoint()
    stock = inventory.latest_stock_counts(read_stock_counts(spark, data_dir))
    valuation = costs.stock_valuation(stock, read_supplier_offers(spark, data_dir), plan, today)
    return costs.clearance_prices(valuation, pricing.average_prices(totals), pricing.pooled_elasticity(pricing.weekly_prices(totals)), plan)


# ---------------------------------------------------------------- pricing

def pooled_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elasticity and price advice for every product; thinly sold ones lean on the whole catalogue."""
    return pricing.pooled_elasticity(pricing.weekly_price_quantity(cleaned(spark, data_dir)))


def weekly_price_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.weekly_price_quantity(cleaned(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_elasticity(pricing.weekly_price_quantity(cleaned(spark, data_dir)))


def current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.current_price(cleaning.distinct_lines(read_invoice_lines(spark, data_dir)))  # caps don't touch prices


def _pricing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    top, lines = top_and_lines(spark, data_dir)
    return stages.price_advice(lines, top, N_TOP)


def pricing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pricing_plan(spark, data_dir)


def estimable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.estimable_prices(_pricing_plan(spark, data_dir))


def pricing_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.pricing_overview(_pricing_plan(spark, data_dir))


def catalogue_pricing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.catalogue_price_advice(cleaned(spark, data_dir))


# ---------------------------------------------------------------- customers

def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm(cleaned(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(cleaned(spark, data_dir))


def scaled_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.scaled_rfm(customers.customer_rfm(cleaned(spark, data_dir)))


def _segments(spark: SparkSession, data_dir: str, k: int = K) -> stages.CustomerSegments:
    rfm = materialize(customers.customer_rfm(cleaned(spark, data_dir)), work_path(spark, "rfm", fresh_key()))
    return stages.customer_segments(rfm, k)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir).segmented


def segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = _segments(spark, data_dir)
    return customers.segment_centroids(seg.scaled, seg.assignment)


def segment_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir).personas


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_share(segment_personas(spark, data_dir))


def vip_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.vip_segment(segment_personas(spark, data_dir))


def customer_segments_rule_based(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = customers.customer_rfm(cleaned(spark, data_dir))
    personas = customers.segment_personas(customers.rule_based_segments(rfm))
    share = customers.segment_share(personas).select("segment", "share_pct")
    return personas.join(share, "segment")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each customer to buy next, learned from all customers' purchases."""
    return recommend.product_recommendations(cleaned(spark, data_dir))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's expected spend over the next 90 days, checked on the last 90."""
    orders = cleaned(spark, data_dir).select("customer_id", "invoice_no", "invoice_ts", "revenue")
    tx = materialize(orders, work_path(spark, "cleaned_lines", fresh_key()))
    return customer_value.customer_value_forecast(tx)


# ---------------------------------------------------------------- reviews

def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.score_reviews(read_reviews(spark, data_dir), read_lexicon(spark, data_dir))


def review_product_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    top = sales.top_products(cleaned(spark, data_dir), N_TOP)
    return reviews.assign_reviews(read_reviews(spark, data_dir), top, N_TOP)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.sentiment_distribution(review_sentiment(spark, data_dir))


def positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.positive_share(review_sentiment(spark, data_dir))


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_reviews(spark, data_dir)
    return reviews.product_sentiment_summary(reviews.score_reviews(feed, read_lexicon(spark, data_dir)), feed)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that recur in negative reviews, for naming complaint themes."""
    return reviews.complaint_terms(read_reviews(spark, data_dir), read_lexicon(spark, data_dir))


def review_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the review feed into a new reviews table keyed by review id and return the table."""
    path = work_path(spark, "reviews_by_day", fresh_key())
    reviews.upsert_reviews(spark, path, read_reviews(spark, data_dir))
    return reviews.read_reviews_table(spark, path)


# ---------------------------------------------------------------- approximate profiles

def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_dataset_profile(cleaning.passing_lines(read_invoice_lines(spark, data_dir)))


def approx_quantity_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quantity_caps(cleaning.distinct_lines(read_invoice_lines(spark, data_dir)))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(cleaned(spark, data_dir), N_TOP)


# ---------------------------------------------------------------- whole runs, summary and exports

def _analysis_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return analysis.analysis_tables(
        read_invoice_lines(spark, data_dir),
        read_reviews(spark, data_dir),
        read_lexicon(spark, data_dir),
        work_path(spark, "analysis", stable_key(data_dir), "runs", fresh_key()),
        analysis.AnalysisParams(),
    )


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analysis on one export with the standard parameters; returns the headline row."""
    return analysis.run_analysis(
        read_invoice_lines(spark, data_dir),
        read_reviews(spark, data_dir),
        read_lexicon(spark, data_dir),
        work_path(spark, "analysis", stable_key(data_dir)),
        analysis.AnalysisParams(),
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysis_tables(spark, data_dir)["executive_summary"]


def report_display_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.report_display_tables(_analysis_tables(spark, data_dir))


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis and export its report tables under the shared work folder."""
    return analysis.export_results(_analysis_tables(spark, data_dir), work_path(spark, "exports", stable_key(data_dir)))


def reload_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report tables, then read them back with declared schemas and check them."""
    root = work_path(spark, "exports", stable_key(data_dir))
    analysis.export_results(_analysis_tables(spark, data_dir), root).collect()
    return analysis.reload_results(spark, root)
