"""The analysis stages as DataFrame functions: cleaned lines in, result tables out.

These are the building blocks a team composes over its own sources:

* ``demand_forecast(tx, n_top, horizon, model)``: top products, their daily
  series, features, holdout predictions, forecast and summary;
* ``stock_policy(forecast, stock=None, lead_time, z)``: safety stock,
  reorder point, cover and status per forecast product;
* ``price_advice(tx, products)``: current price, elasticity and the
  recommended move per ranked product;
* ``customer_segments(rfm, k)``: scaled RFM, k-means segments and personas;
* ``review_scores(reviews, lexicon, products, n)``: scores and the product
  each review is about.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import customers, features, forecast, inventory, pricing, reviews, sales
from shelfwise.session import ensure_checkpoint_dir

BOOSTED, ROLLING_MEAN = "boosted", "rolling_mean"


@dataclass
class DemandForecast:
    """Everything one forecast run produces, as lazy DataFrames."""

    products: DataFrame        # top_products rows
    series: DataFrame          # gap-filled daily units of the chosen codes
    features: DataFrame        # feature rows of the codes with enough history
    holdout: DataFrame         # (stock_code, ds, units, prediction) on holdout days
    forecast: DataFrame        # (stock_code, step, ds, forecast_units)
    summary: DataFrame         # one row per forecast code
    model: str

    @property
    def eligible_series(self) -> DataFrame:
        """Daily series of the codes that could be forecast."""
        return self.series.join(self.features.select("stock_code").distinct(), "stock_code", "left_semi")


def best_ranked(products: DataFrame) -> DataFrame:
    """Description and units of each code's best-ranked row (a code ranked twice keeps its first)."""
    best = sales.top_product_codes(products).withColumnRenamed("best_rank", "product_rank")
    return products.join(best, ["stock_code", "product_rank"]).select("stock_code", "description", "total_units")


def forecast_summary(feats: DataFrame, holdout: DataFrame, fc: DataFrame, products: DataFrame | None,
                     exact_rolling: bool = False) -> DataFrame:
    """Per forecast code: units sold, model and baseline holdout errors, mean forecast."""
    out = (
        feats.select("stock_code").distinct()
        .join(forecast.model_error(holdout, exact_rolling), "stock_code", "left")
        .join(features.baseline_holdout_error(feats).select("stock_code", "mae_baseline"), "stock_code", "left")
        .join(forecast.mean_forecast(fc), "stock_code", "left")
    )
    if products is None:
        return out.select("stock_code", "mae_model", "mae_baseline", "avg_daily_forecast")
    return out.join(best_ranked(products), "stock_code", "left").select(
        "stock_code", "description", "total_units", "mae_model", "mae_baseline", "avg_daily_forecast"
    )


def fitted_models(feats: DataFrame, horizon: int = forecast.DEFAULT_HORIZON) -> DataFrame:
    """The boosted model output, checkpointed so each SKU's model is fitted once."""
    ensure_checkpoint_dir(feats.sparkSession)
    return forecast.boosted_model_output(feats, horizon).checkpoint()


def forecast_from_series(series: DataFrame, products: DataFrame | None, horizon: int = forecast.DEFAULT_HORIZON,
                         model: str = BOOSTED) -> DemandForecast:
    """Forecast every code of a gap-filled daily series that has enough history.

    The series is checkpointed first: features, demand statistics, recent
    history and the rolling forecast all read it.
    """
    if model not in (BOOSTED, ROLLING_MEAN):
        raise ValueError(f"model must be '{BOOSTED}' or '{ROLLING_MEAN}', got {model!r}")
    ensure_checkpoint_dir(series.sparkSession)
    series = series.checkpoint()
    if model == BOOSTED:
        feats = features.forecast_features(series)
        output = fitted_models(feats, horizon)
        holdout, fc = forecast.holdout_predictions(output), forecast.model_forecast(output)
        summary = forecast_summary(feats, holdout, fc, products)
    else:
        feats = features.forecast_features(series)
        eligible = series.join(feats.select("stock_code").distinct(), "stock_code", "left_semi")
        holdout = forecast.rolling_mean_holdout(feats)
        fc = forecast.rolling_mean_forecast(eligible, horizon)
        summary = forecast_summary(feats, holdout, fc, products, exact_rolling=True)
    return DemandForecast(products, series, feats, holdout, fc, summary, model)


def demand_forecast(tx: DataFrame, n_top: int = sales.DEFAULT_TOP_PRODUCTS,
                    horizon: int = forecast.DEFAULT_HORIZON, model: str = BOOSTED) -> DemandForecast:
    """Forecast the top ``n_top`` products' daily demand ``horizon`` days ahead."""
    products = sales.top_products(tx, n_top)
    lines = sales.lines_for_products(tx, products, n_top)
    return forecast_from_series(sales.daily_sku_demand(lines), products, horizon, model)


def catalogue_forecast(tx: DataFrame, horizon: int = forecast.DEFAULT_HORIZON, model: str = BOOSTED) -> DemandForecast:
    """Forecast every code of the catalogue with enough history."""
    return forecast_from_series(sales.daily_sku_demand(tx), None, horizon, model)


def forecast_backtest(series: DataFrame, horizon: int = forecast.DEFAULT_HORIZON, folds: int = 3) -> DataFrame:
    """Forecasts repeated from ``folds`` past dates, each day ahead beside the units sold on it.

    The cutoffs lie 1, 2, ... horizons before a SKU's last day. A model is fitted
    for each from the days up to it alone; a cutoff with too little history is
    skipped. Every SKU and cutoff is a series of its own, so all are fitted in parallel.
    """
    ensure_checkpoint_dir(series.sparkSession)
    last = F.max("ds").over(Window.partitionBy("stock_code"))
    each = series.withColumn("last_ds", last).withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds)))).select(
        F.concat_ws(":", "fold", "stock_code").alias("stock_code"), "ds", "units",
        F.expr(f"date_sub(last_ds, fold * {int(horizon)})").alias("cutoff")).checkpoint()
    history = each.filter("ds <= cutoff").select("stock_code", "ds", "units")
    feats = features.forecast_features(history)
    modelled = forecast.model_forecast(fitted_models(feats, horizon))
    baseline = forecast.rolling_mean_forecast(history, horizon).withColumnRenamed("forecast_units", "baseline_units")
    return modelled.join(baseline, ["stock_code", "step", "ds"]).join(each, ["stock_code", "ds"]).select(
        F.substring_index("stock_code", ":", 1).alias("fold"), "*").select(
        F.expr("substring(stock_code, length(fold) + 2)").alias("stock_code"),
        "cutoff", "step", "ds", "units", "forecast_units", "baseline_units")


def stock_policy(fc: DemandForecast, stock: DataFrame | None = None, lead_time: int = inventory.LEAD_TIME_DAYS,
                 z: float = inventory.SERVICE_Z) -> DataFrame:
    """Stock policy per forecast code; ``stock`` (stock_code, on_hand) replaces the demand proxy."""
    return inventory.inventory_plan(features.demand_stats(fc.eligible_series), fc.summary, stock, lead_time, z)


def price_advice(tx: DataFrame, products: DataFrame, max_products: int = sales.DEFAULT_TOP_PRODUCTS) -> DataFrame:
    """Price advice per ranked product, from all lines of its code."""
    lines = sales.lines_for_products(tx, products, max_products)
    return pricing.pricing_plan(products, catalogue_price_advice(lines))


def catalogue_price_advice(tx: DataFrame) -> DataFrame:
    """Price advice for every code in ``tx``; its weekly totals are checkpointed, as prices and elasticities read them."""
    ensure_checkpoint_dir(tx.sparkSession)
    totals = pricing.weekly_totals(tx).checkpoint()
    return pricing.pricing_advice(
        pricing.average_prices(totals), pricing.price_elasticity(pricing.weekly_prices(totals))
    )


@dataclass
class CustomerSegments:
    rfm: DataFrame
    scaled: DataFrame
    assignment: DataFrame      # (customer_id, segment)
    segmented: DataFrame       # rfm with segment
    personas: DataFrame


def customer_segments(rfm: DataFrame, k: int = customers.DEFAULT_K, starts: int = customers.DEFAULT_STARTS,
                      seed: int = customers.DEFAULT_SEED) -> CustomerSegments:
    """k-means segments of scaled RFM (best of ``starts``) and their personas.

    ``rfm`` should be a stored table (it is read once per k-means pass); the
    assignment is checkpointed so later results see one fitted model.
    """
    ensure_checkpoint_dir(rfm.sparkSession)
    scaled = customers.scaled_rfm(rfm)
    centres, points = customers.fit_segments(scaled, k, starts, seed)
    assignment = customers.assign_segments(centres, points).checkpoint()
    points.unpersist()
    segmented = customers.customer_segments(rfm, assignment)
    return CustomerSegments(rfm, scaled, assignment, segmented, customers.segment_personas(segmented))


def review_scores(feed: DataFrame, lexicon: DataFrame, products: DataFrame | None = None,
                  max_products: int = sales.DEFAULT_TOP_PRODUCTS) -> DataFrame:
    """Scored reviews, with the product each is about when ranked products are given."""
    scored = reviews.score_reviews(feed, lexicon)
    if products is None:
        return scored
    assigned = reviews.assign_reviews(feed, products, max_products).select("review_id", "product_code")
    return scored.join(assigned, "review_id", "left").withColumn(
        "product_code", F.coalesce(F.col("product_code"), F.col("stock_code"))
    )
