"""Demand forecasts kept current while orders stream in.

Each micro-batch first adds its lines to the running daily totals. Products that
it brought lines of are then forecast again from their whole daily series, and
the new forecasts are appended under the batch's number. A product's newest
forecast counts. A batch that is replayed after a failure writes nothing twice
and finds the same totals, so a restart changes no forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import forecast, sales
from shelfwise.plans import stages
from shelfwise.plans.store import read_table_or_empty, read_table_or_none, write_table
from shelfwise.schema import RAW_SCHEMA
from shelfwise.streaming import feeds

_FORECASTS = f"stock_code string, step int, ds date, forecast_units double, baseline_units double, {feeds.BATCH} long"


def forecast_batch(batch: DataFrame, batch_id: int, root: str, horizon: int = forecast.DEFAULT_HORIZON, n_lines: int | None = None) -> None:
    """Add a batch's lines to the totals, and forecast the products it touched."""
    spark = batch.sparkSession
    feeds.process_line_batch(batch, batch_id, root, n_lines)
    written = read_table_or_none(spark, f"{root}/forecasts")
    if written is not None and not written.filter(F.col(feeds.BATCH) == batch_id).isEmpty():
        return
    touched = read_table_or_empty(spark, f"{root}/sku_day", f"{feeds.STREAMED_UNITS}, {feeds.BATCH} long").filter(F.col(feeds.BATCH) == batch_id)
    units = feeds.streamed_daily_sku_units(spark, root).join(touched.select("stock_code").distinct(), "stock_code", "left_semi")
    found = stages.forecast_from_series(sales.fill_calendar_gaps(units.select("stock_code", "ds", "units")), None, horizon)
    baseline = forecast.rolling_mean_forecast(found.eligible_series, horizon).withColumnRenamed("forecast_units", "baseline_units")
    both = found.forecast.join(baseline, ["stock_code", "step", "ds"]).withColumn(feeds.BATCH, F.lit(batch_id))
    write_table(both, f"{root}/forecasts", mode="append", partition_by=[feeds.BATCH])


def run_demand_forecast(spark: SparkSession, source_folder: str, root: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Forecast demand from the invoice-line feed into ``root``; rerunning resumes from the checkpoint."""
    raw = feeds.stream_table(spark, source_folder, "invoice_lines", RAW_SCHEMA, max_files_per_trigger)
    return feeds.run_on_clean_lines(raw, lambda lines, batch_id, n_lines: forecast_batch(lines, batch_id, root, n_lines=n_lines), f"{root}/_checkpoint", available_now)


def streamed_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The newest forecast of every product."""
    stored = read_table_or_empty(spark, f"{root}/forecasts", _FORECASTS)
    newest = stored.groupBy("stock_code", "step").agg(F.max(F.struct(feeds.BATCH, "ds", "forecast_units", "baseline_units")).alias("f"))
    return newest.select("stock_code", "step", "f.ds", "f.forecast_units", "f.baseline_units")
