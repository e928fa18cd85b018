"""Daily forecasts of every product and of the whole shop that agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import broadcast_bounded
from shelfwise.session import ensure_checkpoint_dir

HORIZON = 14
#: Days that a level, and days that the shape of a week, is taken from.
LEVEL_DAYS, WEEKDAY_DAYS = 28, 56


def consistent_forecasts(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts for the days after the last sale day, and a check for as many days up to it from earlier sales alone.

    ``daily`` has the units of each product and day with sales. The shop's total
    follows its own last four weeks, shaped by its last eight weeks' weekdays,
    which single products are too thin to show. Each product gets the share of
    it that it had in the last four weeks, counted from its first sale if later.
    A day's product forecasts therefore add up to its total.
    """
    ensure_checkpoint_dir(daily.sparkSession)
    daily = daily.select("stock_code", "ds", "units").checkpoint()
    last = daily.select(F.max("ds")).scalar()
    folds = daily.withColumn("cutoff", F.explode(F.array(last, F.date_sub(last, horizon)))).filter("ds <= cutoff")
    age = F.date_diff("cutoff", "ds")
    recent = F.sum(F.when(age < LEVEL_DAYS, F.col("units")).otherwise(0))
    products = folds.groupBy("cutoff", "stock_code").agg(
        (recent / F.least(F.lit(LEVEL_DAYS), F.max(age) + 1)).alias("level"))
    shop = folds.groupBy("cutoff", "ds").agg(F.sum("units").alias("units"))
    past = [F.sum(F.when((age < WEEKDAY_DAYS) & (F.weekday("ds") == day), F.col("units")).otherwise(0)) for day in range(7)]
    weeks = shop.groupBy("cutoff").agg(F.sum(F.when(age < LEVEL_DAYS, F.col("units")).otherwise(0)).alias("month"), F.array(*past).alias("weekdays"))
    steps = weeks.join(products.groupBy("cutoff").agg(F.sum("level").alias("levels")), "cutoff").withColumn(
        "ds", F.explode(F.sequence(F.date_add("cutoff", 1), F.date_add("cutoff", horizon))))
    week = F.aggregate("weekdays", F.lit(0).cast("long"), lambda a, b: a + b)
    # Mean units a day, times how much of a week's sales fall on this weekday.
    total = F.coalesce(F.try_divide(F.col("month") * 7 / LEVEL_DAYS * F.get("weekdays", F.weekday("ds")), week), F.lit(0.0))
    steps = steps.select("cutoff", "ds", "levels", total.alias("total_forecast"))
    found = products.join(broadcast_bounded(steps, 2 * horizon), "cutoff").join(daily, ["stock_code", "ds"], "left")
    share = F.coalesce(F.try_divide("level", "levels"), F.lit(0.0))
    return found.select("stock_code", "ds", (F.col("total_forecast") * share).alias("forecast_units"), "total_forecast",
                        F.when(F.col("ds") <= last, F.coalesce("units", F.lit(0)).cast("long")).alias("units"))
