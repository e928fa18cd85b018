"""Demand-model features, eligibility, baseline error and demand statistics.

All work here runs on gap-filled daily series, one row per SKU and day, so a
SKU's window partition is bounded by its calendar span rather than by how
many lines it sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import half_even

LAGS = (1, 2, 3, 7, 14)
ROLLING_DAYS = 7
MIN_FEATURE_ROWS = 30
TRAIN_SHARE = 0.85
RECENT_DAYS = 60

FEATURE_COLUMNS = ("dow", "day", "month", "lag_1", "lag_2", "lag_3", "lag_7", "lag_14", "rolling_7")



def _by_day():
    return Window.partitionBy("stock_code").orderBy("ds")


def _per_sku():
    return Window.partitionBy("stock_code")


def add_calendar_and_lags(series: DataFrame, lags=LAGS, rolling_days: int = ROLLING_DAYS) -> DataFrame:
    """Day of week (Monday 0), day of month, month, lagged units and the trailing mean.

    ``rolling_7`` is the mean of the ``rolling_days`` days before today and is
    null until all of them exist.
    """
    trailing = _by_day().rowsBetween(-rolling_days, -1)
    out = series.select(
        "stock_code",
        "ds",
        "units",
        F.weekday("ds").alias("dow"),
        F.dayofmonth("ds").alias("day"),
        F.month("ds").alias("month"),
        *[F.lag("units", k).over(_by_day()).cast("double").alias(f"lag_{k}") for k in lags],
        F.when(F.count("units").over(trailing) == rolling_days, F.avg("units").over(trailing))
        .alias(f"rolling_{rolling_days}"),
    )
    return out


def forecast_features(series: DataFrame, min_rows: int = MIN_FEATURE_ROWS,
                      train_share: float = TRAIN_SHARE) -> DataFrame:
    """Feature rows of eligible SKUs with their chronological train/holdout split.

    Rows lacking a lag are dropped; SKUs with fewer than ``min_rows`` rows left
    are dropped entirely. ``is_train`` marks the first floor(0.85 n) rows.
    """
    featured = add_calendar_and_lags(series)
    complete = featured.filter(
        F.col(f"lag_{max(LAGS)}").isNotNull() & F.col(f"rolling_{ROLLING_DAYS}").isNotNull()
    )
    counted = complete.withColumn("_n", F.count(F.lit(1)).over(_per_sku())).filter(F.col("_n") >= min_rows)
    row_no = F.row_number().over(_by_day())
    return counted.select(
        "stock_code",
        "ds",
        "units",
        *FEATURE_COLUMNS,
        row_no.cast("int").alias("row_no"),
        (row_no <= F.floor(F.lit(float(train_share)) * F.col("_n").cast("double"))).alias("is_train"),
    )


def forecast_eligibility(series: DataFrame, min_rows: int = MIN_FEATURE_ROWS,
                         train_share: float = TRAIN_SHARE) -> DataFrame:
    """Per SKU: calendar span, feature rows, whether it can be forecast, and the split sizes."""
    span = series.groupBy("stock_code").agg(F.count(F.lit(1)).cast("int").alias("span_days"))
    feature_rows = F.greatest(F.col("span_days") - max(LAGS), F.lit(0))
    eligible = F.col("feature_rows") >= min_rows
    train = F.floor(F.lit(float(train_share)) * F.col("feature_rows").cast("double")).cast("int")
    return (
        span.withColumn("feature_rows", feature_rows.cast("int"))
        .withColumn("eligible", eligible)
        .withColumn("train_rows", F.when(eligible, train).otherwise(F.lit(0)).cast("int"))
        .withColumn(
            "holdout_rows",
            F.when(eligible, F.col("feature_rows") - F.col("train_rows")).otherwise(F.lit(0)).cast("int"),
        )
    )


def baseline_holdout_error(features: DataFrame) -> DataFrame:
    """Mean absolute error of the trailing 7-day mean on each SKU's holdout rows.

    The trailing mean is s/7 for an integer sum s, so |units - s/7| is summed
    as the exact integer |7 units - s| and divided once at the end.
    """
    window_sum = F.rint(F.col(f"rolling_{ROLLING_DAYS}") * ROLLING_DAYS)
    err = F.abs(F.col("units") * ROLLING_DAYS - window_sum)
    return (
        features.filter(~F.col("is_train"))
        .groupBy("stock_code")
        .agg(F.count(F.lit(1)).cast("int").alias("holdout_rows"), F.sum(err).alias("_err"))
        .select(
            "stock_code",
            "holdout_rows",
            half_even(F.col("_err") / (F.col("holdout_rows") * float(ROLLING_DAYS)), 2).alias("mae_baseline"),
        )
    )


def demand_stats(series: DataFrame) -> DataFrame:
    """Days, mean and sample standard deviation of each SKU's whole zero-filled series.

    The variance is (n sum(x^2) - sum(x)^2) / (n (n - 1)) over exact integer
    sums, so it does not depend on the order rows are added in.
    """
    x = F.col("units")
    stats = series.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x.cast("decimal(38,0)")).alias("sx"),
        F.sum((x * x).cast("decimal(38,0)")).alias("sxx"),
    )
    n = F.col("n")
    numerator = (n.cast("decimal(38,0)") * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    variance = F.try_divide(numerator, (n * (n - 1)).cast("double"))
    return stats.select(
        "stock_code",
        n.cast("int").alias("days"),
        (F.col("sx").cast("double") / n.cast("double")).alias("mean_units"),
        F.when(n > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("std_units"),
    )


def recent_history(series: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """The last ``days`` rows of each SKU's daily series."""
    newest_first = Window.partitionBy("stock_code").orderBy(F.desc("ds"))
    return (
        series.withColumn("_r", F.row_number().over(newest_first))
        .filter(F.col("_r") <= days)
        .select("stock_code", "ds", "units")
    )
