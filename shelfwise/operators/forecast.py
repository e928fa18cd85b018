"""Daily demand forecasts per SKU.

Two models share one output shape, ``(stock_code, step, ds, forecast_units)``:

* the rolling mean, where each future day is the mean of the seven days
  before it (true units first, then earlier forecasts). It is computed with
  Spark SQL higher-order functions on one row per SKU, so it needs no Python;
* boosted regression trees, one independent model per SKU, fitted on the
  SKU's training rows and rolled forward a day at a time with predictions
  floored at 0 and fed back into the lags. One pandas pass over each task's
  SKUs, some at a time, fits the models, scores the holdouts and produces the
  forecasts.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import half_even
from shelfwise.operators.boosting import BoostParams, fit_together, predict_each
from shelfwise.operators.features import FEATURE_COLUMNS, LAGS, ROLLING_DAYS

DEFAULT_HORIZON = 14
MIN_HORIZON, MAX_HORIZON = 7, 30

MODEL_OUTPUT_SCHEMA = (
    "stock_code string, kind string, step int, ds date, units double, prediction double"
)
MODEL_PARTITIONS_PER_CORE = 4
#: Models that a task grows in step (see ``fit_together``), or up to twice as many at its end.
MODELS_AT_ONCE = 32
KIND_HOLDOUT = "holdout"
KIND_FORECAST = "forecast"


def _check_horizon(horizon: int) -> None:
    if not MIN_HORIZON <= horizon <= MAX_HORIZON:
        raise ValueError(f"horizon must be between {MIN_HORIZON} and {MAX_HORIZON} days, got {horizon}")


def _forecast_rows(per_sku: DataFrame, values: str, horizon: int) -> DataFrame:
    return per_sku.select(
        "stock_code", "last_ds", F.posexplode(F.slice(values, ROLLING_DAYS + 1, horizon)).alias("pos", "v")
    ).select(
        "stock_code",
        (F.col("pos") + 1).cast("int").alias("step"),
        F.date_add("last_ds", F.col("pos") + 1).alias("ds"),
        F.col("v").alias("forecast_units"),
    )


def rolling_mean_forecast(series: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Recursive 7-day-mean forecast for ``horizon`` days after each SKU's last day.

    Only each SKU's last seven values leave the shuffle; the recursion runs
    as an ``aggregate`` over an array on that single row.
    """
    _check_horizon(horizon)
    newest_first = Window.partitionBy("stock_code").orderBy(F.desc("ds"))
    last = (
        series.withColumn("_r", F.row_number().over(newest_first))
        .filter(F.col("_r") <= ROLLING_DAYS)
        .groupBy("stock_code")
        .agg(
            F.max("ds").alias("last_ds"),
            F.sort_array(F.collect_list(F.struct("ds", F.col("units").cast("double").alias("u")))).alias("tail"),
        )
        .filter(F.size("tail") == ROLLING_DAYS)
    )

    def mean_of_last(acc):
        window = F.slice(acc, -ROLLING_DAYS, ROLLING_DAYS)
        return F.aggregate(window, F.lit(0.0), lambda s, x: s + x) / float(ROLLING_DAYS)

    grown = last.select(
        "stock_code",
        "last_ds",
        F.aggregate(
            F.sequence(F.lit(1), F.lit(horizon)),
            F.transform("tail", lambda t: t["u"]),
            lambda acc, _: F.concat(acc, F.array(mean_of_last(acc))),
        ).alias("values"),
    )
    return _forecast_rows(grown, "values", horizon)


def _calendar_row(day) -> list[float]:
    return [float(day.weekday()), float(day.day), float(day.month)]


def _first_rows(codes: pd.Series) -> np.ndarray:
    """Where each run of equal codes begins, and the number of rows; nulls are equal."""
    return np.r_[0, np.flatnonzero(np.diff(pd.factorize(codes)[0])) + 1, len(codes)]


def fit_and_forecast(pdf: pd.DataFrame, horizon: int, params: BoostParams) -> pd.DataFrame:
    """Fit a model on each SKU's training rows, score its holdout and roll it forward.

    ``pdf`` holds the whole series of some SKUs, in order of code and day.
    """
    begin = _first_rows(pdf["stock_code"])
    skus, ds = pdf["stock_code"].to_numpy(dtype=object), pdf["ds"].to_numpy()
    X = pdf[list(FEATURE_COLUMNS)].to_numpy(dtype=np.float64)
    y = pdf["units"].to_numpy(dtype=np.float64)
    train = pdf["is_train"].to_numpy(dtype=bool)
    spans = [slice(a, b) for a, b in zip(begin, begin[1:])]
    models = fit_together([(X[s][train[s]], y[s][train[s]]) for s in spans], params)

    scored = [model.predict(X[s][~train[s]]) for model, s in zip(models, spans) if not train[s].all()]
    holdout = pd.DataFrame(
        {
            "stock_code": skus[~train],
            "kind": KIND_HOLDOUT,
            "step": pd.array([None] * int((~train).sum()), dtype="Int32"),
            "ds": ds[~train],
            "units": y[~train],
            "prediction": np.concatenate([np.zeros(0), *scored]),
        }
    )

    last = begin[1:] - 1
    history = np.array([y[s][-max(LAGS):] for s in spans])
    days = []
    for step in range(1, horizon + 1):
        days.append([day + timedelta(days=step) for day in ds[last]])
        lags = np.ascontiguousarray(history[:, [-k for k in LAGS]])
        trailing = np.ascontiguousarray(history[:, -ROLLING_DAYS:]).mean(axis=1)
        rows = np.c_[[_calendar_row(day) for day in days[-1]], lags, trailing]
        history = np.c_[history, np.maximum(0.0, predict_each(models, rows))]
    forecast = pd.DataFrame(
        {
            "stock_code": np.tile(skus[last], horizon),
            "kind": KIND_FORECAST,
            "step": pd.array(np.repeat(np.arange(1, horizon + 1), len(spans)), dtype="Int32"),
            "ds": [day for step in days for day in step],
            "units": np.nan,
            "prediction": history[:, -horizon:].T.ravel(),
        }
    )
    return pd.concat([holdout, forecast], ignore_index=True)


def boosted_model_output(features: DataFrame, horizon: int = DEFAULT_HORIZON,
                         params: BoostParams = BoostParams()) -> DataFrame:
    """Holdout predictions and forecasts of one boosted model per SKU.

    ``features`` are the rows of ``forecast_features``. A task holds the daily
    rows of at most a few times ``MODELS_AT_ONCE`` SKUs, so its memory is bounded by their calendar span.
    Rows of kind ``holdout`` carry the true units and the unfloored
    prediction; rows of kind ``forecast`` carry the step and the floored
    prediction.
    """
    _check_horizon(horizon)
    from shelfwise.session import ship_package

    ship_package(features.sparkSession)
    needed = ["stock_code", "ds", "units", *FEATURE_COLUMNS, "is_train"]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in batches:
            held = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
            begin = _first_rows(held["stock_code"])
            # The last SKU may go on in the next batch, and a few left over would take as long as many.
            while len(begin) > 2 * MODELS_AT_ONCE + 1:
                yield fit_and_forecast(held.iloc[: begin[MODELS_AT_ONCE] - begin[0]], horizon, params)
                held, begin = held.iloc[begin[MODELS_AT_ONCE] - begin[0] :], begin[MODELS_AT_ONCE:]
        if held is not None and len(held):
            yield fit_and_forecast(held, horizon, params)

    spark = features.sparkSession
    # The input is small next to the work per row (one model per SKU), so
    # adaptive execution would fold it into very few tasks. A repartition with
    # an explicit number is never coalesced. Several partitions per core even
    # out the uneven work of hash partitions.
    parts = max(MODEL_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (
        features.select(*needed)
        .repartition(parts, "stock_code")
        .sortWithinPartitions("stock_code", "ds")
        .mapInPandas(fit, MODEL_OUTPUT_SCHEMA)
    )


def holdout_predictions(model_output: DataFrame) -> DataFrame:
    """One-step-ahead holdout predictions: true units and the raw prediction."""
    return model_output.filter(F.col("kind") == KIND_HOLDOUT).select(
        "stock_code", "ds", F.col("units").cast("long").alias("units"), "prediction"
    )


def model_forecast(model_output: DataFrame) -> DataFrame:
    """The recursive forecast rows of a model output."""
    return model_output.filter(F.col("kind") == KIND_FORECAST).select(
        "stock_code", "step", "ds", F.col("prediction").alias("forecast_units")
    )


def rolling_mean_holdout(features: DataFrame) -> DataFrame:
    """Holdout 'predictions' of the rolling-mean model: the trailing mean itself."""
    return features.filter(~F.col("is_train")).select(
        "stock_code", "ds", "units", F.col(f"rolling_{ROLLING_DAYS}").alias("prediction")
    )


def model_error(holdout: DataFrame, exact_rolling: bool = False) -> DataFrame:
    """Mean absolute holdout error per SKU, rounded half-even to 2 places.

    With ``exact_rolling`` the prediction is a 7-day mean s/7 and the error is
    summed as the exact integer |7 units - s|.
    """
    if exact_rolling:
        err = F.abs(F.col("units") * ROLLING_DAYS - F.rint(F.col("prediction") * ROLLING_DAYS))
        scale = float(ROLLING_DAYS)
    else:
        err = F.abs(F.col("prediction") - F.col("units"))
        scale = 1.0
    return holdout.groupBy("stock_code").agg(
        half_even(F.sum(err) / (F.count(F.lit(1)) * scale), 2).alias("mae_model")
    )


def mean_forecast(forecast: DataFrame) -> DataFrame:
    """Mean forecast units per day over the horizon, rounded half-even to 1 place."""
    return forecast.groupBy("stock_code").agg(half_even(F.avg("forecast_units"), 1).alias("avg_daily_forecast"))


def accuracy_by_volume(series: DataFrame, features: DataFrame, holdout: DataFrame) -> DataFrame:
    """Mean holdout errors of the model and of the trailing 7-day mean, per band of units sold.

    A band runs from one power of ten to the next. Each SKU weighs the same,
    its errors are not rounded, and ``model_better`` counts the SKUs whose
    model has the smaller error.
    """
    sold = series.groupBy("stock_code").agg(F.sum("units").alias("total_units"))
    model = holdout.groupBy("stock_code").agg(F.avg(F.abs(F.col("prediction") - F.col("units"))).alias("mae_model"))
    trailing = features.filter(~F.col("is_train")).groupBy("stock_code").agg(
        F.avg(F.abs(F.col("units") - F.col(f"rolling_{ROLLING_DAYS}"))).alias("mae_baseline")
    )
    digits = F.length(F.col("total_units").cast("string"))
    return (
        model.join(trailing, "stock_code").join(sold, "stock_code")
        .groupBy(F.rpad(F.lit("1"), digits, "0").cast("long").alias("band_from"))
        .agg(
            F.count(F.lit(1)).alias("skus"),
            F.avg("mae_model").alias("mae_model"),
            F.avg("mae_baseline").alias("mae_baseline"),
            F.count_if(F.col("mae_model") < F.col("mae_baseline")).alias("model_better"),
        )
    )
