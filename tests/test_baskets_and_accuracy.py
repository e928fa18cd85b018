"""Products bought together, and forecast errors by units sold, on cases worked out by hand."""

from __future__ import annotations

import pytest

from shelfwise.operators import baskets, forecast
from shelfwise.plans import jobs


def test_pairs_of_four_baskets(spark):
    """Baskets {A,B}, {A,B}, {A}, {C}: A and B share 2 of 4, a third more than chance. Null codes pair with nothing."""
    lines = spark.createDataFrame(
        [("1", "A"), ("1", "A"), ("1", "B"), ("2", "B"), ("2", "A"), ("3", "A"), ("3", None), ("4", "C")],
        "invoice_no string, stock_code string")
    top = spark.createDataFrame([(1, "A", "x"), (2, "A", "y")], "product_rank int, stock_code string, description string")
    [row] = baskets.basket_pairs(lines, top, 5).collect()
    assert (row.stock_code, row.pair_rank, row.paired_code, row.invoices_both, row.support) == ("A", 1, "B", 2, 0.5)
    assert row.lift == pytest.approx(4 / 3)


def test_accuracy_bands_start_at_powers_of_ten(spark):
    series = spark.createDataFrame([("A", 9), ("B", 4), ("B", 6), ("C", 99)], "stock_code string, units long")
    feats = spark.createDataFrame([(c, False, 5, 3.0) for c in "ABC"] + [("A", True, 50, 0.0)],
                                  "stock_code string, is_train boolean, units long, rolling_7 double")
    holdout = spark.createDataFrame([("A", 5.0, 4.0), ("B", 5.0, 3.0), ("C", 5.0, 9.0)],
                                    "stock_code string, units double, prediction double")
    rows = sorted(tuple(r) for r in forecast.accuracy_by_volume(series, feats, holdout).collect())
    assert rows == [(1, 1, 1.0, 2.0, 1), (10, 2, 3.0, 2.0, 0)]


def test_every_forecast_product_is_in_one_band(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.forecast_accuracy_by_volume(spark, folder).collect()
    assert sum(r.skus for r in rows) == jobs.catalogue_forecast(spark, folder).count()
    assert all(0 <= r.model_better <= r.skus and r.mae_model >= 0 and r.mae_baseline >= 0 for r in rows)
