"""Jobs on purchase costs, pooled elasticity and forecast errors return the same rows as their SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, trailing
from shelfwise.operators.inventory import safety_stock_from_errors
from shelfwise.plans import costs_sql, jobs
from shelfwise.sources.tables import read_invoice_lines
from tests.conftest import assert_same_rows, duck_run
from tests.rows import daily_series

CASES = {
    "product_margin": (jobs.product_margin, costs_sql.PRODUCT_MARGIN_SQL),
    "stock_valuation": (jobs.stock_valuation, costs_sql.STOCK_VALUATION_SQL),
    "supplier_recommendations": (jobs.supplier_recommendations, costs_sql.SUPPLIER_RECOMMENDATIONS_SQL),
    "clearance_prices": (jobs.clearance_prices, costs_sql.CLEARANCE_PRICES_SQL),
    "pooled_elasticity": (jobs.pooled_elasticity, costs_sql.POOLED_ELASTICITY_SQL),
    "safety_stock_from_errors": (jobs.safety_stock_from_errors, costs_sql.SAFETY_STOCK_FROM_ERRORS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, f"{data_root}/sf0.001").toPandas(), duck_run(sql, f"{data_root}/sf0.001"), rel=1e-7)


def test_the_promised_service_level_holds_later(spark):
    draw = np.random.default_rng(2)
    series = daily_series(spark, "A", dt.date(2023, 1, 1), draw.poisson(20, 700))
    for code in "BCDE":
        series = series.union(daily_series(spark, code, dt.date(2023, 1, 1), draw.poisson(3, 700) * draw.integers(1, 9, 700)))
    assert 90 <= safety_stock_from_errors(series).agg(F.avg("met_pct")).first()[0] <= 100
    assert safety_stock_from_errors(daily_series(spark, "A", dt.date(2023, 1, 1), [1] * 68)).count() == 0


def test_daily_summaries_answer_any_period(spark, data_root, tmp_path):
    tx = cleaning.clean_transactions(read_invoice_lines(spark, f"{data_root}/sf0.001")).checkpoint()
    path = str(tmp_path / "summaries")
    # Late lines and repeated ones come in later batches.
    for part in ("quantity % 2 = 0", "quantity % 2 = 1", "quantity < 5"):
        trailing.add_daily_summaries(tx.where(part), path)
    summaries = trailing.daily_summaries(spark, path)
    days = tx.selectExpr("to_date(invoice_ts) ds", "customer_id", "stock_code", "invoice_no").toPandas()
    got = trailing.trailing_distinct_counts(summaries).collect()
    first, last = days["ds"].min(), days["ds"].max()
    assert len(got) == 3 * ((last - first).days + 1)
    for r in got[::7]:
        own = days[(days["ds"] <= r.ds) & (days["ds"] > r.ds - dt.timedelta(days=r.window_days))]
        for found, column in ((r.approx_customers, "customer_id"), (r.approx_products, "stock_code"), (r.approx_invoices, "invoice_no")):
            assert abs(found - own[column].nunique()) <= max(1, 0.05 * own[column].nunique())
    year = trailing.distinct_between(summaries, "2000-01-01", "2100-01-01").first()
    assert abs(year.approx_invoices - days["invoice_no"].nunique()) <= 0.05 * days["invoice_no"].nunique()
    assert trailing.distinct_between(summaries, "1999-01-01", "1999-12-31").first().approx_customers == 0
