"""Approximate profiles stay within their stated bounds; the full run agrees with the single jobs."""

from __future__ import annotations

import math
import tempfile

from shelfwise.operators import approx, cleaning
from shelfwise.plans import analysis, jobs
from shelfwise.sources.tables import read_invoice_lines, read_lexicon, read_reviews


def test_approximate_profile_and_caps_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    raw = read_invoice_lines(spark, d)
    tx = cleaning.clean_transactions(raw)
    exact = cleaning.cleaning_profile(raw, tx).collect()[0]
    est = approx.approx_dataset_profile(tx).collect()[0]
    for a, e in [("approx_customers", "n_customers"), ("approx_products", "n_products"),
                 ("approx_countries", "n_countries"), ("approx_invoices", "n_invoices")]:
        assert abs(est[a] - exact[e]) <= 0.05 * exact[e]
    lines = cleaning.distinct_lines(raw)
    quantities = {}
    for r in lines.filter("stock_code is not null").select("stock_code", "quantity").collect():
        quantities.setdefault(r.stock_code, []).append(r.quantity)
    for r in approx.approx_quantity_caps(lines).collect():
        qs = sorted(quantities[r.stock_code])
        target = 0.995 * (len(qs) - 1)
        bound = max(1.0, 0.001 * len(qs))
        ranks = [i for i, q in enumerate(qs) if q == r.approx_cap]
        assert ranks and min(abs(i - target) for i in ranks) <= bound + 1e-9


def test_approximate_top_products_membership(spark, data_root):
    tx = jobs.cleaned(spark, f"{data_root}/sf0.01")
    exact = jobs.top_products(spark, f"{data_root}/sf0.01").collect()
    got = approx.approx_top_products(tx, 5).collect()
    nth = exact[-1].total_units
    assert len(got) == len(exact)
    assert all(r.approx_units >= 0.99 * nth for r in got)


def test_full_run_headline_matches_the_single_jobs(spark, data_root):
    d = f"{data_root}/sf0.001"
    head = analysis.run_analysis(read_invoice_lines(spark, d), read_reviews(spark, d), read_lexicon(spark, d),
                                 tempfile.mkdtemp() + "/out").collect()[0]
    profile = jobs.cleaning_profile(spark, d).collect()[0]
    assert (head.rows_in, head.rows_after_cleaning, head.total_revenue) == (
        profile.rows_in, profile.rows_after_cleaning, profile.total_revenue)
    assert head.skus_priced == jobs.pricing_plan(spark, d).count()
    assert head.customers == jobs.customer_rfm(spark, d).count()
    assert head.positive_pct == jobs.positive_share(spark, d).collect()[0].positive_pct
    assert head.skus_forecast == jobs.forecast_summary_rolling_mean(spark, d).count()
    assert not math.isnan(head.positive_pct)


def test_parameters_are_validated():
    import pytest

    with pytest.raises(ValueError):
        analysis.AnalysisParams(n_top=2).validate()
    with pytest.raises(ValueError):
        analysis.AnalysisParams(horizon=31).validate()
