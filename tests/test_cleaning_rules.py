"""Cleaning rules on small made-up inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, sales
from tests.rows import raw_lines


def test_cancellation_prefix_is_upper_case_c_only(spark):
    raw = raw_lines(spark, [{"invoice_no": "C1"}, {"invoice_no": "c1"}, {"invoice_no": "1"}, {"invoice_no": "A1"}])
    kept = sorted(r.invoice_no for r in cleaning.clean_transactions(raw).collect())
    assert kept == ["1", "A1", "c1"]


def test_bad_date_fails_only_on_kept_lines(spark):
    cancelled = raw_lines(spark, [{"invoice_no": "C9", "invoice_date": "N/A"}, {}])
    assert cleaning.clean_transactions(cancelled).count() == 1
    kept_bad = raw_lines(spark, [{"invoice_date": "13/13/2024 10:00"}, {}])
    with pytest.raises(Exception):
        cleaning.clean_transactions(kept_bad).collect()
    assert cleaning.clean_transactions(kept_bad, strict=False).count() == 1


def test_invoice_date_check_never_raises(spark):
    raw = raw_lines(spark, [
        {"invoice_date": None}, {"invoice_date": "2024-03-07 09:05"}, {"invoice_date": "3/7/24"},
        {"invoice_date": " 3/7/2024 9:05"}, {"invoice_date": "3/7/2024 9:05"},
        {"invoice_date": "N/A", "customer_id": None},
    ])
    rows = cleaning.invoice_date_check(raw).collect()
    assert len(rows) == 5
    assert sum(r.would_be_kept for r in rows) == 4


def test_padding_only_copies_collapse_and_customer_text_matches(spark):
    # made-up lines: the same sale with a padded description and a '.0' customer number
    raw = raw_lines(spark, [
        {"description": "TEST MUG"}, {"description": " TEST MUG\t "}, {"customer_id": "20001"},
        {"description": None},
    ])
    rows = cleaning.clean_transactions(raw).collect()
    assert sorted(r.description for r in rows) == ["TEST MUG", "nan"]
    assert {r.customer_id for r in rows} == {20001}


def test_non_positive_and_nan_lines_are_dropped(spark):
    raw = raw_lines(spark, [
        {"quantity": 0}, {"quantity": -2}, {"quantity": None}, {"unit_price": 0.0},
        {"unit_price": float("nan")}, {"unit_price": None}, {"customer_id": None}, {},
    ])
    assert cleaning.clean_transactions(raw).count() == 1
    counts = {r.issue: r.rows for r in cleaning.raw_line_issue_counts(raw, cleaning.clean_transactions(raw)).collect()}
    assert counts == {"missing_customer": 1, "cancellation": 0, "non_positive": 6, "duplicate": 0, "kept": 1,
                      "bulk_anomaly": 0}


@pytest.mark.parametrize(
    "quantities, cap, capped",
    [([1, 2, 3, 1000], 985.045, {1000: 985}), ([1, 2], 1.995, {2: 2}), ([1, 101], 100.5, {101: 100}), ([7], 7.0, {})],
)
def test_quantile_cap_and_half_even_rounding(spark, quantities, cap, capped):
    raw = raw_lines(spark, [{"quantity": q, "invoice_no": str(600000 + i)} for i, q in enumerate(quantities)])
    caps = cleaning.quantity_caps(cleaning.distinct_lines(raw)).collect()
    assert len(caps) == 1 and caps[0].cap == pytest.approx(cap, abs=1e-9)
    assert caps[0].anomalies == len(capped)
    anomalies = {r.original_quantity: r.capped_quantity for r in cleaning.bulk_order_anomalies(raw).collect()}
    assert anomalies == capped


def test_null_codes_are_never_capped(spark):
    raw = raw_lines(spark, [{"stock_code": None, "quantity": q, "invoice_no": str(700000 + q)} for q in (1, 2, 3, 1000)])
    tx = cleaning.clean_transactions(raw)
    assert tx.filter(F.col("is_bulk_anomaly")).count() == 0
    assert sorted(r.quantity for r in tx.collect()) == [1, 2, 3, 1000]
    assert cleaning.quantity_caps(cleaning.distinct_lines(raw)).count() == 0


def test_quarantine_keeps_raw_values_and_first_reason(spark):
    raw = raw_lines(spark, [
        {"customer_id": None, "invoice_no": "C5", "description": "  PADDED  "},
        {"invoice_no": "C6", "quantity": -1}, {"quantity": 0, "invoice_date": "bad"}, {},
    ])
    rows = {r.invoice_no: r for r in cleaning.quarantine_rejected_lines(raw).collect()}
    assert {k: v.reason for k, v in rows.items()} == {
        "C5": "missing_customer", "C6": "cancellation", "500001": "non_positive"}
    assert rows["C5"].description == "  PADDED  " and rows["500001"].invoice_date == "bad"


def test_profile_on_empty_input(spark):
    raw = raw_lines(spark, [{"customer_id": None}])
    profile = cleaning.cleaning_profile(raw, cleaning.clean_transactions(raw)).collect()[0]
    assert profile.rows_in == 1 and profile.rows_after_cleaning == 0 and profile.n_customers == 0
    assert profile.first_date is None and profile.total_revenue is None and profile.pct_removed == 100.0


def test_caps_match_a_brute_force_quantile_on_random_skus(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    rows, expected = [], {}
    for s in range(60):
        n = int(rng.integers(1, 40))
        qs = rng.integers(1, 50, n) * rng.choice([1, 1, 1, 100], n)  # a few bulk orders per code
        code = f"SKU{s:03d}"
        for i, q in enumerate(qs):
            rows.append({"stock_code": code, "quantity": int(q), "invoice_no": f"{s}-{i}"})
        cap = float(np.quantile(qs, 0.995, method="linear"))
        expected[code] = (n, cap, int(qs.max()), int((qs > cap).sum()))
    from tests.rows import raw_lines

    got = {r.stock_code: r for r in cleaning.quantity_caps(cleaning.distinct_lines(raw_lines(spark, rows))).collect()}
    assert set(got) == set(expected)
    for code, (n, cap, top, above) in expected.items():
        r = got[code]
        assert (r.n_lines, r.max_quantity, r.anomalies) == (n, top, above), code
        assert r.cap == pytest.approx(cap, rel=1e-12, abs=1e-9), code


def test_products_rank_alike_by_counts_and_by_cleaned_lines(spark):
    # made-up sales: copies, a bulk order above the cap, a code with two descriptions and lines without a code
    rows = [{"invoice_no": str(n), "quantity": 1 + n % 3, "stock_code": "AB"[n % 2], "description": f" D{n % 3} "} for n in range(60)]
    rows += [rows[0], rows[1], {"invoice_no": "90", "stock_code": "A", "quantity": 5000}, {"invoice_no": "91", "stock_code": None, "quantity": 9000}]
    raw = raw_lines(spark, rows)
    ranked = sales.top_products(cleaning.described_units(raw), 15).collect()
    assert ranked == sales.top_products(cleaning.clean_transactions(raw), 15).collect() and len(ranked) == 7
