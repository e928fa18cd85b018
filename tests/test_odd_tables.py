"""The odd copy of the tables: nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from shelfwise.plans import jobs


def test_clean_fails_when_a_kept_line_has_no_readable_date(spark, data_root):
    d = f"{data_root}/odd"
    checks = jobs.invoice_date_check(spark, d)
    assert checks.filter("would_be_kept").count() > 0
    with pytest.raises(Exception, match="invoice_date does not parse"):
        jobs.cleaning_profile(spark, d).collect()


@pytest.mark.parametrize("name", ["review_sentiment", "current_stock_on_hand", "review_feed_upsert",
                                  "quarantine_rejected_lines", "raw_line_issue_counts"])
def test_jobs_that_do_not_need_clean_dates_run(spark, data_root, name):
    d = f"{data_root}/odd"
    if name == "raw_line_issue_counts":
        with pytest.raises(Exception):
            getattr(jobs, name)(spark, d).collect()
        return
    df = getattr(jobs, name)(spark, d)
    assert df.count() > 0


def test_review_ids_are_unique_after_replays(spark, data_root):
    d = f"{data_root}/odd"
    scored = jobs.review_sentiment(spark, d)
    assert scored.count() == scored.select("review_id").distinct().count()


def test_lenient_profile_counts_unreadable_dates(spark, data_root):
    from tests.conftest import assert_same_rows, duck_run
    from shelfwise.plans import jobs_sql

    d = f"{data_root}/odd"
    got = jobs.lenient_cleaning_profile(spark, d)
    row = got.collect()[0]
    assert row.unreadable_dates == jobs.invoice_date_check(spark, d).filter("would_be_kept").count()
    assert row.rows_after_cleaning > 0
    assert_same_rows(got.toPandas(), duck_run(jobs_sql.LENIENT_CLEANING_PROFILE_SQL, d))
