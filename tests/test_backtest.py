"""Backtests forecast each past date from the days before it alone."""

from __future__ import annotations

import datetime as dt

from shelfwise.plans.stages import forecast_backtest
from tests.rows import daily_series

START = dt.date(2024, 1, 1)


def test_backtest_rows_and_cutoffs(spark):
    units = [(3 * i) % 7 + i % 2 for i in range(72)]
    changed = units[:58] + [50] * 14
    # D:1 has 72 days, so its cutoffs leave 58, 44 and 30; the last is too short
    series = daily_series(spark, "D:1", START, units).union(daily_series(spark, "E", START, changed))
    rows = forecast_backtest(series).collect()
    found = {(r.stock_code, (r.cutoff - START).days + 1, r.step): r for r in rows}
    assert len(rows) == len(found) == 2 * 2 * 14
    assert {key[:2] for key in found} == {("D:1", 58), ("D:1", 44), ("E", 58), ("E", 44)}
    for (code, n, step), r in found.items():
        assert r.ds == r.cutoff + dt.timedelta(days=step)
        assert r.units == (units if code == "D:1" else changed)[n + step - 1]
        other = found["E" if code == "D:1" else "D:1", n, step]
        assert r.forecast_units == other.forecast_units >= 0 and r.baseline_units == other.baseline_units
    assert abs(found["E", 58, 1].baseline_units - sum(units[51:58]) / 7) < 1e-9
