"""Exports reload as written, a newer export replaces an older one, and a stopped one is never read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import analysis, jobs


def result_tables(spark, texts):
    """The exported results by name, with rows made up for the test."""
    table = spark.createDataFrame([(i, t, i / 3) for i, t in enumerate(texts)], "n long, note string, share double")
    return dict.fromkeys(analysis.CSV_RESULTS + analysis.JSON_RESULTS, table)


def test_newest_complete_export_is_reloaded(spark, tmp_path):
    root = f"{tmp_path}/exports"
    with pytest.raises(FileNotFoundError):
        analysis.reload_results(spark, root)

    first = result_tables(spark, ['a "quoted", text', "two\nlines", None, "", " padded ", "back\\slash"])
    written = analysis.export_results(first, root).collect()
    assert {(r.name, r.format, r.rows) for r in written} == (
        {(n, "csv", 6) for n in analysis.CSV_RESULTS} | {(n, "json", 6) for n in analysis.JSON_RESULTS})
    assert {(r.rows, r.matches) for r in analysis.reload_results(spark, root).collect()} == {(6, True)}

    stopped = result_tables(spark, ["x"])
    stopped["executive_summary"] = stopped["executive_summary"].withColumn("note", F.raise_error(F.lit("stopped half way")).cast("string"))
    with pytest.raises(Exception, match="stopped half way"):
        analysis.export_results(stopped, root)
    assert {r.rows for r in analysis.reload_results(spark, root).collect()} == {6}

    analysis.export_results(result_tables(spark, ["x", "y"]), root)
    assert {(r.rows, r.matches) for r in analysis.reload_results(spark, root).collect()} == {(2, True)}


def test_forecast_continues_the_history(spark, data_root):
    days = {}
    for r in jobs.history_and_forecast(spark, f"{data_root}/sf0.001").collect():
        days.setdefault(r.stock_code, {"history": [], "forecast": []})[r.kind].append(r.ds)
        assert r.units >= 0
    assert days
    for own in days.values():
        every = sorted(own["history"]) + sorted(own["forecast"])
        assert own["history"] and own["forecast"]
        assert every == [every[0] + dt.timedelta(days=i) for i in range(len(every))]
