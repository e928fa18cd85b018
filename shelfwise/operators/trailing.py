"""Distinct customers, products and orders over any period, from one stored summary a day.

A summary holds a sketch of each day's distinct values. Sketches of several days
merge without counting anyone twice, so a period is answered without its sales.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.store import read_table_or_empty, write_table

MEASURES = {"approx_customers": "customer_id", "approx_products": "stock_code", "approx_invoices": "invoice_no"}
WINDOWS = (7, 30, 90)
#: 2**15 cells a sketch: a standard error of 0.6%.
SKETCH_BITS = 15
_SCHEMA = "ds date, " + ", ".join(f"{name} binary" for name in MEASURES)


def add_daily_summaries(tx: DataFrame, path: str) -> None:
    """Append the summaries of some cleaned lines to the table at ``path``.

    Days may come in any order and more than once: their summaries merge when
    read, and lines that were there before change nothing.
    """
    daily = tx.groupBy(F.to_date("invoice_ts").alias("ds")).agg(*[F.hll_sketch_agg(column, SKETCH_BITS).alias(name) for name, column in MEASURES.items()])
    write_table(daily, path, mode="append")


def daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary for each day with lines."""
    stored = read_table_or_empty(spark, path, _SCHEMA)
    return stored.groupBy("ds").agg(*[F.hll_union_agg(name).alias(name) for name in MEASURES])


def distinct_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct customers, products and orders from ``first`` to ``last``, both included (one row)."""
    return summaries.filter(F.col("ds").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        *[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).cast("double").alias(name) for name in MEASURES])


def trailing_distinct_counts(summaries: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """The estimates for the days up to each calendar day, for every length in ``windows``.

    Only summaries are sorted here, one row for each calendar day.
    """
    until = F.coalesce(F.date_sub(F.lead("ds").over(Window.orderBy("ds")), 1), F.col("ds"))
    days = summaries.withColumn("_until", until).withColumn("_day", F.explode(F.sequence("ds", "_until")))
    # A day without lines has no summary of its own.
    filled = days.select(F.col("_day").alias("day"), *[F.when(F.col("_day") == F.col("ds"), F.col(name)).alias(name) for name in MEASURES])
    numbered = filled.withColumn("_at", F.unix_date("day"))

    def counts(length: int) -> DataFrame:
        frame = Window.orderBy("_at").rangeBetween(1 - length, 0)
        return numbered.select(F.col("day").alias("ds"), F.lit(length).alias("window_days"), *[
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name).over(frame)), F.lit(0)).cast("double").alias(name) for name in MEASURES])

    return reduce(DataFrame.unionByName, [counts(length) for length in windows])
