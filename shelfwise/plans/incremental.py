"""Incremental cleaning: merge batches of raw lines into a cleaned-lines table.

The table is kept as append-only parts under one root:

* ``lines``: distinct converted lines before capping, by day of sale. A merge
  appends the batch's lines that are not there yet, and reads only the days
  that the batch has lines of;
* ``quantities``: how many of a merge's new lines of a SKU have each quantity.
  Their sum over all merges gives every SKU's cap, so no line is read again;
* ``merges``: the merges that are complete. What a merge that stopped half way
  has written is ignored, and merging its batch again adds all of it.

Reading the table caps every line with its SKU's cap, so after any sequence of
merges it equals a full clean of every row merged so far.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import CAP_QUANTILE, apply_caps, caps_from_counts, passing_lines
from shelfwise.plans.store import read_table_or_empty, rows_with, values_of, write_table
from shelfwise.schema import CLEAN_COLUMNS, LINE_COLUMNS, LINE_SCHEMA
from shelfwise.session import fresh_key

_DAY, _MERGE = "sale_day", "merge_id"
# A batch is dealt out by day, and days also by invoice if they are fewer than this.
LEAST_PARTS = 64
_QUANTITIES = f"stock_code string, quantity long, cnt long, {_MERGE} string"


def _complete(spark: SparkSession, root: str, table: DataFrame) -> DataFrame:
    """The rows of complete merges."""
    merges = read_table_or_empty(spark, f"{root}/merges", f"{_MERGE} string")
    return table.join(merges.select(_MERGE), _MERGE, "left_semi")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    empty = spark.createDataFrame([], LINE_SCHEMA).withColumn(_MERGE, F.lit("")).withColumn(_DAY, F.lit(None).cast("date"))
    return read_table_or_empty(spark, f"{root}/lines", empty.schema)


def new_lines(batch: DataFrame, known: DataFrame, parts: int = 1) -> DataFrame:
    """One copy of each line of ``batch`` that is not in ``known``; both have the day of sale.

    All lines meet in one shuffle, by day and ``parts`` hashes of the invoice.
    An invoice's lines stay next to each other in it, where they take little
    room, and tasks hold whole days, so they can write them without another one.
    """
    columns = [_DAY, *LINE_COLUMNS]
    both = batch.select(*columns, F.lit(False).alias("_known")).union(known.select(*columns, F.lit(True)))
    dealt = both.withColumn("_part", F.pmod(F.xxhash64("invoice_no"), F.lit(parts))).repartition(_DAY, "_part")
    return dealt.groupBy("_part", *columns).agg(F.max("_known").alias("_known")).filter(~F.col("_known")).select(*columns)


def merge_batch(spark: SparkSession, root: str, batch_raw: DataFrame) -> None:
    """Merge one batch of raw lines; fails, writing nothing, when a kept line's date does not parse."""
    merge = fresh_key()
    batch = passing_lines(batch_raw).withColumn(_DAY, F.to_date("invoice_ts"))
    days = values_of(batch, _DAY)  # applies the row rules and date checks before any write
    if not days:
        return
    known = _complete(spark, root, rows_with(_lines(spark, root), _DAY, days))
    fresh = new_lines(batch, known, math.ceil(LEAST_PARTS / len(days)))
    (fresh.select(*LINE_COLUMNS, F.lit(merge).alias(_MERGE), _DAY).sortWithinPartitions(_DAY, "invoice_no")
     .write.mode("append").partitionBy(_DAY).parquet(f"{root}/lines"))
    added = rows_with(_lines(spark, root), _DAY, days).filter(F.col(_MERGE) == merge)
    counts = added.groupBy("stock_code", "quantity").agg(F.count(F.lit(1)).alias("cnt")).withColumn(_MERGE, F.lit(merge))
    write_table(counts, f"{root}/quantities", mode="append")
    write_table(spark.createDataFrame([(merge,)], f"{_MERGE} string").coalesce(1), f"{root}/merges", mode="append")


def merged_caps(spark: SparkSession, root: str, q: float = CAP_QUANTILE) -> DataFrame:
    """Every SKU's cap over all lines merged so far, from the stored quantities alone."""
    stored = _complete(spark, root, read_table_or_empty(spark, f"{root}/quantities", _QUANTITIES))
    return caps_from_counts(stored.groupBy("stock_code", "quantity").agg(F.sum("cnt").alias("cnt")), q)


def cleaned_table(spark: SparkSession, root: str, q: float = CAP_QUANTILE) -> DataFrame:
    """The cleaned lines after all merges so far."""
    lines = _complete(spark, root, _lines(spark, root)).select(*LINE_COLUMNS)
    return apply_caps(lines, merged_caps(spark, root, q)).select(*CLEAN_COLUMNS)
