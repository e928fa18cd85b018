"""Writing and reading the tables jobs keep under the shared work folder.

Keyed tables (current stock, reviews) are append-only folders read through a
"latest per key" view: a merge appends the rows that may change a key, and
readers reduce the folder per key. Appending never reads and overwrites the
same files, and appending a batch twice leaves the view unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Write ``df``; rows of one partition value are brought together first, so each gets few files.

    The rebalance splits a partition value that is large and merges small ones.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows of ``schema`` when nothing has been written there yet."""
    table = read_table_or_none(spark, path)
    return spark.createDataFrame([], schema) if table is None else table


def values_of(batch: DataFrame, column: str) -> list:
    """The distinct values of a column with a bounded number of them: calendar days, hash buckets."""
    return [row[0] for row in batch.select(column).distinct().collect()]


def rows_with(table: DataFrame, column: str, values: list) -> DataFrame:
    """The table's partitions of the given values; these are literals, so only their folders are read."""
    known = F.col(column).isin([v for v in values if v is not None])
    return table.filter(known | F.col(column).isNull() if None in values else known)


def rows_near(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """The table's partitions that ``batch`` touches, by the values of the partition column (see ``values_of``)."""
    return rows_with(table, column, values_of(batch, column))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder ``path`` and read it back.

    Used where a result feeds several later steps: the lineage is cut at a
    reliable copy, so a lost executor recomputes from the table, not from
    the raw input.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
