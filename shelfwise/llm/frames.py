"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def fresh_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores in front until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish


def group_count(spark: SparkSession, per_partition: int = 2) -> int:
    """How many groups to hash packed rows into: some for each shuffle partition, which the cluster sizes to its data."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
