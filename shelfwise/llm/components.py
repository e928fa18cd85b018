"""Connected components of a graph too large for one machine, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (two columns of longs), the smallest node it is connected with.

    Returns ``node`` and ``component``. Edges from a node to itself and edges
    with a null end are ignored, so a node that has no other edge is absent.
    Each round is written to the checkpoint folder; only a count and a checksum
    reach the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.toDF("a", "b").where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
