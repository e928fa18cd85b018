"""A uniform shuffle of a table into shards of exact sizes.

How many rows each input partition gives to each shard is drawn first, from the
hypergeometric distribution that a uniform permutation of all rows would follow.
Each partition permutes its rows and deals them out by these counts, the rows are
exchanged once, and each shard permutes what it received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import fresh_name
from shelfwise.plans.store import materialize
from shelfwise.session import fresh_key, work_path

#: Rows of a shard that one task puts in order.
GROUP_ROWS = 1 << 18
_INDEX_BITS = 33


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken from ``good`` and ``bad`` ones, are good; for counts of any size."""
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    share = good / (good + bad)
    spread = 12 * (draws * share * (1 - share)) ** 0.5 + 40
    low, high = max(low, int(draws * share - spread)), min(high, int(draws * share + spread))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    chance = np.r_[0.0, np.cumsum(steps)]
    chance = np.cumsum(np.exp(chance - chance.max()))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def _draw_all(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """:func:`hypergeometric` for many draws at once; NumPy's own takes counts below a billion."""
    small = np.maximum(good, bad) < 10**9
    found = np.zeros_like(good)
    found[small] = rng.hypergeometric(good[small], bad[small], draws[small])
    for i in np.flatnonzero(~small):
        found[i] = hypergeometric(rng, int(good[i]), int(bad[i]), int(draws[i]))
    return found


def communication_matrix(rows: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Counts by input partition and shard, with the given sums; drawn as a uniform permutation would deal them.

    The partitions form a binary tree: each node splits what it gives to every
    shard between its halves, and all nodes of a level are drawn together.
    """
    rng = np.random.default_rng(seed)
    levels = [np.r_[rows, np.zeros((1 << max(len(rows) - 1, 0).bit_length()) - len(rows))].astype(np.int64)]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    dealt = np.array([shards], np.int64)
    for sizes in reversed(levels[:-1]):
        draws, others, left = sizes[::2].copy(), dealt.sum(axis=1), np.zeros_like(dealt)
        for s in range(len(shards)):
            others -= dealt[:, s]
            left[:, s] = _draw_all(rng, dealt[:, s], others, draws)
            draws -= left[:, s]
        dealt = np.stack([left, dealt - left], axis=1).reshape(-1, len(shards))
    return dealt[: len(rows)]


def _attach(table: DataFrame, counts: DataFrame, on: list[str], numbers: int) -> DataFrame:
    """``table`` joined with the ``numbers`` counts that the driver or an aggregate made; broadcast up to 32 MB."""
    return table.join(F.broadcast(counts) if numbers * 8 <= 32 << 20 else counts, on)


def shuffle_into_shards(table: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``table`` with ``shard`` (from 0) and ``slot``, its place in the shard (from 0, without gaps).

    Shard sizes differ by one row at most. The locally permuted rows are first
    written to the shared work folder with their partition and place, so that
    the counts hold for the rows dealt out later. A shard is put in order in
    random groups of about ``GROUP_ROWS`` rows, one after the other, so no task
    sorts a whole shard. Columns named ``shard`` and ``slot`` are replaced.
    Nulls and repeated rows need no care.
    """
    spark, table = table.sparkSession, table.drop("shard", "slot")
    row, part, group, bounds, begin = (fresh_name(table, name) for name in ("row", "part", "group", "bounds", "begin"))
    local = table.withColumn(row, F.monotonically_increasing_id()).sortWithinPartitions(F.xxhash64(F.lit(seed), row))
    stored = materialize(local.withColumn(row, F.monotonically_increasing_id()), work_path(spark, "shuffled", fresh_key()))
    stored = stored.withColumn(part, F.shiftright(row, _INDEX_BITS).cast("int"))

    counts = sorted(tuple(r) for r in stored.groupBy(part).count().collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    ends = np.cumsum(communication_matrix([n for _, n in counts], sizes, seed), axis=1).tolist()
    dealt = spark.createDataFrame([(p, e) for (p, _), e in zip(counts, ends)], f"{part} int, {bounds} array<bigint>")
    index = F.col(row).bitwiseAND((1 << _INDEX_BITS) - 1)
    groups = -(-sizes[0] // GROUP_ROWS) or 1
    again = F.xxhash64(F.lit(seed + 1), row)
    placed = (_attach(stored, dealt, [part], len(counts) * shards)
              .withColumn("shard", F.size(F.filter(bounds, lambda end: end <= index)))
              .withColumn(group, F.pmod(again, F.lit(groups)).cast("int")).drop(bounds, part))

    before = Window.partitionBy("shard").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy("shard", group).count().select("shard", group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(begin))
    ranked = placed.withColumn("slot", F.row_number().over(Window.partitionBy("shard", group).orderBy(again)) - 1)
    return (_attach(ranked, begins, ["shard", group], 3 * shards * groups)
            .withColumn("slot", F.col("slot") + F.col(begin)).select(*table.columns, "shard", "slot"))
