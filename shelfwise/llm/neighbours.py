"""Each row together with the next one in id order, over any number of partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import fresh_name, group_count


def _bucket(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    held = F.array(*map(F.lit, bounds)) if len(bounds) < 2 else F.lit(bounds)
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(held, at + step - 1) <= value), at + step).otherwise(at))


def with_next(table: DataFrame, id_column: str, columns: dict[str, str]) -> DataFrame:
    """``table`` with values of the next row by ascending id; the first row follows the last.

    ``columns`` maps a column to the name its next value gets. Rows are dealt
    into ranges of ids, and the first row of each range is also sent to the range
    before it. Null ids come first; rows with equal ids are ordered by the
    hashes of ``columns``.
    """
    key, part, borrowed = (fresh_name(table, name) for name in ("key", "part", "borrowed"))
    keyed = table.withColumn(key, F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))))
    n = group_count(table.sparkSession, 1)
    shares = [i / n for i in range(1, n)]
    found = keyed.agg(F.percentile_approx(key, F.lit(shares), F.lit(10 * n))).first()[0] if shares else []
    bounds = sorted(set(found or []))
    own = _bucket(F.col(key), bounds)
    firsts = sorted(tuple(r) for r in keyed.groupBy(own.alias("b")).agg(F.min(key)).collect())
    # By range: its first id and the range before it. A range without rows is never looked up.
    first_id, before = [0] * (len(bounds) + 1), [0] * (len(bounds) + 1)
    for i, (b, first) in enumerate(firsts):
        first_id[b], before[b] = first, firsts[i - 1][0]
    is_first = F.get(F.lit(first_id), own) == F.col(key)
    lent = F.get(F.lit(before), own)
    place = F.struct(own.alias(part), F.lit(False).alias(borrowed))
    copy = F.struct(lent.alias(part), F.lit(True).alias(borrowed))
    dealt = keyed.select("*", F.inline(F.when(is_first, F.array(place, copy)).otherwise(F.array(place))))
    order = Window.partitionBy(part).orderBy(borrowed, key, F.xxhash64(*columns))
    return dealt.withColumns({new: F.lead(old).over(order) for old, new in columns.items()}).where(~F.col(borrowed)).drop(key, part, borrowed)
