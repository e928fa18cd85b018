"""Mixing sources to target weights.

The words of each source, its documents one after the other in a hashed order,
are cut into blocks of a fixed length. Every output shard draws how many blocks
it takes of each source: the whole part of the source's share of the shard, and
the rest by a multinomial draw, which keeps each total near its target. A drawn
slot finds its block through a pseudorandom permutation of the source's block
numbers, a new one for each pass over the source. Slots and blocks meet by
block number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.frames import fresh_name, group_count
from shelfwise.llm.words import Words, mix, slices
from shelfwise.session import ensure_checkpoint_dir, ship_package

WEIGHTS = (5, 2, 1)
#: No source gives more than this many times its own size.
MAX_PASSES = 3
#: Blocks in an output shard.
SHARD_BLOCKS = 16_384
#: Slots that are looked up together.
SLOTS_IN_RUN = 65_536


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    Sources in code-point order, null last, take the weights in turn. Together
    they are to give as much as all sources hold. A target stops at
    ``MAX_PASSES`` times the source's size, and the others share the excess by
    weight. One row for each source is sorted here, never documents.
    """
    ranked = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.lit(list(weights)), (ranked % len(weights) + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("limit", MAX_PASSES * F.col("source_size"))
    # With sources in the order in which they reach their limit, the level at which the rest share is known for each.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    upto, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(upto), F.lit(0))) / F.sum("weight").over(rest)
    table = table.withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    shared = F.min(free).over(everyone)["level"]
    return table.select("source", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(shared * F.col("weight"), F.lit(0.0))).alias("target"))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)``, chosen by ``key``, takes ``index``; all element by element."""
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value = index.astype(np.uint64)
    todo = np.ones(len(value), bool)
    while todo.any():
        v, h, m, k = value[todo], half[todo], mask[todo], key[todo]
        left, right = v >> h, v & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + k + np.uint64(turn << 40)) & m)
        value[todo] = left << h | right
        todo = value >= size.astype(np.uint64)
    return value.astype(np.int64)


def shard_counts(expected: np.ndarray, shards: int, shard: int, seed: int) -> np.ndarray:
    """How many blocks one output shard takes of each source, when all shards together should take about ``expected``."""
    share = expected / shards
    whole = np.floor(share)
    left = share - whole
    draw = np.random.default_rng([seed, shard])
    count = int(left.sum() + draw.random())
    return whole.astype(np.int64) + (draw.multinomial(count, left / left.sum()) if count else 0)


def _slots(spark: SparkSession, sources: list[Row], block: int, seed: int, shard_blocks: int) -> DataFrame:
    """For each output shard and source, the slots it drew, each with the block it takes."""
    known = sorted((r for r in sources if r.source_size), key=lambda r: (r.source is None, r.source or ""))
    names = [r.source for r in known]
    blocks = np.array([-(-r.source_size // block) for r in known], np.int64)
    passes = np.array([r.target // r.source_size for r in known])
    expected = passes * blocks + np.array([r.target % r.source_size for r in known]) / block
    shards = max(1, round(expected.sum() / shard_blocks))
    keys = [int.from_bytes(hashlib.blake2b(f"{seed} {name}".encode(), digest_size=7).digest(), "big") for name in names]

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                yield pd.DataFrame({"source": names, "blocks": blocks, "key": keys, "shard": shard, "n": shard_counts(expected, shards, shard, seed) if names else []})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, blocks, key = (batch.column(i).to_numpy().astype(np.int64) for i in (1, 2, 3))
            number = permuted(slot % blocks, blocks, key.astype(np.uint64) + (slot // blocks).astype(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(4), pa.array(number)], names=["source", "shard", "block"])

    drawn = spark.range(shards).mapInPandas(deal, "source string, blocks long, key long, shard int, n long").where("n > 0")
    begin = F.sum("n").over(Window.partitionBy("source").orderBy("shard")) - F.col("n")
    # No pass beyond the last one allowed: a source at its limit ignores what it drew above it.
    dealt = drawn.withColumn("begin", begin).withColumn("n", F.least("n", MAX_PASSES * F.col("blocks") - F.col("begin"))).where("n > 0")
    last = F.col("begin") + F.col("n") - 1
    runs = dealt.select("source", F.explode(F.sequence("begin", last, F.lit(SLOTS_IN_RUN).cast("long"))).alias("low"), last.alias("last"), "blocks", "key", "shard")
    # A few rows here stand for many slots: a fixed number of partitions keeps them apart.
    runs = runs.repartition(group_count(spark), "source", "shard", "low")
    slots = runs.select("source", F.explode(F.sequence("low", F.least("last", F.col("low") + SLOTS_IN_RUN - 1))).alias("slot"), "blocks", "key", "shard")
    return slots.mapInArrow(find, "source string, shard int, block long")


def draw_mix(rows: DataFrame, block: int, seed: int = 0, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """What a mix takes of each document.

    ``rows`` has ``source``, ``size`` in words, and columns that tell the rows
    apart. Returns them with ``source_size``, ``target``, ``taken`` (words, with
    repeats) and ``parts``: for each block that the document lies in, its first
    word there, the number of words, and how often the mix takes them. Rows that
    are equal in all columns are laid out one after the other. Empty documents
    have no parts. The same rows and parameters give the same mix,
    however the rows are partitioned.
    """
    spark = rows.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    columns = rows.columns
    number = F.xxhash64(F.lit(seed), *columns)
    # Buckets are ranges of the hash, so that documents follow each other by hash alone, whatever the number of buckets.
    bits = group_count(spark).bit_length()
    rows = rows.withColumn("bucket", F.shiftright(number, 64 - bits)).checkpoint()
    own = Window.partitionBy("source", "bucket").orderBy(number, *columns).rowsBetween(Window.unboundedPreceding, 0)
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    # One row for each source comes to the driver, never documents.
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))).collect()
    laid = (rows.withColumn("end", F.sum("size").over(own))
            .join(buckets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
            .withColumn("end", F.col("end") + F.col("base")).drop("s", "b", "base", "bucket"))
    begin = F.col("end") - F.col("size")
    # A document's last word tells it from all others of its source that have words.
    lies = laid.where("size > 0").select("source", "end", "size", F.explode(F.sequence(F.floor(begin / block), F.floor((F.col("end") - 1) / block))).alias("block"))
    first = F.greatest(F.lit(0), F.col("block") * block - F.col("end") + F.col("size"))
    last = F.least(F.col("size"), (F.col("block") + 1) * block - F.col("end") + F.col("size"))
    uses = _slots(spark, sources, block, seed, shard_blocks).groupBy(F.col("source").alias("s"), F.col("block").alias("b")).agg(F.count("*").alias("times")).hint("merge")
    parts = (lies.join(uses, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left")
             .groupBy(F.col("source").alias("s"), F.col("end").alias("e"))
             .agg(F.sort_array(F.collect_list(F.struct(first.alias("first"), (last - first).alias("n"), F.coalesce("times", F.lit(0)).alias("times")))).alias("parts"))).hint("merge")
    taken = F.aggregate(F.coalesce("parts", F.array()), F.lit(0).cast("long"), lambda held, p: held + p["n"] * p["times"])
    totals = spark.createDataFrame(sources, "t string, source_size long, target double")
    return (laid.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("end") == F.col("e")) & (F.col("size") > 0), "left")
            .join(totals, F.col("source").eqNullSafe(F.col("t")))
            .select(*columns, "source_size", "target", taken.alias("taken"), "parts"))


def mix_documents(docs: DataFrame, block: int = 1024, seed: int = 0, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The documents of a mix: ``docs`` with the words that the mix takes, once for each pass.

    A document of which a pass takes some blocks only keeps these, as they were
    written; one that the mix does not touch is absent. Rows that are equal in
    all columns give the same passages as one row. Blank texts are absent. Only
    the text changes.
    """
    ship_package(docs.sparkSession)
    key = fresh_name(docs, "mix_key")
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns))
    rows = keyed.select(F.col(source_column).cast("string").alias("source"), count_words(F.col(text_column)).alias("size"), F.col(key).alias("key")).distinct()
    found = draw_mix(rows, block, seed).where("taken > 0").select(F.col("key").alias(key), F.col("parts").alias(f"{key}_parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            texts, parts = table[text_column], table[f"{key}_parts"].to_pylist()
            chosen, passages = [], []
            for row, buffer, offsets in slices(texts):
                words, data = Words(buffer, offsets), buffer.tobytes()
                for i in range(len(offsets) - 1):
                    own = parts[row + i]
                    edges = [int(offsets[i]), *(int(words.starts[words.first[i] + p["first"]]) for p in own[1:]), int(offsets[i + 1])]
                    for turn in range(max(p["times"] for p in own)):
                        passages.append(b"".join(data[edges[j] : edges[j + 1]] for j, p in enumerate(own) if p["times"] > turn).decode())
                        chosen.append(row + i)
            whole = table.take(pa.array(chosen, pa.int64())).drop_columns([key, f"{key}_parts"])
            yield from whole.set_column(whole.column_names.index(text_column), text_column, pa.array(passages, pa.string())).to_batches()

    joined = keyed.dropDuplicates([key]).join(found, key).select(*docs.columns, key, f"{key}_parts")
    return joined.mapInArrow(cut, docs.schema)
