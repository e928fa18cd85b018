"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

A tree splits its vectors at the median of the widest dimension until a leaf is
small, and keeps the tight box around each leaf. The largest product a query can
have with anything in a box bounds the leaf; a query visits leaves from the best
bound down and stops once its k-th score so far beats what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ship_package

LEAF_ROWS = 256
SHARD_ROWS = 16_384
QUERY_ROWS = 2_048
#: Beyond this, a product of two vectors might not be exact in double precision.
_EXACT = 2.0**53


def _leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """The rows of each leaf of a KD-tree, in ascending order."""
    waiting, done = [np.arange(len(vectors))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(np.sort(rows))
            continue
        own = vectors[rows]
        widest = np.ptp(own, axis=0).argmax()
        middle = len(rows) // 2
        order = np.argpartition(own[:, widest], middle)
        waiting += [rows[order[:middle]], rows[order[middle:]]]
    return done


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Query row, vector row and score of the ``k`` best vectors for each query, itself excluded; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if largest < _EXACT else np.int64
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    leaves = _leaves(vectors)
    low, high = (np.array([pick(vectors[rows], axis=0) for rows in leaves]) for pick in (np.min, np.max))
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bound, axis=1, kind="stable")
    worst = np.full(len(queries), -np.inf)
    best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)]
    for step in range(len(leaves)):
        leaf = visits[:, step]
        open_ = np.flatnonzero(bound[np.arange(len(queries)), leaf] >= worst)
        if not len(open_):
            break
        found = [best]
        open_ = open_[np.argsort(leaf[open_], kind="stable")]
        for own in np.split(open_, np.flatnonzero(np.diff(leaf[open_])) + 1):
            rows = leaves[leaf[own[0]]]
            score = queries[own] @ vectors[rows].T
            q, v = np.nonzero((score >= worst[own][:, None]) & (query_ids[own][:, None] != ids[rows]))
            found.append([own[q], rows[v], score[q, v]])
        query, row, score = (np.concatenate(x) for x in zip(*found))
        ranked = np.lexsort((row, -score, query))
        query, row, score = query[ranked], row[ranked], score[ranked]
        begin = np.searchsorted(query, np.arange(len(queries) + 1))
        rank = np.arange(len(query)) - begin[query]
        full = begin[:-1] + k - 1 < begin[1:]
        worst[full] = score[begin[:-1][full] + k - 1]
        best = [x[rank < k] for x in (query, row, score)]
    return best[0], ids[best[1]], best[2].astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both hold ``vec_id`` and ``vector``, an array of whole numbers, all of one
    length. A row is no match for a query of its own id. Returns ``query_id``,
    ``rank`` (from 1; ties go to the smaller id), ``vec_id`` and ``score``.
    Nulls, also within a vector, take no part; a query gets all rows if there
    are fewer. Vectors are spread over shards and queries over blocks, and each
    pair of a shard and a block is one task's work.
    """
    ship_package(vectors.sparkSession)
    usable = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors = vectors.select("vec_id", "vector").where(usable)
    queries = queries.select("vec_id", "vector").where(usable)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        return flat.reshape(len(table), -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        query_ids = right["vec_id"].to_numpy()
        query, row, score = search_shard(left["vec_id"].to_numpy(), matrix(left), query_ids, matrix(right), k)
        return pa.table({"query_id": query_ids[query], "vec_id": row, "score": score})

    def dealt(own: str, own_count: int, other: str, other_count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other)

    left = vectors.select("vec_id", "vector", *dealt("shard", shards, "block", blocks)).groupBy("shard", "block")
    right = queries.select("vec_id", "vector", *dealt("block", blocks, "shard", shards)).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantise(embedding, steps: int = 256):
    """An embedding as whole numbers, ``floor(steps * x)`` of each component; null if a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(steps * x.cast("double")).cast("long")))
