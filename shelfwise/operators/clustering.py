"""k-means over a table, with the same result however its rows are partitioned.

The starting centres come from a sample chosen by hash, on which each start is
settled first. All starts then move together: one pass over the table gives
each group's row count and sums for every start. Coordinates are whole numbers
of 2**-20, so that sums are exact and do not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ship_package

SCALE = 1 << 20
#: Rows in the sample that the starts are settled on.
SAMPLE_ROWS = 8_192


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each point's nearest centre, ties to the first."""
    return ((points[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)


def _group_sums(points: np.ndarray, group: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    return np.bincount(group, minlength=k), np.stack([np.bincount(group, column, k) for column in points.T], axis=1)


def _moved(centres: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The mean of each group; a group without points keeps its centre."""
    return np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)


def _start(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Centres far from each other (k-means++), then moved until they rest on the sample."""
    draw = np.random.default_rng(seed)
    centres = points[draw.integers(len(points))][None]
    while len(centres) < k:
        away = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2).min(axis=1)
        total = away.sum()
        centres = np.vstack([centres, points[draw.choice(len(points), p=away / total if total else None)]])
    for _ in range(100):
        new = _moved(centres, *_group_sums(points, nearest(points, centres), k))
        if np.array_equal(new, centres):
            break
        centres = new
    return centres


def fit_centres(points: DataFrame, key: str, k: int, starts: int, seed: int, max_iter: int) -> np.ndarray:
    """The centres of the best of ``starts`` k-means fits, the one whose groups have the least sum of squares.

    ``points`` has the column ``key``, which tells rows apart, and ``at``, an
    array of doubles. It is read once for the sample and once for each pass. A
    fit that still moves after ``max_iter`` passes is an error. Without rows,
    all centres are 0.
    """
    ship_package(points.sparkSession)
    rows = points.orderBy(F.xxhash64(F.lit(seed), key), key).limit(SAMPLE_ROWS).select("at").collect()
    if not rows:
        return np.zeros((k, 1))
    sample = np.rint(np.array([r.at for r in rows]) * SCALE)
    centres = np.stack([_start(sample, k, seed + i) for i in range(starts)])
    width = sample.shape[1]

    def sums_for(moving: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros((len(moving), k), np.int64), np.zeros((len(moving), k, width), np.int64)
            for batch in batches:
                own = np.rint(batch.column(0).flatten().to_numpy().reshape(-1, width) * SCALE)
                for i, one in enumerate(moving):
                    n, total = _group_sums(own, nearest(own, one), k)
                    counts[i] += n
                    sums[i] += total.astype(np.int64)
            columns = [np.arange(counts.size), counts.ravel(), *sums.reshape(-1, width).T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

        names = ["cell", "n", *[f"s{j}" for j in range(width)]]
        found = points.select("at").mapInArrow(add, ", ".join(f"{name} long" for name in names))
        total = found.groupBy("cell").agg(*[F.sum(c).alias(c) for c in names[1:]]).orderBy("cell").toPandas().to_numpy(np.int64)
        return total[:, 1].reshape(-1, k), total[:, 2:].reshape(-1, k, width)

    moving, spread = np.arange(starts), [Fraction(0)] * starts
    for _ in range(max_iter):
        counts, sums = sums_for(centres[moving])
        rest = []
        for i, n, total in zip(moving.tolist(), counts, sums):
            new = _moved(centres[i], n, total)
            # The squares of all points are the same for every start; what is left is how far the groups lie from the origin.
            spread[i] = sum((Fraction(sum(int(x) ** 2 for x in s), int(m)) for s, m in zip(total, n) if m), Fraction(0))
            if np.abs(new - centres[i]).max() > 1:
                rest.append(i)
            centres[i] = new
        moving = np.array(rest, int)
        if not rest:
            break
    best = max(range(starts), key=lambda i: (spread[i], -i))
    if best in moving:
        raise RuntimeError(f"k-means did not settle within {max_iter} passes")
    return centres[best] / SCALE
