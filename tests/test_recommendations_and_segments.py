"""Recommendations on made-up tastes, and segments under other partitionings."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import recommend
from shelfwise.operators.clustering import fit_centres

LINES = "customer_id long, invoice_no string, stock_code string, invoice_ts timestamp_ntz"


def tastes(seed=4):
    """Made-up purchases: six groups of customers, each with its own products."""
    rng = random.Random(seed)
    for customer in range(240):
        for order in range(5):
            for _ in range(4):
                group = customer % 6 if rng.random() < 0.8 else rng.randrange(6)
                yield customer, f"{customer}-{order}", f"g{group}p{min(int(rng.paretovariate(0.8)), 40)}", dt.datetime(2024, 1, 1 + order)


def test_recommendations_beat_the_bestsellers(spark):
    found = recommend.last_invoice_hits(spark.createDataFrame(list(tastes()), LINES)).first()
    assert found.customers > 150 and found.hits > 1.3 * found.bestseller_hits


def test_recommendations_are_new_and_ranked(spark, monkeypatch):
    rows = list(tastes()) + [(None, "x", "g1p1", None), (5, "y", None, None), (999, "z", "g0p1", None)]
    lines = spark.createDataFrame(rows, LINES)
    bought = {(c, s) for c, _, s, _ in rows}
    whole = {}
    for block in (4096, 50):
        monkeypatch.setattr(recommend, "BLOCK_ROWS", block)
        got = recommend.product_recommendations(lines, 3).collect()
        assert len(got) == 3 * 241 and not bought & {(r.customer_id, r.stock_code) for r in got}
        whole[block] = {c: sorted((r.recommendation_rank, r.score) for r in got if r.customer_id == c) for c in (0, 7, 999)}
        for ranked in whole[block].values():
            assert [r for r, _ in ranked] == [1, 2, 3] and ranked[0][1] >= ranked[1][1] >= ranked[2][1]
    assert recommend.product_recommendations(lines.limit(0)).count() == 0
    one = spark.createDataFrame([(1, "a", "p", None)], LINES)
    assert recommend.product_recommendations(one).count() == 0  # nothing is left to buy


def test_segments_do_not_depend_on_partitions(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(size=3)]) for i in range(3000)]
    points = spark.createDataFrame(rows, "customer_id long, at array<double>")
    found = [fit_centres(points.repartition(n, F.rand(n)), "customer_id", 4, 5, 42, 300).tolist() for n in (1, 8, 200)]
    assert found[0] == found[1] == found[2]
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "customer_id long, at array<double>")
    assert fit_centres(same, "customer_id", 4, 2, 42, 10).tolist() == [[1.0, 2.0]] * 4
