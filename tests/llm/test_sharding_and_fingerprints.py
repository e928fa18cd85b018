"""Exact shard sizes and a uniform deal; fingerprints that add up; each row's next row."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import fingerprints as fp
from shelfwise.llm import sharding
from shelfwise.llm.neighbours import with_next
from shelfwise.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_hypergeometric_follows_its_distribution():
    rng = np.random.default_rng(4)
    ours = [hypergeometric(rng, 300, 700, 100) for _ in range(4000)]
    theirs = rng.hypergeometric(300, 700, 100, 4000)
    assert abs(np.mean(ours) - 30) < 0.4 and abs(np.std(ours) - np.std(theirs)) < 0.3
    assert 2.4e9 < hypergeometric(rng, 10**10, 3 * 10**10, 10**10) < 2.6e9
    matrix = communication_matrix([5, 0, 17, 8], [10, 10, 10], 1)
    assert matrix.sum(0).tolist() == [10, 10, 10] and matrix.sum(1).tolist() == [5, 0, 17, 8]


def test_counts_follow_a_uniform_permutation():
    rows, shards = [5, 1, 9], [8, 7]
    deck = np.repeat([0, 1, 2], rows)
    rng = np.random.default_rng(3)
    shuffled = np.array([np.bincount(rng.permutation(deck)[:8], minlength=3) for _ in range(4000)])
    drawn = np.array([communication_matrix(rows, shards, seed)[:, 0] for seed in range(4000)])
    assert np.abs(drawn.mean(0) - shuffled.mean(0)).max() < 0.1
    assert np.abs(np.cov(drawn.T) - np.cov(shuffled.T)).max() < 0.15
    large = communication_matrix([3 * 10**9] * 5, [5 * 10**9] * 3, 1)
    assert large.sum(0).tolist() == [5 * 10**9] * 3 and large.sum(1).tolist() == [3 * 10**9] * 5


@pytest.mark.parametrize("group_rows", [sharding.GROUP_ROWS, 20])
def test_shards_are_exact_and_gapless(spark, tmp_path, monkeypatch, group_rows):
    monkeypatch.setattr(sharding, "GROUP_ROWS", group_rows)
    rows = [(i if i % 50 else None, f"text {i % 97}" if i % 31 else None, "x") for i in range(1003)]
    spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5).write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    got = shuffle_into_shards(table, 7).collect()
    assert Counter((r.doc_id, r.text, r.part) for r in got) == Counter(rows)
    assert sorted(Counter(r.shard for r in got).values()) == [143] * 5 + [144] * 2
    for shard in range(7):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert abs(np.corrcoef([r.doc_id or 0 for r in got], [r.shard for r in got])[0, 1]) < 0.12
    places = np.array([(r.doc_id, r.slot) for r in got if r.doc_id]).T
    assert abs(np.corrcoef(places)[0, 1]) < 0.12
    assert shuffle_into_shards(table.limit(0), 7).count() == 0
    same = spark.createDataFrame([("a", None)] * 40, "row string, part string")
    assert sorted((r.shard, r.slot) for r in shuffle_into_shards(same, 4).collect()) == [(i, j) for i in range(4) for j in range(10)]


def test_fingerprints_add_up(spark):
    a, b = ["first line " * 9, "second", "third\r", "ünd so"], ["other text", "second"]
    rows = [("\n".join(a), "\n".join(reversed(a)), "\n".join(b), "\n".join(a + b))]
    df = spark.createDataFrame(rows, "a string, turned string, b string, both string")
    f = {c: fp.fingerprint(F.col(c)) for c in df.columns}
    r = df.select(
        (f["a"] == f["turned"]).alias("order"), (fp.add(f["a"], f["b"]) == f["both"]).alias("added"),
        (fp.subtract(f["both"], f["b"]) == f["a"]).alias("taken"), (f["a"] == f["b"]).alias("different"),
        fp.likeness(f["a"], f["turned"]).alias("same"), fp.as_text(f["a"]).alias("text")).first()
    assert (r.order, r.added, r.taken, r.different, r.same) == (True, True, True, False, 1.0)
    assert len(r.text) == 62 * 15


def test_likeness_tracks_shared_text(spark):
    lines = [f"line {i} of a document made up for the test" for i in range(40)]
    rows = [(k, "\n".join(lines), "\n".join(lines[:k] + [f"new {i} {k}" for i in range(40 - k)])) for k in (0, 10, 20, 30, 40)]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    got = {r.k: r.x for r in df.select("k", fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("x")).collect()}
    assert all(abs(x - k / 40) < 0.25 for k, x in got.items()) and got[40] == 1
    odd = spark.createDataFrame([(None, ""), ("", "x"), ("y" * 200_000, "y" * 200_000 + "\n\n")], "a string, b string")
    pair = fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b")))
    assert [r.x for r in odd.select(pair.alias("x")).collect()] == [1.0, 0.0, 1.0]


def test_likeness_of_very_long_texts(spark):
    own, other = ([f"{name}{i}" for i in range(72_000)] for name in "ab")
    rows = [(0.0, own, other), (0.5, own, own[:36_000] + other[36_000:]), (0.67, own, own[:36_000]), (0.0, own, ["short"]), (1.0, ["same"] * 72_000, ["same"] * 71_000)]
    df = spark.createDataFrame([(x, "\n".join(a), "\n".join(b)) for x, a, b in rows], "x double, a string, b string")
    vectors = df.select("x", fp.fingerprint(F.col("a")).alias("a"), fp.fingerprint(F.col("b")).alias("b")).checkpoint()
    got = vectors.select("x", fp.likeness(F.col("a"), F.col("b")).alias("y")).collect()
    assert all(abs(r.x - r.y) < 0.25 for r in got), got


def test_next_row(spark):
    ids = sorted({int(x) for x in np.random.default_rng(2).integers(-500, 9000, 400)})
    table = spark.createDataFrame([(i, f"t{i}", 1) for i in ids], "doc_id long, text string, part int").repartition(6)
    got = {r.doc_id: r.n for r in with_next(table, "doc_id", {"text": "n"}).collect()}
    assert got == {i: f"t{j}" for i, j in zip(ids, ids[1:] + ids[:1])}
    one = spark.createDataFrame([(3, "a")], "doc_id long, text string")
    assert [tuple(r) for r in with_next(one, "doc_id", {"text": "n"}).collect()] == [(3, "a", "a")]
    assert with_next(one.limit(0), "doc_id", {"text": "n"}).count() == 0
    same = spark.createDataFrame([(None, "z"), (3, "a"), (3, "a"), (3, None)], "doc_id long, text string")
    assert with_next(same, "doc_id", {"text": "n"}).count() == 4
