"""Merkle manifests against the same trees built level by level in memory."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.manifest import fold, proof_digest, row_digest, write_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def told(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """The root of some leaves, and each one's siblings from its own level upwards."""
    siblings, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            siblings[i] += level[place ^ 1 : (place ^ 1) + 1]
        level, at = [sha("".join(level[i : i + 2])) for i in range(0, len(level), 2)], [place // 2 for place in at]
    return level[0], siblings


@pytest.mark.parametrize("n", [1, 2, 700])
def test_equals_trees_built_in_memory(spark, tmp_path, n):
    rng = random.Random(n)
    # One tree has most rows; the others, the null one among them, are small.
    rows = [(3 * i - 50, "é" if i == 1 else rng.choice(["a", "a", "a", "a", "b", None]), "x" * (i % 3)) for i in range(n)]
    table = spark.createDataFrame(rows, "id long, kind string, other string")
    table = table.repartition(5).withColumn("own", row_digest(F.col("id"), F.col("kind")))
    proofs = write_manifest(table, str(tmp_path / "manifest"), "own", "kind", "id").proofs()
    got = {r.id: r for r in proofs.select("*", proof_digest(F.col("proof")).alias("siblings"), fold(F.col("leaf"), F.col("proof")).alias("folded"),
                                          fold(F.sha2(F.lit("another"), 256), F.col("proof")).alias("wrong")).collect()}
    kinds = sorted({k for _, k, _ in rows}, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: sorted(i for i, own, _ in rows if own == k) for k in kinds}
    built = {k: tree([sha(told(i) + told(k)) for i in trees[k]]) for k in kinds}
    root, above = tree([built[k][0] for k in kinds])
    assert len(got) == n
    for kind, upper in zip(kinds, above):
        for i, siblings in zip(trees[kind], built[kind][1]):
            row = got[i]
            assert (row.subroot, row.root, row.folded, row.siblings) == (built[kind][0], root, root, sha("".join(siblings + upper)))
            assert row.wrong != root and row.other == "x" * ((i + 50) // 3 % 3)


def test_odd_rows(spark, tmp_path):
    rows = [(None, None), (None, None), (1, "a"), (1, "a"), (1, "b"), (2, "")]
    table = spark.createDataFrame(rows, "place long, tree string").withColumn("digest", row_digest(F.col("place"), F.col("tree")))
    got = write_manifest(table, str(tmp_path / "odd"), "digest", "tree", "place").proofs().withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((str(r.place), str(r.tree)) for r in got) == sorted((str(a), str(b)) for a, b in rows)
    assert {r.folded for r in got} == {r.root for r in got} and len({r.root for r in got}) == 1
    empty = write_manifest(table.limit(0), str(tmp_path / "empty"), "digest", "tree", "place")
    assert empty.root is None and empty.proofs().count() == 0
