"""A Merkle manifest of a dataset: one hash for a whole table, and a short proof for each of its rows.

The rows of each tree, in order, are its leaves. Every two neighbours hash to
one node, level by level, until one is left; the trees' own roots form the tree
of the whole table in the same way.

Only every eighth level is stored. To extract proofs, each aligned subtree
between two stored levels is computed again from its stored lower nodes, hands
every one of them its siblings, and is dropped. A subtree has at most 256 lower
nodes, however large a tree is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.store import materialize

STORED_EVERY = 8


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row: each value as its UTF-8 byte count, ``:`` and the value; ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(left: Column, own: Column, right: Column) -> Column:
    return F.sha2(F.concat(F.coalesce(left, F.lit("")), own, F.coalesce(right, F.lit(""))), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf leads to with its proof."""
    return F.aggregate(proof, digest, lambda own, step: _joined(step["left"], own, step["right"]))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings in a proof, from the leaf's level up to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.coalesce(step["left"], step["right"], F.lit(""))), ""), 256)


def _steps() -> Column:
    """Levels from a stored one to the next: eight, or fewer where the tree ends before."""
    return F.when(F.col("n") > 1, F.least(F.lit(STORED_EVERY), F.length(F.bin(F.col("n") - 1)))).otherwise(0)


def _halved(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / 2).cast("int") - 1)
    return F.transform(pairs, lambda i: _joined(F.lit(""), F.get(nodes, 2 * i), F.get(nodes, 2 * i + 1)))


def _levels(nodes: Column) -> Column:
    """The levels of a subtree, from its stored nodes to its top."""
    turns = F.slice(F.lit(list(range(STORED_EVERY))), F.lit(1), _steps())
    return F.aggregate(turns, F.array(nodes), lambda held, _: F.concat(held, F.array(_halved(F.element_at(held, -1)))))


def _subtrees(level: DataFrame) -> DataFrame:
    """One row for each aligned subtree above a stored level, its nodes in order."""
    others = [c for c in level.columns if c not in ("tree", "place", "n")]
    return level.groupBy("tree", F.shiftright("place", STORED_EVERY).alias("top_place"), "n").agg(
        F.sort_array(F.collect_list(F.struct("place", *others))).alias("nodes"))


def _stored_levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The leaves and every eighth level above them, up to one node for each tree."""
    levels = [leaves]
    while (levels[-1].agg(F.max("n")).first()[0] or 0) > 1:
        top = F.element_at(F.element_at(_levels(F.col("nodes.digest")), -1), 1)
        above = _subtrees(levels[-1]).select("tree", F.col("top_place").alias("place"), (F.shiftright(F.col("n") - 1, STORED_EVERY) + 1).alias("n"), top.alias("digest"))
        levels.append(materialize(above, f"{folder}/level_{STORED_EVERY * len(levels)}"))
    return levels


def _placed(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` (``tree``, ``rank``, ``digest`` and others) with each one's place in its tree and the tree's size.

    Rows are stored in ranges of (tree, rank). A place is the number of rows in
    earlier ranges plus the one within its own, so no task holds a whole tree.
    """
    order = ["tree", "rank", "digest"]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    stored = materialize(ranges, f"{folder}/level_0").withColumn("range", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    runs = stored.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("held")).select(
        "tree", "range", F.sum("held").over(tree).alias("n"),
        (F.sum("held").over(tree.orderBy("range")) - F.col("held") - F.col("first")).alias("shift"))
    return stored.join(runs.hint("merge"), ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "range", "shift", "rank")


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their proofs; ``tops`` has each tree's root as its only node, with the proof above it."""
    carried = [c for c in tops.columns if c not in ("tree", "place", "proof")]
    if len(levels) == 1:
        return levels[0].join(tops.hint("merge"), ["tree", "place"])
    for level in reversed(levels[:-1]):
        names = [c for c in level.columns if c not in ("tree", "place", "n")]

        def side(nodes: Column, at: Column) -> Column:
            right = at % 2 == 1
            return F.struct(F.when(right, F.get(nodes, at - 1)).alias("left"), F.when(~right, F.get(nodes, at + 1)).alias("right"))

        def proven(subtree: Column) -> Column:
            inner = F.slice(subtree, F.lit(1), _steps())
            return F.transform("nodes", lambda node, i: F.struct(
                node["place"].alias("place"), *[node[c].alias(c) for c in names],
                F.concat(F.transform(inner, lambda nodes, depth: side(nodes, F.call_function("shiftright", i, depth))), F.col("above")).alias("proof")))

        # The subtree is bound to a name of its own, so that it is computed once and not for each node.
        found = F.get(F.transform(F.array(_levels(F.col("nodes.digest"))), proven), F.lit(0))
        above = tops.select("tree", F.col("place").alias("top_place"), F.col("proof").alias("above"), *carried)
        tops = _subtrees(level).join(above.hint("merge"), ["tree", "top_place"]).select("tree", *carried, F.inline(found))
    return tops


@dataclass
class Manifest:
    """The stored levels of the trees, those of the tree above them, and the root of all (null without rows)."""

    trees: list[DataFrame]
    top: list[DataFrame]
    root: str | None

    def proofs(self) -> DataFrame:
        """Every row's own columns with its ``leaf``, its tree's ``subroot``, the ``root`` and its ``proof``.

        A proof has one step for each level from the leaf to the root: the
        sibling to the left or to the right, or neither for a node without one.
        """
        nothing = F.array().cast("array<struct<left:string,right:string>>").alias("proof")
        subroots = _with_proofs(self.top, self.top[-1].select("tree", "place", nothing))
        tops = subroots.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
        rows = _with_proofs(self.trees, tops)
        return rows.select("kept.*", F.col("digest").alias("leaf"), "subroot", F.lit(self.root).alias("root"), "proof")


def write_manifest(rows: DataFrame, folder: str, digest: str, tree: str, rank: str) -> Manifest:
    """Write the manifest of ``rows`` to the new folder ``folder``.

    ``digest`` names the column with each row's hash. Rows with the same value
    of ``tree`` form one tree, in the order of ``rank`` (nulls first, ties by
    digest); the trees follow each other bytewise by that value, null first.
    Equal rows are leaves of their own. All other columns are kept beside the
    leaves and must be of types that can be sorted. A table without rows has no
    root and no proofs.
    """
    kept = F.struct(*[F.col(c) for c in rows.columns if c != digest])
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(key.alias("tree"), F.col(rank).alias("rank"), F.col(digest).alias("digest"), kept.alias("kept"))
    trees = _stored_levels(_placed(leaves, f"{folder}/trees"), f"{folder}/trees")
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.col("tree").alias("key"))
    top = _stored_levels(_placed(subroots, f"{folder}/top"), f"{folder}/top")
    root = top[-1].select("digest").first()
    return Manifest(trees, top, root and root[0])
