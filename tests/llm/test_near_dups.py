"""Near-duplicate groups against all pairs of small documents made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm.components import connected_components
from shelfwise.llm.near_dups import drop_near_duplicates, near_duplicates, shingle_sets
from shelfwise.llm.words import slices


def shingles(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows, percent):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {rows[i][0]: (len(s), rows[find(i)][0]) for i, s in enumerate(sets)}


def made_up_rows():
    rng = random.Random(5)
    word = lambda: rng.choice("ABcd") + str(rng.randrange(500))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 5, 60, 150]))]
        for _ in range(rng.randrange(1, 30)):
            w = list(base)
            for _ in range(rng.randrange(6)):
                w[rng.randrange(len(w))] = word()
            rows.append((len(rows), " ".join(w)))
    return rows + [(len(rows), None), (len(rows) + 1, " \n"), (len(rows) + 2, rows[0][1].upper()), (len(rows) + 3, "é É")]


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs(spark, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, percent).collect()}
    assert got == brute(rows, percent)


def test_shingles_do_not_depend_on_the_texts_around():
    text = "a short text of some eight or nine words"
    few, many = [text, "b"], ["b", None, text] * 3000 + [text]
    (_, *one), = slices(pa.array(few))
    (_, *other), = slices(pa.array(many))
    (alone, ends), (among, begin) = shingle_sets(*one), shingle_sets(*other)
    sets = [among[a:b].tolist() for a, b in zip(begin, begin[1:])]
    assert len(sets) == len(many) and ends.tolist() == [0, 5, 6]
    assert all(s == {text: alone[:5].tolist(), "b": alone[5:].tolist(), None: []}[t] for s, t in zip(sets, many))
    assert np.all(np.diff(alone[:5].astype(np.int64)) > 0)


def test_copies_of_short_texts_meet_across_tasks(spark):
    many = [(i, f"note {i} says {i * 7} and {i * 11} again {i}") for i in range(6000)]
    few = [(10_000 + i, many[i * 900][1]) for i in range(6)]
    schema = "doc_id long, text string"
    docs = spark.createDataFrame(many, schema).coalesce(1).union(spark.createDataFrame(few, schema).coalesce(1))
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).where("not kept").collect()}
    assert got == {10_000 + i: i * 900 for i in range(6)}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(5, text, 1), (3, text, 2), (3, text, 2), (9, "alone here", 3), (None, text, 4), (4, None, 5)], "doc_id long, text string, kept int")
    got = drop_near_duplicates(docs)
    assert sorted(map(tuple, got.select("doc_id", "kept").collect())) == [(3, 2), (4, 5), (9, 3)]
    assert got.columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_or_have_none_stay_unless_alike(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(None, one), (None, two), (None, two + " end"), (7, three), (7, four), (7, four), (None, None), (None, " "), (7, None)]
    got = [tuple(r) for r in drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(got) == 7 and set(got) - {(None, two), (None, two + " end")} == {(None, one), (7, three), (7, four), (None, None), (None, " "), (7, None)}


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 20)] + [(101, 100), (102, 100), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 100: 100, 101: 100, 102: 100}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
