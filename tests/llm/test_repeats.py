"""Repeated passages against a brute-force search over small documents made up for the test."""

import random

import pytest

from shelfwise.llm.block_dedup import remove_repeated_substrings
from shelfwise.llm.suffix_dedup import remove_repeated_passages


def brute(rows, width):
    """Per row: the words, which of them lie under a window that occurs earlier, and the stretches by first document."""
    split = [(d, (t or "").replace("\n", " ").split()) for d, t in rows]
    first = {}
    for d, w in split:
        for p in range(len(w) - width + 1):
            k = tuple(w[p : p + width])
            first[k] = min(first.get(k, (d, p)), (d, p))
    out = []
    for d, w in split:
        gone, source, stretches = [False] * len(w), [None] * len(w), []
        for p in range(len(w) - width + 1):
            k = first[tuple(w[p : p + width])]
            if k < (d, p):
                gone[p : p + width] = [True] * width
                source[p : p + width] = [k[0]] * width
        for p, s in enumerate(source):
            if s is not None and (p == 0 or source[p - 1] != s):
                stretches.append([p, 0, s])
            if s is not None:
                stretches[-1][1] += 1
        out.append((d, w, gone, [tuple(s) for s in stretches]))
    return out


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyzé") + str(rng.randrange(30))
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 49, 50, 51, 130)]
    rows = []
    for d in range(60):
        w = [word() for _ in range(rng.randrange(0, 90))]
        for _ in range(rng.randrange(3)):
            cut = rng.randrange(len(w) + 1)
            w[cut:cut] = rng.choice(shared)
        rows.append((d, rng.choice([" ", "\n", "  "]).join(w)))
    rows += [(60, None), (61, ""), (62, "   "), (63, "same " * 300), (64, rows[5][1]), (65, rows[5][1]), (66, rows[5][1] + " end")]
    return rows


@pytest.mark.parametrize("operator,width", [(remove_repeated_substrings, 20), (remove_repeated_passages, 50)])
@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, operator, width, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(d, t, "x", 7) for d, t in rows], "doc_id long, text string, part string, key int").repartition(5)
    got = {r.doc_id: r for r in operator(docs).collect()}
    assert len(got) == len(rows)
    for d, w, gone, stretches in brute(rows, width):
        r = got[d]
        assert (r.n_words, r.n_removed, r.part, r.key) == (len(w), sum(gone), "x", 7), d
        assert (r.text or "").split() == [x for x, g in zip(w, gone) if not g], d
        assert sum(s.length for s in r.removed) == sum(gone)
        assert [(s.start, s.length, s.first_doc_id) for s in r.removed] == stretches, d
    assert got[60].text is None and any(r.n_removed for r in got.values())


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, None), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 80)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    assert remove_repeated_substrings(docs.limit(0)).count() == 0
