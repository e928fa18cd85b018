"""Targets against repeated sharing of the excess; mixes of small made-up sources."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm.mixing import count_words, draw_mix, mix_documents, permuted, shard_counts, source_targets


def shared_out(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(3 * sizes[s] for s in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / sum(weight[x] for x in free) for s in names}
        over = {s for s in free if target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_targets(spark):
    cases = [{"a": 10, "b": 1000, "c": 5, "é": 70, "Z": 0, None: 300}, {"a": 7}, {"a": 0, "b": 0}, {f"s{i}": i * i for i in range(30)}]
    for sizes in cases:
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(table).collect()}
        expected = shared_out(sizes)
        assert all(abs(got[s] - expected[s]) < 1e-6 for s in sizes), (got, expected)


def test_permutations():
    for size in (1, 2, 7, 100, 1025):
        got = permuted(np.arange(size), np.full(size, size), np.full(size, 99, np.uint64))
        assert sorted(got.tolist()) == list(range(size))


def made_up(spark):
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(f"{i}w{j}" for j in range(int(n))), f"s{i % 4}" if i % 7 else None, 5) for i, n in enumerate(rng.integers(0, 700, 300))]
    rows += [(900, None, "s1", 1), (901, "", None, 1), (902, "twin " * 90, "s2", 1), (902, "twin " * 90, "s2", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3)


def test_taken_words_meet_the_targets(spark):
    rows, docs = made_up(spark)
    narrow = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    got = draw_mix(narrow, 16).collect()
    assert len(got) == len(rows)
    by_source = defaultdict(list)
    for r in got:
        assert r.taken <= 3 * r.size and sum(p.n for p in r.parts or []) == r.size
        by_source[r.source].append(r)
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 32
    again = draw_mix(narrow.repartition(5), 16).collect()
    assert Counter((r.doc_id, r.taken) for r in got) == Counter((r.doc_id, r.taken) for r in again)
    assert draw_mix(narrow.limit(0), 16).count() == 0


def test_the_mix_does_not_depend_on_the_partition_count(spark):
    narrow = made_up(spark)[1].select("doc_id", "source", count_words(F.col("text")).alias("size"))
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for count in ("3", "4", "50"):
            spark.conf.set("spark.sql.shuffle.partitions", count)
            found.append(Counter((r.doc_id, r.taken) for r in draw_mix(narrow, 16).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]


def test_the_draw_of_each_shard_decides_what_is_taken(spark):
    narrow = made_up(spark)[1].select("doc_id", "source", count_words(F.col("text")).alias("size"))
    one, many = ({(r.doc_id, r.taken) for r in draw_mix(narrow, 16, shard_blocks=n).collect()} for n in (10**9, 100))
    assert 0 < len(one - many) < 100
    expected = np.array([700.5, 0.0, 3.2, 96.3])
    drawn = np.array([shard_counts(expected, 50, shard, 7) for shard in range(50)])
    assert (drawn >= np.floor(expected / 50)).all() and len({tuple(d) for d in drawn}) == 3
    assert (abs(drawn.sum(axis=0) - expected) < 15).all() and not drawn[:, 1].any()


def test_mixed_documents_hold_what_was_taken(spark):
    rows, docs = made_up(spark)
    whole = {i: (t or "").split() for i, t, _, _ in rows}
    got = mix_documents(docs, 64).collect()
    assert mix_documents(docs, 64).columns == docs.columns
    words = Counter()
    for r in got:
        own = r.text.split()
        assert own and not Counter(own) - Counter(whole[r.doc_id])
        words[r.source] += len(own)
    assert {"s0", "s1", "s2", "s3", None} == set(words)
    assert abs(sum(words.values()) - sum(map(len, whole.values()))) < 500
    assert mix_documents(docs.limit(0), 64).count() == 0
