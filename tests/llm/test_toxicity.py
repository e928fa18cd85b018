"""Toxicity scores on documents made up for the test: toxic ones hold a word with a made-up stem."""

import random

from pyspark.sql import functions as F

from shelfwise.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


def made_up(n, seed=3):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "ko", "ri", "su", "né", "lo"]) for _ in range(rng.randrange(1, 4)))
    rows = []
    for i in range(n):
        toxic = rng.random() < 0.2
        words = [word() for _ in range(rng.choice([5, 40, 400]))]
        if toxic:
            words[rng.randrange(len(words))] = "grumf" + word()
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up(1500)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    got = score_toxicity(table.drop("toxic").withColumn("score", F.lit("x")), table.select("doc_id", "toxic")).collect()
    truth = {i: t for i, _, t in rows}
    apart = [r for r in got if r.held_out]
    assert len(got) == 1500 and 200 < len(apart) < 400
    assert sum(r.predicted == truth[r.doc_id] for r in apart) >= 0.98 * len(apart)
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    table = spark.createDataFrame(made_up(300), "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(None, None, None), (1, "", None), (1, "", None), (2, "grumfba " + "ba " * 50_000, "x")], "doc_id long, text string, score string")
    labels = table.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (5, None), (9999, 1)], "doc_id long, toxic int"))
    model = fit_toxicity(table, labels)
    scores = [r.score for r in model.score(odd).orderBy("doc_id", "text").collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3]
    kept = drop_toxic(odd.unionByName(table.drop("toxic").withColumn("score", F.lit("y"))), labels)
    assert kept.columns == ["doc_id", "text", "score"] and {r.score for r in kept.collect()} == {None, "y"}
    assert score_toxicity(table.limit(0), labels).count() == 0
    assert score_toxicity(table, labels.limit(0)).count() == 300
