"""Languages of texts made up from the syllables of four invented languages."""

import random

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm.language import fit_languages, held_out, mixture

SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "ne"], "bb": ["sch", "ung", "ver", "eit", "zu"], "cc": ["eau", "oi", "ré", "ment", "ç"], "dd": ["да", "ни", "ко", "ре"]}


def words(rng, lang, n):
    return ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n)]


def labelled(n, seed=1):
    rng = random.Random(seed)
    langs = [rng.choice("aaabcd") * 2 for _ in range(n)]
    return [(i, lang, " ".join(words(rng, lang, rng.choice([3, 30, 300])))) for i, lang in enumerate(langs)]


def test_held_out_accuracy(spark):
    table = spark.createDataFrame(labelled(900), "doc_id long, lang string, text string").repartition(4)
    model = fit_languages(table.where(~held_out()))
    got = [r for r in model.identify(table.withColumn("apart", held_out())).collect() if r.apart]
    assert 200 < len(got) < 400 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)


def test_mixed_texts_and_odd_rows(spark):
    model = fit_languages(spark.createDataFrame(labelled(400) + [(None, None, "x"), (None, "aa", None)], "doc_id long, lang string, text string"))
    rng = random.Random(5)
    mixed = " ".join(words(rng, "bb", 140) + words(rng, "cc", 60))
    rows = [(1, mixed), (1, mixed), (2, None), (3, ""), (4, " 12, 3!\n"), (5, "KATO MIRU TOKA"), (6, " ".join(words(rng, "dd", 100_000)))]
    table = spark.createDataFrame(rows, "score long, text string").withColumn("lang_pred", F.lit("old"))
    got = model.identify(table.withColumnRenamed("score", "id")).orderBy("id").collect()
    assert [r.lang_pred for r in got] == ["bb", "bb", "und", "und", "und", "aa", "dd"]
    assert got[0].languages == got[1].languages and [x.lang for x in got[0].languages] == ["bb", "cc"]
    assert abs(got[0].languages[0].share - 0.7) < 0.05 and [r.score for r in got[2:5]] == [0, 0, 0]
    unfitted = fit_languages(table.select("text", F.lit(None).cast("string").alias("lang")))
    assert {(r.lang_pred, r.score) for r in unfitted.identify(table).collect()} == {("und", 0)}
    assert model.identify(table.limit(0)).count() == 0


def test_mixture_takes_no_language_that_noise_alone_favours():
    rng = np.random.default_rng(0)
    scores = np.stack([rng.normal(0, 1, 400), rng.normal(-6, 1, 400), rng.normal(-6, 1, 400)])
    scores[:, 200:300] = scores[[1, 0, 2], 200:300]
    shares, _ = mixture(scores, np.repeat([0, 2], 200), 3)
    assert shares[:, 0].tolist() == [1, 0, 0] and not shares[:, 1].any()
    assert np.allclose(shares[:, 2], [0.5, 0.5, 0], atol=0.05)
