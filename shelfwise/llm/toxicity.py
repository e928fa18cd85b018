"""Toxicity scores from a linear classifier over character n-grams.

A feature is the presence of an n-gram in the lower-cased text, scaled by its
naive Bayes log-count ratio: how much more often toxic documents hold it than
others. The ratios count all labelled documents; n-grams that tell little are
left out. A logistic regression then weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import fresh_name
from shelfwise.llm.words import mix
from shelfwise.session import ship_package

NGRAM = 5
FEATURE_BITS = 22
#: An n-gram is a feature if toxic documents hold it at least e**MIN_RATIO times as often as others, or the reverse.
MIN_RATIO = 1.0
#: Documents that must hold an n-gram for it to become a feature.
MIN_DOCS = 5
#: The regression is fitted on at most so many labelled documents, the first by the hash of their id.
MAX_FIT_ROWS = 20_000
#: Characters whose n-grams are held at once.
READ_TOGETHER = 2 << 20


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of some texts and the text of each; a text is read with a space on either side."""
    texts = [f" {' '.join((t or '').lower().split())} " for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    total = np.zeros(max(0, len(codes) - NGRAM + 1), np.uint64)
    for k in range(NGRAM):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(total)]
    text = np.repeat(np.arange(len(texts)), np.diff(np.r_[0, ends]))
    inside = text[: len(total)] == text[NGRAM - 1 :][: len(total)]
    return (mix(total[inside]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), text[: len(total)][inside]


def _by_size(texts: pa.Array) -> Iterator[tuple[int, list]]:
    """Runs of whole texts of a bounded size, with the row each run starts at."""
    rows, first, size = [], 0, 0
    for i, text in enumerate(texts.to_pylist()):
        rows.append(text)
        size += len(text or "")
        if size > READ_TOGETHER:
            yield first, rows
            rows, first, size = [], i + 1, 0
    if rows:
        yield first, rows


@dataclass
class ToxicityModel:
    """A fitted classifier: the weight of each kept feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """``docs`` with ``score``: the estimated probability, from 0 to 1, that the text is toxic.

        Null and empty texts get the score of a text without features. A column
        named ``score`` is replaced.
        """
        spark = docs.sparkSession
        ship_package(spark)
        shared = spark.sparkContext.broadcast((self.features, self.weights.astype(np.float32), self.intercept))

        @F.pandas_udf("double")
        def probability(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            features, weights, intercept = shared.value
            table = np.zeros(1 << FEATURE_BITS, np.float32)
            table[features] = weights
            for part in parts:
                margin = np.full(len(part), intercept)
                for first, texts in _by_size(pa.array(part, pa.large_string())):
                    feature, text = ngrams(texts)
                    held = table[feature] != 0
                    pairs = np.unique(text[held] << FEATURE_BITS | feature[held])
                    text, feature = pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)
                    margin[first : first + len(texts)] += np.bincount(text, table[feature], len(texts))
                yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

        return docs.withColumn("score", probability(F.col(text_column)))


def _logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, width: int, l2: float = 0.1, steps: int = 300):
    """Weights and intercept of a regularised logistic regression, by accelerated gradient steps."""
    n = len(label)
    share = np.bincount(row, value * value, n).max(initial=0) + 1
    step = 4 / (share + 4 * l2 / n)
    w, b = np.zeros(width), 0.0
    ahead, ahead_b, momentum = w, b, 1.0
    for _ in range(steps):
        margin = np.bincount(row, value * ahead[column], n) + ahead_b
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - label
        new = ahead - step * (np.bincount(column, value * error[row], width) + l2 * ahead) / n
        new_b = ahead_b - step * error.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, ahead_b = new + (momentum - 1) / following * (new - w), new_b + (momentum - 1) / following * (new_b - b)
        w, b, momentum = new, new_b, following
    return w, b


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Fit on the documents that ``labels`` (the id and ``toxic``, 0 or 1) marks.

    Labels that are null, or that contradict each other for one id, are left
    out, as are labels without a document. With one kind of label only, every
    text gets the share of that label.
    """
    ship_package(docs.sparkSession)
    agreed = (labels.groupBy(F.col(id_column).alias("id")).agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
              .where("toxic = most").select("id", "toxic"))
    texts_by_id = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marked = texts_by_id.join(agreed.hint("merge"), "id").select("id", "toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << FEATURE_BITS), np.int32)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64) > 0
            for first, texts in _by_size(batch.column(2)):
                feature, text = ngrams(texts)
                pairs = np.unique(text << FEATURE_BITS | feature)
                for kind in (0, 1):
                    own = pairs[toxic[first + (pairs >> FEATURE_BITS)] == kind]
                    seen[kind] += np.bincount(own & ((1 << FEATURE_BITS) - 1), minlength=1 << FEATURE_BITS).astype(np.int32)
        held = np.flatnonzero(seen.any(0))
        for part in np.array_split(held, len(held) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen[0][part].astype(np.int64)), pa.array(seen[1][part].astype(np.int64))], names=["feature", "clean", "toxic"])

    totals = marked.groupBy().agg(F.expr("count_if(toxic = 0)").alias("clean"), F.expr("count_if(toxic > 0)").alias("toxic")).first()
    if not totals.clean or not totals.toxic:
        share = (totals.toxic + 0.5) / (totals.clean + totals.toxic + 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    ratio = F.log(((F.col("toxic") + 1) / (totals.toxic + 2)) / ((F.col("clean") + 1) / (totals.clean + 2)))
    kept = (marked.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where(F.col("clean") + F.col("toxic") >= MIN_DOCS)
            .select("feature", ratio.alias("ratio")).where(F.abs("ratio") >= MIN_RATIO).toPandas().sort_values("feature"))
    features, ratios = kept["feature"].to_numpy(), kept["ratio"].to_numpy()

    shared = docs.sparkSession.sparkContext.broadcast(features)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.full(1 << FEATURE_BITS, -1, np.int32)
        known[shared.value] = np.arange(len(shared.value))
        for batch in batches:
            for first, texts in _by_size(batch.column(2)):
                feature, text = ngrams(texts)
                own = known[feature] >= 0
                pairs = np.unique(text[own] << FEATURE_BITS | known[feature[own]])
                begin = np.searchsorted(pairs >> FEATURE_BITS, np.arange(len(texts) + 1)).astype(np.int32)
                held = pa.ListArray.from_arrays(pa.array(begin), pa.array((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(texts)).cast(pa.int32()), held], names=["toxic", "held"])

    chosen = F.broadcast(agreed.orderBy(F.xxhash64("id"), "id").limit(MAX_FIT_ROWS))
    rows = texts_by_id.join(chosen, "id").select("id", "toxic", "text").mapInArrow(present, "toxic int, held array<int>").toPandas()
    sizes = rows["held"].map(len).to_numpy()
    column = np.concatenate([np.zeros(0, np.int64), *rows["held"]]).astype(np.int64)
    weights, intercept = _logistic(np.repeat(np.arange(len(rows)), sizes), column, ratios[column], rows["toxic"].to_numpy() > 0, len(features))
    return ToxicityModel(features, weights * ratios, float(intercept))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted``.

    A fifth of all ids, by checksum, is held out: their labels are never read
    by the fit, so their scores measure it. ``predicted`` is 1 from a score of
    0.5. Columns of these names are replaced.
    """
    def apart(column):
        return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0, F.lit(False))

    model = fit_toxicity(docs, labels.where(~apart(id_column)), id_column, text_column)
    scored = model.score(docs, text_column)
    return scored.withColumn("held_out", apart(id_column)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without those the classifier calls toxic."""
    score = fresh_name(docs, "toxicity")
    named = docs.withColumnRenamed("score", score) if "score" in docs.columns else docs
    model = fit_toxicity(docs, labels, id_column, text_column)
    return model.score(named, text_column).where("score < 0.5").drop("score").withColumnRenamed(score, "score").select(docs.columns)
