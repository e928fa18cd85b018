"""The language of a text, as the largest part of a mixture of languages.

Each language is a distribution of character n-grams, counted over all labelled
texts. A text is a mixture: every word comes from one language, with the
likelihood of its n-grams there. Expectation-maximisation estimates the
proportions. Languages join the mixture one by one, as long as the text's
likelihood grows by more than the penalty for one more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ship_package

#: Lengths of the n-grams; a word is read with a space on either side.
LENGTHS = (2, 3, 4)
#: N-grams of each length are hashed to so many bits, which bounds the model: 98,304 numbers for each language.
HASH_BITS = 15
#: Rounds of expectation-maximisation for each language tried.
ROUNDS = 12
#: Characters that are handled at once.
READ_TOGETHER = 1 << 20
UNKNOWN = "und"

_LETTER = np.array([chr(i).isalpha() for i in range(1 << 16)])


def _by_size(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts of a bounded size, with the row each run starts at."""
    rows, first, size = [], 0, 0
    for i, text in enumerate(texts):
        rows.append(text.as_py() or "")
        size += len(rows[-1])
        if size >= READ_TOGETHER:
            yield first, rows
            rows, first, size = [], i + 1, 0
    if rows:
        yield first, rows


def word_ngrams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The hashed n-grams at each character of all words (one array for each length), where each word begins, and its text.

    A word is a run of letters, in lower case, and its n-grams end at one of them or at the space behind.
    """
    lowered = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTER[np.minimum(codes, 0xFFFF)] | (codes > 0x1FFFF)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    inside = letter.copy()
    inside[1:] |= letter[:-1]
    at = np.flatnonzero(inside)
    begins = np.flatnonzero(letter[at] & ~letter[at - 1])
    ends = np.cumsum([len(t) for t in lowered])
    gram, found = codes.copy(), []
    for back in range(1, max(LENGTHS)):
        gram[back:] = gram[back:] * np.uint64(0x9E3779B97F4A7C15) + codes[:-back]
        if back + 1 in LENGTHS:
            found.append((gram[at] * np.uint64(0xD1B54A32D192ED03) >> np.uint64(64 - HASH_BITS)).astype(np.int32) + np.int32(len(found) << HASH_BITS))
    return found, begins, np.searchsorted(ends, at[begins], side="right")


def _share(likely: np.ndarray, first: np.ndarray, size: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of each text's languages after expectation-maximisation, and the log-likelihood they reach."""
    for _ in range(ROUNDS):
        part = likely * np.repeat(share, size, axis=1)
        part /= part.sum(axis=0)
        share = np.add.reduceat(part, first, axis=1) / size
    return share, np.add.reduceat(np.log((likely * np.repeat(share, size, axis=1)).sum(axis=0)), first)


def mixture(scores: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language proportions and how sure they are, from the log-likelihood of every word (column) in every language (row).

    ``text`` names each word's text, in ascending order. A text without words
    has no proportions. The second result is the probability that no single
    language left out explains the text better.
    """
    shares, sure = np.zeros((len(scores), n)), np.zeros(n)
    if not len(text):
        return shares, sure
    relative = np.maximum(scores - scores.max(axis=0), -60.0)
    likely = np.exp(relative)
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    own, size = text[first], np.diff(np.r_[first, len(text)])
    single = np.add.reduceat(relative, first, axis=1, dtype=np.float64)
    best = single.argmax(axis=0)
    share = np.eye(len(scores))[:, best]
    reached = single.max(axis=0)
    # One more language costs half the logarithm of the number of words, as in the Bayesian criterion, and a constant for short texts.
    penalty = 0.5 * np.log(size) + 2
    active = np.arange(len(own))
    # What a language can add is at most what it gains on the words that it explains better than the mixture does.
    mixed = relative[np.repeat(best, size), np.arange(len(text))]
    for _ in range(len(scores) - 1):
        words = np.repeat(np.isin(np.arange(len(own)), active), size)
        begin = np.cumsum(size[active]) - size[active]
        gain = np.add.reduceat(np.maximum(0, relative[:, words] - mixed[words]), begin, axis=1)
        gain[share[:, active] > 0] = 0
        new = gain.argmax(axis=0)
        worth = gain.max(axis=0) > penalty[active]
        active, new = active[worth], new[worth]
        if not len(active):
            break
        words = np.repeat(np.isin(np.arange(len(own)), active), size)
        guess = 0.7 * share[:, active]
        guess[new, np.arange(len(active))] = 0.3
        tried, value = _share(likely[:, words], np.cumsum(size[active]) - size[active], size[active], guess)
        better = value > reached[active] + penalty[active]
        active = active[better]
        if not len(active):
            break
        share[:, active], reached[active] = tried[:, better], value[better]
        words = np.repeat(np.isin(np.arange(len(own)), active), size)
        mixed[words] = np.log((likely[:, words] * np.repeat(share[:, active], size[active], axis=1)).sum(axis=0))
    shares[:, own] = share
    other = np.where(share > 0, -np.inf, single).max(axis=0)
    sure[own] = 1 / (1 + np.exp(np.minimum(other - reached, 50)))
    return shares, sure


@dataclass
class LanguageModel:
    """Languages, and the log-probability of every hashed n-gram in each."""

    languages: list[str]
    table: np.ndarray

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """``docs`` with ``lang_pred``, ``score`` and ``languages``.

        ``languages`` holds each language of the text with its share of the
        words, the largest first (ties by name); ``lang_pred`` is the first, or
        ``und`` for a text without letters. ``score`` is its share, times the
        probability that no language left out explains the text better. Columns
        of these names are replaced.
        """
        ship_package(docs.sparkSession)
        shared = docs.sparkSession.sparkContext.broadcast((self.languages, self.table))

        def identify(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            languages, table = shared.value
            names = pa.array(languages, pa.string())
            for part in parts:
                found = []
                for _, texts in _by_size(part):
                    grams, begins, text = word_ngrams(texts) if languages else ([], np.zeros(0, np.int64), np.zeros(0, np.int64))
                    scores = np.zeros((len(languages), len(begins)), np.float32)
                    for row, known in zip(scores, table.T if len(begins) else []):
                        row += np.add.reduceat(sum(known[gram] for gram in grams), begins) / len(LENGTHS)
                    shares, sure = mixture(scores, text, len(texts))
                    shares = shares.T
                    order = np.argsort(-shares, axis=1, kind="stable")
                    ranked = np.take_along_axis(shares, order, axis=1)
                    held = ranked > 0
                    pairs = pa.StructArray.from_arrays([names.take(pa.array(order[held])), pa.array(ranked[held])], names=["lang", "share"])
                    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(held.sum(axis=1))].astype(np.int32)), pairs)
                    found.append(pa.StructArray.from_arrays([lists, pa.array(sure)], names=["languages", "sure"]))
                yield pa.concat_arrays(found) if found else pa.array([], "struct<languages:list<struct<lang:string,share:double>>,sure:double>")

        result = F.arrow_udf(identify, "languages array<struct<lang string, share double>>, sure double")
        first = F.get("languages", F.lit(0))
        taken = [c for c in docs.columns if c not in ("lang_pred", "score", "languages")]
        return docs.select(*taken, result(F.col(text_column)).alias("languages")).select(
            *taken, F.col("languages.sure").alias("sure"), F.col("languages.languages").alias("languages")).select(
            *taken, F.coalesce(first["lang"], F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce(first["share"] * F.col("sure"), F.lit(0.0)).alias("score"), "languages")


def fit_languages(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> LanguageModel:
    """Count the n-grams of each language over all texts with a language.

    A model fitted on no text calls every text unknown.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    width = len(LENGTHS) << HASH_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            names, which = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            for first, texts in _by_size(batch.column(1)):
                grams, begins, text = word_ngrams(texts)
                own = np.repeat(which[first + text], np.diff(np.r_[begins, len(grams[0])]))
                for i in np.unique(own).tolist():
                    held = seen.setdefault(names[i], np.zeros(width, np.int64))
                    for gram in grams:
                        held += np.bincount(gram[own == i], minlength=width)
        for name, held in seen.items():
            gram = np.flatnonzero(held)
            for part in np.array_split(gram, len(gram) // 50_000 + 1):
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(part), pa.string()), pa.array(part.astype(np.int32)), pa.array(held[part])], names=["lang", "gram", "n"])

    counts = labelled.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((width, len(languages)), 0.5)
    table[counts["gram"], np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else []] += counts["n"]
    parts = table.reshape(len(LENGTHS), 1 << HASH_BITS, len(languages))
    return LanguageModel(languages, np.asfortranarray(np.log(parts / parts.sum(axis=1, keepdims=True)).reshape(table.shape), np.float32))


def held_out(id_column: str = "doc_id") -> Column:
    """A third of all rows, by checksum of the id; none with a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))
