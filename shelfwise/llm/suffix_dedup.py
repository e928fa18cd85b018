"""Removing long passages that documents share, by sparse suffix arrays.

Of all suffixes of a document only those are kept that start at a minimiser: the
run of ten words with the smallest hash among the runs of some window. The
choice depends on the words alone, so two copies of a passage keep the same
suffixes. Sorting them by their first words brings copies side by side, where
neighbours are compared; each match is then extended left and right.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm.repeats import ANCHOR_WORDS, repeated_windows
from shelfwise.llm.words import Words


def _sliding(values: np.ndarray, n: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``n`` consecutive values, by doubling."""
    size = 1
    while 2 * size <= n:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (n - size)], values[n - size :]) if n > size else values


def minimisers(hashes: np.ndarray, at: np.ndarray, words: Words, span: int) -> np.ndarray:
    """Indexes of the runs that are the smallest of some ``span`` consecutive runs of one text."""
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    least = _sliding(hashes, span, np.minimum)
    least[at[span - 1 :] - at[: len(at) - span + 1] != span - 1] = 0
    doc = words.text_of_word()[at]
    least[doc[span - 1 :] != doc[: len(doc) - span + 1]] = 0
    edge = np.zeros(span - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), span, np.maximum) == hashes)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without passages of at least ``min_words`` words that occur earlier.

    The first occurrence of a passage stays, by ``doc_id`` and then by place.
    See :func:`shelfwise.llm.repeats.repeated_windows` for the columns and for
    null, empty and repeated rows.
    """
    if min_words < 2 * ANCHOR_WORDS:
        raise ValueError(f"min_words must be at least {2 * ANCHOR_WORDS}")

    def anchors(hashes: np.ndarray, at: np.ndarray, words: Words):
        chosen = minimisers(hashes, at, words, min_words - ANCHOR_WORDS + 1)
        return chosen, np.ones(len(chosen), bool)

    return repeated_windows(docs, min_words, anchors, id_column, text_column)
