"""Removing short repeated substrings, by fixed-block anchors.

Each document is cut into blocks of ten words that do not overlap; these form
the index. Every window of ten words of every document is looked up in it. A
repeated run of twenty words holds a whole block wherever it starts, so each
repeat is hit, and hits are extended to the full repeat.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm.repeats import ANCHOR_WORDS, repeated_windows
from shelfwise.llm.words import Words


def remove_repeated_substrings(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the words under windows of ``window`` words that occur earlier.

    Kept words are joined by one space. Windows are judged on the texts as they
    come in. See :func:`shelfwise.llm.repeats.repeated_windows` for the columns
    and for null, empty and repeated rows.
    """
    if window < 2 * ANCHOR_WORDS - 1:
        raise ValueError(f"window must be at least {2 * ANCHOR_WORDS - 1}")

    def anchors(hashes: np.ndarray, at: np.ndarray, words: Words):
        return np.arange(len(hashes)), words.place()[at] % ANCHOR_WORDS == 0

    return repeated_windows(docs, window, anchors, id_column, text_column, cut=False)
