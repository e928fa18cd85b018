"""Aligning the tokens of two tokenizers over the same texts.

Both sets of tokens end at byte offsets of a text. Offsets where both end cut it
into groups, the smallest stretches that either tokenizer can give back. They
are found by divide and conquer: a common end near the middle splits a stretch
in two, and a stretch without one is a group.

Each distinct word is tokenized and aligned once in a Python worker, since both
tokenizers start afresh at a word.
"""

from __future__ import annotations

import json
import sys
import types
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import byte_values, run_hashes, slices
from shelfwise.session import ship_package

#: Distinct words whose alignment a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: The most frequent links, which every task gets a copy of: at most 8 MB. All others are looked up by a join.
SHARED_LINKS = 1 << 18

#: How the byte-level tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MARKS = b".,;:!?"
_PLAIN = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))
#: Bytes that surely begin no white space: the four left out begin all of it beyond ASCII.
_SOLID = (np.arange(256) > 32) & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """The indices in ``ends_a`` of the ends that both have; both are ascending and have the same last end.

    All stretches of one depth are divided at once. In each, candidates are
    probed from the middle outwards, by bisecting ``ends_b``.
    """
    if not len(ends_a):
        return np.zeros(0, np.int64)
    found = [np.array([len(ends_a) - 1])]
    low, high = np.array([0]), found[0]
    while len(low):
        cut = np.full(len(low), -1)
        todo, turn = np.arange(len(low)), 0
        while len(todo):
            probe = (low[todo] + high[todo]) // 2 + (-1) ** turn * ((turn + 1) // 2)
            inside = (probe >= low[todo]) & (probe < high[todo])
            end = ends_a[np.where(inside, probe, 0)]
            hit = inside & (ends_b[np.searchsorted(ends_b, end)] == end)
            cut[todo[hit]] = probe[hit]
            turn += 1
            todo = todo[~hit & (high[todo] - low[todo] >= turn)]
        own = cut >= 0
        found.append(cut[own])
        low, high = np.r_[low[own], cut[own] + 1], np.r_[cut[own], high[own]]
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``start[i]``, ``start[i] + 1``, ... for ``length[i]`` steps, one after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


class Aligner:
    """Two tokenizers, and what their tokens look like in each word seen so far.

    ``byte_bpe`` is the JSON of a byte-level BPE tokenizer with the common split
    pattern, ``pieces`` a SentencePiece model without pieces across words.
    """

    def __init__(self, byte_bpe: str, pieces: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        model = json.loads(byte_bpe)["model"]
        printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in printed]
        letter = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
        as_bytes = lambda token: bytes(letter[c] for c in token)
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        by_rank = [*letter, *merges]
        self.id_of_rank = np.array([model["vocab"][t] for t in by_rank], np.int64)
        self.bytes_a = [as_bytes(t) for t in by_rank]
        self.size_a = np.array([len(t) for t in self.bytes_a])
        self.encode_a = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks={t: i for i, t in enumerate(self.bytes_a)}, special_tokens={}).encode_ordinary
        self.model_b = SentencePieceProcessor(model_proto=pieces)
        names = [self.model_b.id_to_piece(i) for i in range(self.model_b.vocab_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the SentencePiece model joins text across words")
        self.bytes_b = [bytes([int(t[1:-1], 16)]) if self.model_b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(names)]
        self.size_b = np.array([len(t) for t in self.bytes_b])
        crossing = {t[i] for t in self.bytes_b for i in range(1, len(t)) if _PLAIN[t[i - 1]]}
        self.marks = np.isin(np.arange(256), [m for m in _MARKS if m not in crossing])
        self.forget()

    def forget(self) -> None:
        self.known, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.groups: list[str] = []
        #: For each word: tokens of either kind, groups and links, and whether its tokens give back its bytes.
        self.counts, self.whole = np.zeros((0, 4), np.int64), np.zeros(0, bool)
        self.first_link, self.links = np.zeros(0, np.int64), np.zeros((0, 2), np.int64)

    @classmethod
    def of_worker(cls, byte_bpe: str, pieces: bytes) -> Aligner:
        """The one that this Python process keeps between tasks."""
        kept = sys.modules.setdefault("shelfwise_worker_state", types.ModuleType("shelfwise_worker_state"))
        if getattr(kept, "aligned_by", None) != (byte_bpe, pieces):
            kept.aligned_by, kept.aligner = (byte_bpe, pieces), cls(byte_bpe, pieces)
        return kept.aligner

    def words(self, buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where both tokenizers surely start afresh: first and last offset of each word, whether it
        continues the one before without a space, and its text's number."""
        n = len(buffer)
        begins = np.zeros(n + 1, bool)
        begins[offsets[:-1]] = begins[n] = True
        inner = ~begins[1:n]
        spaced = np.zeros(n, bool)
        spaced[1 : n - 1] = (buffer[1:-1] == 32) & (buffer[:-2] > 32) & _SOLID[buffer[2:]] & ~begins[1 : n - 1] & ~begins[2:n]
        marked = np.zeros(n, bool)
        marked[1:] = self.marks[buffer[1:]] & _PLAIN[buffer[:-1]] & inner
        start = np.flatnonzero(begins[:n] | spaced | marked)
        text = np.searchsorted(offsets, start, side="right") - 1
        return start + spaced[start], np.r_[start[1:], n], marked[start], text

    def of(self, buffer: np.ndarray, start: np.ndarray, end: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """The slot of each word, learning the new ones."""
        hashes = run_hashes(byte_values(buffer), start, end) ^ joined.astype(np.uint64)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            if len(self.known) and len(self.known) + len(new) > REMEMBERED_WORDS:
                self.forget()
                return self.of(buffer, start, end, joined)
            slots = len(self.groups) + np.arange(len(new))
            text, which = buffer.tobytes(), first[new]
            self._learn([text[a:b] for a, b in zip(start[which].tolist(), end[which].tolist())], joined[which].tolist())
            self.known, self.slot = np.insert(self.known, at[new], distinct[new]), np.insert(self.slot, at[new], slots)
            at = np.searchsorted(self.known, distinct)
        return self.slot[at][inverse]

    def _learn(self, words: list[bytes], joined: list[bool]) -> None:
        texts = [w.decode() for w in words]
        # A word that continues another gets a letter in front for the second tokenizer, whose own piece is then left out.
        found_b = self.model_b.encode(["a" + t if j else t for t, j in zip(texts, joined)], num_threads=1)
        tokens_a, tokens_b, whole = [], [], []
        for word, text, own, b in zip(words, texts, joined, found_b):
            a, b, expected = self.encode_a(text if own else " " + text), b[1:] if own else b, word if own else b" " + word
            whole.append(b"".join([self.bytes_a[i] for i in a]) == expected == b"".join([self.bytes_b[i] for i in b]))
            tokens_a.append(a if whole[-1] else [])
            tokens_b.append(b if whole[-1] else [])
        n_a, n_b = (np.array([len(t) for t in tokens], np.int64) for tokens in (tokens_a, tokens_b))
        a, b = (np.array([i for t in tokens for i in t], np.int64) for tokens in (tokens_a, tokens_b))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        cuts = shared_cuts(ends_a, ends_b)
        b_cuts = np.searchsorted(ends_b, ends_a[cuts])
        a = self.id_of_rank[a]
        names_a, names_b = [str(i) for i in a.tolist()], [str(i) for i in b.tolist()]
        groups, i, k = [], 0, 0
        for j, m in zip((cuts + 1).tolist(), (b_cuts + 1).tolist()):
            groups.append(",".join(names_a[i:j]) + "|" + ",".join(names_b[k:m]))
            i, k = j, m
        closed = np.searchsorted(cuts, np.cumsum(n_a) - 1, side="right")
        n_groups = np.diff(closed, prepend=0)
        self.groups += [";".join(groups[e - n : e]) for e, n in zip(closed.tolist(), n_groups.tolist())]
        # A token is linked with all those of the other kind from the one that holds its first byte to the one that holds its last.
        low = np.searchsorted(ends_b, np.r_[0, ends_a[:-1]][: len(ends_a)], side="right")
        width = np.searchsorted(ends_b, ends_a) - low + 1
        links = np.stack([np.repeat(a, width), b[_ranges(low, width)]], axis=1)
        upto = np.r_[0, np.cumsum(width)][np.cumsum(n_a)]
        n_links = np.diff(upto, prepend=0)
        self.first_link = np.r_[self.first_link, len(self.links) + upto - n_links]
        self.links = np.concatenate([self.links, links])
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, n_links], axis=1)])
        self.whole = np.r_[self.whole, np.array(whole, bool)]


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text's tokens by both tokenizers, in groups that cover the same bytes.

    Both read the text with a space in front. Returns the id; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``; ``groups``, such as ``11,12|7;13|8,9``; and the
    distinct links, pairs of tokens that share a byte, as ``link_a``, ``link_b``
    and ``times``. Null and empty texts, and those that the tokens of either do
    not give back byte for byte, have no tokens. One row for each input row.
    """
    ship_package(docs.sparkSession)
    models = docs.sparkSession.sparkContext.broadcast((byte_bpe, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of_worker(*models.value)
        for batch in batches:
            for row, buffer, offsets in slices(batch.column(1)):
                n = len(offsets) - 1
                start, end, joined, text = aligner.words(buffer, offsets) if len(buffer) else (np.zeros(0, np.int64),) * 4
                slot = aligner.of(buffer, start, end, joined) if len(start) else start
                whole = np.bincount(text[~aligner.whole[slot]], minlength=n) == 0
                slot, text = slot[whole[text]], text[whole[text]]
                counts = [np.bincount(text, aligner.counts[slot, i], n).astype(np.int64) for i in range(4)]
                first = np.searchsorted(text, np.arange(n + 1)).tolist()
                named = [aligner.groups[i] for i in slot.tolist()]
                groups = [";".join(named[a:b]) for a, b in zip(first, first[1:])]
                size = aligner.counts[slot, 3]
                pairs = aligner.links[_ranges(aligner.first_link[slot], size)]
                codes, code = np.unique(pairs[:, 0] << 32 | pairs[:, 1], return_inverse=True)
                keys, times = np.unique(np.repeat(text, size) << 32 | code, return_counts=True)
                at = np.searchsorted(keys >> 32, np.arange(n + 1)).astype(np.int32)
                pair = codes[keys & 0xFFFFFFFF]
                lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(x.astype(np.int32))) for x in (pair >> 32, pair & 0xFFFFFFFF, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), *map(pa.array, counts), pa.array(groups, pa.string()), *lists], names=names)

    names = [id_column, "n_a", "n_b", "n_groups", "n_links", "groups", "link_a", "link_b", "times"]
    kinds = [dict(docs.dtypes)[id_column], *["long"] * 4, "string", *["array<int>"] * 3]
    return docs.select(id_column, text_column).mapInArrow(align, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))


def count_links(aligned: DataFrame) -> DataFrame:
    """How many documents hold each link (``a``, ``b``, ``docs``), and whether no other link of ``a`` is in more (``best``)."""
    pairs = aligned.select(F.explode(F.arrays_zip("link_a", "link_b")).alias("p"))
    counts = pairs.groupBy(F.col("p.link_a").alias("a"), F.col("p.link_b").alias("b")).agg(F.count("*").alias("docs"))
    return counts.join(counts.groupBy("a").agg(F.max("docs").alias("most")), "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _look_up(links, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, docs, best = links.value
    for batch in batches:
        row, a, b, times = batch.columns
        first = np.r_[0, np.cumsum(np.diff(a.offsets.to_numpy()))]
        code = a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy()
        n = times.flatten().to_numpy().astype(np.int64)
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        hit = codes[at] == code
        rest = np.r_[0, np.cumsum(~hit)][first].astype(np.int32)
        sums = [np.r_[0, np.cumsum(np.where(hit, n * x[at], 0))] for x in (best, docs)]
        found = [pa.array(s[first[1:]] - s[first[:-1]]) for s in sums]
        left = [pa.ListArray.from_arrays(pa.array(rest), pa.array(x[~hit])) for x in (code, n)]
        yield pa.RecordBatch.from_arrays([row, *found, *left], names=["row", "n_best", "count_sum", "rest", "rest_times"])


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are their token's most frequent, and ``count_sum``, the documents of all its links added up.

    ``aligned`` must be a stored table with a column ``row`` that tells its rows
    apart, ``counts`` a stored :func:`count_links` of it. Each task gets the
    ``SHARED_LINKS`` most frequent links; documents' rarer links meet their
    counts in a join, in which no link is frequent.
    """
    ship_package(aligned.sparkSession)
    top = counts.orderBy(F.desc("docs"), "a", "b").limit(SHARED_LINKS).toPandas()
    code = top["a"].to_numpy(np.int64) << 32 | top["b"].to_numpy(np.int64)
    order = np.argsort(code)
    table = (np.r_[code[order], -1], np.r_[top["docs"].to_numpy(np.int64)[order], 0], np.r_[top["best"].to_numpy(bool)[order], False])
    shared = aligned.sparkSession.sparkContext.broadcast(table)
    found = aligned.select("row", "link_a", "link_b", "times").mapInArrow(
        partial(_look_up, shared), "row long, n_best long, count_sum long, rest array<long>, rest_times array<long>")
    rare = found.select("row", F.explode(F.arrays_zip("rest", "rest_times")).alias("r")).select(
        "row", F.shiftright("r.rest", 32).cast("int").alias("a"), F.col("r.rest").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), F.col("r.rest_times").alias("n"))
    rare = rare.join(counts.hint("merge"), ["a", "b"]).select("row", (F.col("n") * F.col("best").cast("long")).alias("n_best"), (F.col("n") * F.col("docs")).alias("count_sum"))
    sums = found.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums.hint("merge"), "row")
