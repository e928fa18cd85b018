"""Packing tokenised documents into sequences of a fixed length, by best-two-fit.

Documents longer than a sequence are cut; all others stay whole. A sequence is
filled greedily with the longest pieces that fit. If a gap is left, its smallest
piece makes room for the two unpacked pieces that fill the wider gap best.
"""

from __future__ import annotations

import sys
import types
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import Words, slices
from shelfwise.session import ship_package

#: Pieces are packed in groups that hold about so many documents, each group by one task.
DOCS_PER_GROUP = 8_192
#: Distinct words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Words tokenized at once; a tokenizer holds about a kilobyte for each.
TOKENIZED_TOGETHER = 8_192


class WordIds:
    """Token ids by word, for tokenizers that never join text across white space.

    Every distinct word is tokenized once and found by its hash afterwards.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    @classmethod
    def of_worker(cls, tokenizer_json: str) -> WordIds:
        """The one that this Python process keeps between tasks."""
        kept = sys.modules.setdefault("shelfwise_worker_state", types.ModuleType("shelfwise_worker_state"))
        if getattr(kept, "tokenizer_json", None) != tokenizer_json:
            kept.tokenizer_json, kept.word_ids = tokenizer_json, cls(tokenizer_json)
        return kept.word_ids

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each word has."""
        distinct, first, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            if len(self.known) + len(new) > REMEMBERED_WORDS and len(self.known):
                self.forget()
                return self.of(words)
            text = words.buffer.tobytes()
            spans = [text[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())]
            found = [np.array(e.ids, np.uint32) for i in range(0, len(spans), TOKENIZED_TOGETHER)
                     for e in self.tokenizer.encode_batch_fast(spans[i : i + TOKENIZED_TOGETHER], add_special_tokens=False)]
            length = np.array([len(x) for x in found], np.int64)
            start = len(self.ids) + np.r_[0, np.cumsum(length)[:-1]]
            self.ids = np.concatenate([self.ids, *found])
            place = at[new]
            self.known = np.insert(self.known, place, distinct[new])
            self.start, self.length = np.insert(self.start, place, start), np.insert(self.length, place, length)
            at = np.searchsorted(self.known, distinct)
        at = at[inverse]
        length = self.length[at]
        ids = self.ids[np.repeat(self.start[at] - np.r_[0, np.cumsum(length)[:-1]][: len(length)], length) + np.arange(length.sum())]
        return ids, length


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0, with_ids: bool = False,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Only the last piece may be shorter. Returns ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` (over little-endian 32-bit ids) and, on request,
    ``ids``. Null and empty texts are ``end_id`` alone. Words are tokenized one
    by one, so the tokenizer must split at ASCII white space.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds.of_worker(shared.value)
        for batch in batches:
            for row, buffer, offsets in slices(batch.column(1)):
                words = Words(buffer, offsets, split_marks=True)
                ids, length = word_ids.of(words)
                ends = np.r_[0, np.cumsum(length)][words.first]
                size = np.diff(ends) + 1
                closed = np.full(len(ids) + len(size), end_id, "<u4")
                closed[np.arange(len(ids)) + np.repeat(np.arange(len(size)), size - 1)] = ids
                pieces = -(-size // capacity)
                doc = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, size[doc] - start)
                data = memoryview(closed).cast("B")
                begin = 4 * ((np.cumsum(size) - size)[doc] + start)
                crc = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), (begin + 4 * length).tolist())]
                columns = [batch.column(0).take(pa.array(row + doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)].astype(np.int32)), pa.array(closed.view(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(tokenize, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its place there; lengths are from 1 to ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    edges = np.searchsorted(lengths[order], np.arange(capacity + 2))
    left = np.diff(edges).tolist()
    stock = sum(1 << size for size, n in enumerate(left) if n)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(size: int) -> None:
        nonlocal stock
        left[size] -= 1
        if not left[size]:
            stock ^= 1 << size

    def give_back(size: int) -> None:
        nonlocal stock
        left[size] += 1
        stock |= 1 << size

    def longest(room: int) -> int:
        return (stock & ((2 << room) - 1)).bit_length() - 1 if room > 0 else -1

    number = 0
    while stock:
        held, room = [], capacity
        while (size := longest(room)) > 0:
            take(size)
            held.append(size)
            room -= size
        if room and stock and len(held) > 1:
            wide = room + held[-1]
            best = (held[-1], 0, 0)
            one = longest(wide - 1)
            while 2 * one > best[0] and one > 0:
                take(one)
                two = longest(min(one, wide - one))
                give_back(one)
                if two > 0 and one + two > best[0]:
                    best = (one + two, one, two)
                    if one + two == wide:
                        break
                one = longest(one - 1)
            if best[1]:
                give_back(held.pop())
                take(best[1])
                take(best[2])
                held += best[1:]
        offset = 0
        for size in held:
            edges[size + 1] -= 1
            own = order[edges[size + 1]]
            bins[own], offsets[own] = number, offset
            offset += size
        number += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, groups: int, capacity: int) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length`` and any other columns) with ``sequence_id`` and ``offset``."""
    ship_package(pieces.sparkSession)

    def pack(table: pa.Table) -> pa.Table:
        bins, offsets = best_two_fit(table["length"].to_numpy(), capacity)
        group = table["pack_group"][0].as_py()
        return table.drop_columns(["pack_group"]).append_column("sequence_id", pa.array((group << 32) + bins)).append_column("offset", pa.array(offsets))

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    fields = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInArrow(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents, tokenized and packed into sequences of at most ``capacity`` ids.

    Returns the pieces of :func:`tokenize_pieces` with the sequence each is in
    and its offset there. Sequences have no gaps; their ids are unique but not
    consecutive.
    """
    groups = max(1, -(-docs.count() // DOCS_PER_GROUP))
    return pack_pieces(tokenize_pieces(docs, tokenizer_json, capacity, end_id, with_ids, id_column, text_column), groups, capacity)
