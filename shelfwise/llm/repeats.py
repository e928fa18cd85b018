"""Finding text that documents repeat, whatever its place in them.

The search has three steps, each an ordinary grouped exchange:

1. every document names some short runs of words (its anchors); runs with the
   same hash meet in one group, which reports the anchors that are repeated;
2. around each repeated anchor the document extends left and right: it hashes
   every window of the wanted width that holds the anchor, and equal windows
   meet again, so that each window learns whether it occurs earlier;
3. the words under windows that occur earlier are marked in their document,
   with the document that had the window first.

"Earlier" means in a document with a smaller ``doc_id``, or further up in the
same document. Only hashes and positions travel in steps 1 and 2, packed as one
row for each pair of task batch and group. A run that many documents share is
settled inside each batch first and then sends a single entry, so no group
grows with the number of copies. What that entry learns about the first
occurrence holds for the copies settled with it, which refer to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfwise.llm.frames import fresh_name, group_count
from shelfwise.llm.words import Words, runs, slices
from shelfwise.session import ship_package

ANCHOR_WORDS = 10
#: Anchors that a task packs at once, which bounds its memory.
SENT_TOGETHER = 1_000_000

_CHUNK = "part int, settled boolean, keys binary, docs binary, counts binary, gaps binary, codes binary, origins binary, shifts binary"
_CHUNK_ARROW = pa.schema(
    [("part", pa.int32()), ("settled", pa.bool_())]
    + [(name, pa.binary()) for name in ("keys", "docs", "counts", "gaps", "codes", "origins", "shifts")]
)

#: From the hashes of a slice's anchor-length runs, their first words and the words: which to send, and which are index entries.
Anchors = Callable[[np.ndarray, np.ndarray, Words], tuple[np.ndarray, np.ndarray]]


def _planes(values: np.ndarray) -> bytes:
    """The values compressed, all first bytes first: high bytes are mostly zero and take little room."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _values(data: bytes, kind) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class Entries:
    """Positions in documents with a code each: parallel arrays, with documents by index.

    ``origin`` is the document that had the window first. With ``shift`` it is
    the key of the document whose entry stands for this one, that many places on.
    """

    def __init__(self, keys, docs, doc, place, code, origin=None, shift=None):
        self.keys, self.docs = keys, docs
        self.doc, self.place, self.code = doc, place, code
        self.origin, self.shift = origin, shift

    def chunks(self, part: np.ndarray, settled: bool, chosen: np.ndarray) -> list[dict]:
        """The chosen entries as one row for each part."""
        order = chosen[np.lexsort((self.place[chosen], self.doc[chosen], part[chosen]))]
        if not len(order):
            return []
        part, doc = part[order], self.doc[order]
        cuts = np.flatnonzero(np.diff(part)) + 1
        rows = []
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(order)]):
            heads = np.r_[0, np.flatnonzero(np.diff(doc[a:b])) + 1]
            own = doc[a:b][heads]
            gaps = np.diff(self.place[order[a:b]], prepend=0)
            gaps[heads] = self.place[order[a:b]][heads]
            rows.append({
                "part": int(part[a]), "settled": settled,
                "keys": self.keys[own].tobytes(), "docs": _planes(self.docs[own]),
                "counts": _planes(np.diff(np.r_[heads, b - a]).astype(np.uint32)),
                "gaps": _planes(gaps.astype(np.uint32)),
                "codes": b"" if settled else _planes(self.code[order[a:b]]),
                "origins": b"" if self.origin is None or not len(self.origin) else _planes(self.origin[order[a:b]]),
                "shifts": b"" if self.shift is None or not len(self.shift) else _planes(self.shift[order[a:b]]),
            })
        return rows

    @classmethod
    def read(cls, rows: list[dict], code_kind=None) -> Entries:
        """The entries of some chunk rows; one document may be listed once for each row."""
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        counts = join([_values(r["counts"], np.uint32) for r in rows], np.uint32).astype(np.int64)
        place = np.cumsum(join([_values(r["gaps"], np.uint32) for r in rows], np.int64))
        place -= np.repeat(np.r_[0, place][np.cumsum(counts) - counts], counts)
        return cls(
            join([np.frombuffer(r["keys"], np.int64) for r in rows], np.int64),
            join([_values(r["docs"], np.int64) for r in rows], np.int64),
            np.repeat(np.arange(len(counts)), counts),
            place,
            join([_values(r["codes"], code_kind) for r in rows], code_kind) if code_kind else None,
            join([_values(r["origins"], np.int64) for r in rows if r["origins"]], np.int64),
            join([_values(r["shifts"], np.int64) for r in rows if r["shifts"]], np.int64),
        )


def _table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=_CHUNK_ARROW)


def _repeated(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share their run with another one, where one of them is an index entry; and one index entry for each such run.

    The lowest bit of a code tells whether the entry belongs to the index.
    """
    order = np.argsort(code)[::-1]
    run = code[order] >> 1
    head = np.r_[True, run[1:] != run[:-1]][: len(run)]
    group = np.cumsum(head) - 1
    starts = np.flatnonzero(head)
    good = (np.diff(np.r_[starts, len(run)]) > 1) & ((code[order[starts]] & 1) == 1)
    return order[good[group]], order[starts[good]]


def _later(e: Entries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries whose window occurs earlier, the first occurrence of each one's window, and all first occurrences."""
    order = np.lexsort((e.place, e.docs[e.doc], e.code))
    code, place, doc = e.code[order], e.place[order], e.docs[e.doc[order]]
    head = np.r_[True, code[1:] != code[:-1]][: len(code)]
    first = np.flatnonzero(head)[np.cumsum(head) - 1] if len(code) else np.zeros(0, np.int64)
    later = (place != place[first]) | (doc != doc[first])
    return order[later], order[first[later]], order[head]


def repeated_windows(docs: DataFrame, width: int, anchors: Anchors, id_column: str = "doc_id",
                     text_column: str = "text", cut: bool = True) -> DataFrame:
    """``docs`` without the words under a window of ``width`` words that occurs earlier.

    ``anchors`` picks the runs of ``ANCHOR_WORDS`` words through which repeats
    are found; any two equal windows must share one that it sends on both sides
    and that is an index entry on one. Returns all columns of ``docs`` with the
    text as it is left, ``n_words``, ``n_removed`` and ``removed``: for each
    stretch its first word, its length and the document it occurred in first.
    Where the windows begin to come from another document, so does a stretch.
    Columns of these names are replaced. With ``cut`` the kept text stays as it
    was written; otherwise its words are joined by one space.

    Null and empty texts have no words. Rows with equal id and text get equal
    results. Rows with a null id count as the smallest id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = group_count(spark)
    docs = docs.drop("n_words", "n_removed", "removed")
    key, part = fresh_name(docs, "key"), fresh_name(docs, "part")
    keyed = docs.withColumn(key, F.xxhash64(id_column, text_column)).withColumn(part, F.pmod(key, F.lit(parts)).cast("int"))
    identifier = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))

    def home(keys: np.ndarray) -> np.ndarray:
        return np.mod(keys, parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found, size = [], 0
            for row, buffer, offsets in slices(batch.column(2)):
                words = Words(buffer, offsets)
                hashes, at = runs(words.hashes(), words, ANCHOR_WORDS)
                chosen, index = anchors(hashes, at, words)
                at = at[chosen]
                found.append((row + words.text_of_word()[at], words.place()[at], (hashes[chosen] << np.uint64(1)) | index.astype(np.uint64)))
                size += len(at)
                if size >= SENT_TOGETHER:
                    yield from packed(keys, ids, found)
                    found, size = [], 0
            if found:
                yield from packed(keys, ids, found)

    def packed(keys: np.ndarray, ids: np.ndarray, found: list) -> list[pa.RecordBatch]:
        doc, place, code = (np.concatenate(x) for x in zip(*found))
        group = ((code >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
        e = Entries(keys, ids, doc, place, code.astype(np.uint32))
        hits, kept = _repeated(code)
        alone = np.ones(len(code), bool)
        alone[hits] = False
        alone[kept] = True
        return _table(e.chunks(home(keys)[doc], True, hits) + e.chunks(group, False, np.flatnonzero(alone))).to_batches()

    def meet(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        e = Entries.read([r for r in rows if not r["settled"]], np.uint32)
        hits, _ = _repeated(e.code)
        return _table([r for r in rows if r["settled"]] + e.chunks(home(e.keys)[e.doc], True, hits))

    def extend(left: pa.Table, right: pa.Table) -> pa.Table:
        hits = Entries.read(right.to_pylist())
        if not len(hits.doc):
            return _table([])
        out = []
        own, rows = np.unique(left[key].to_numpy(), return_index=True)
        left = left.take(rows)
        docs_of = left[id_column].cast(pa.int64()).fill_null(-(1 << 63)).to_numpy()
        row_of_hit = np.searchsorted(own, hits.keys)[hits.doc]
        order = np.argsort(row_of_hit, kind="stable")
        row_of_hit, place_of_hit = row_of_hit[order], hits.place[order]
        found = []
        for row, buffer, offsets in slices(left[text_column]):
            words = Words(buffer, offsets)
            a, b = np.searchsorted(row_of_hit, [row, row + len(words.counts)])
            at = words.first[row_of_hit[a:b] - row] + place_of_hit[a:b]
            near = np.zeros(len(words) + 1, np.int64)
            np.add.at(near, np.maximum(at - (width - ANCHOR_WORDS), words.first[row_of_hit[a:b] - row]), 1)
            np.add.at(near, at + 1, -1)
            hashes, starts = runs(words.hashes(), words, width)
            held = np.cumsum(near)[starts] > 0
            starts = starts[held]
            found.append((row + words.text_of_word()[starts], words.place()[starts], hashes[held]))
        doc, place, code = (np.concatenate(x) for x in zip(*found))
        e = Entries(own, docs_of, doc, place, code)
        later, source, first = _later(e)
        e.origin, e.shift = np.zeros((2, len(doc)), np.int64)
        e.origin[later], e.shift[later] = own[doc[source]], place[source] - place[later]
        out += e.chunks(home(own)[doc], True, later)
        e.origin = e.shift = None
        return _table(out + e.chunks(((code >> np.uint64(20)) % np.uint64(parts)).astype(np.int64), False, first))

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        e = Entries.read([r for r in rows if not r["settled"]], np.uint64)
        later, source, _ = _later(e)
        e.origin, e.shift = np.zeros(len(e.doc), np.int64), None
        e.origin[later] = e.docs[e.doc[source]]
        return _table([r for r in rows if r["settled"]] + e.chunks(home(e.keys)[e.doc], True, later))

    kept_columns = docs.columns

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = right.to_pylist()
        own, some, row_key = np.unique(left[key].to_numpy(), return_index=True, return_inverse=True)
        docs_of = left[id_column].cast(pa.int64()).fill_null(-(1 << 63)).to_numpy()[some]
        e = Entries.read([r for r in rows if not r["shifts"]])
        window = (np.searchsorted(own, e.keys)[e.doc] << 32) | e.place
        order = np.argsort(window)
        window, origin = window[order], e.origin[order]
        e = Entries.read([r for r in rows if r["shifts"]])
        source = np.searchsorted(own, e.origin)
        stands = (source << 32) | (e.place + e.shift)
        told = np.searchsorted(window, stands)
        known = np.r_[window, -1][told] == stands
        origin = np.r_[origin, np.where(known, np.r_[origin, 0][told], docs_of[source])]
        window = np.r_[window, (np.searchsorted(own, e.keys)[e.doc] << 32) | e.place]
        order = np.argsort(window)
        window_key, place, origin = window[order] >> 32, window[order] & 0xFFFFFFFF, origin[order]
        pieces = []
        for row, buffer, offsets in slices(left[text_column]):
            words = Words(buffer, offsets)
            keys = row_key[row : row + len(words.counts)]
            a, b = np.searchsorted(window_key, keys), np.searchsorted(window_key, keys, side="right")
            mine = np.repeat(a - np.r_[0, np.cumsum(b - a)[:-1]], b - a) + np.arange((b - a).sum())
            at = np.repeat(words.first[:-1], b - a) + place[mine]
            pieces.append(_without(words, at, origin[mine], width, cut))
        text, n_words, n_removed, removed = (pa.chunked_array(x) for x in zip(*pieces))
        text = pa.compute.if_else(left[text_column].is_valid(), text, pa.scalar(None, pa.string()))
        columns = [text if name == text_column else left[name] for name in kept_columns]
        return pa.table([*columns, n_words, n_removed, removed], names=[*kept_columns, "n_words", "n_removed", "removed"])

    narrow = keyed.select(key, identifier.alias("id"), text_column)
    hits = narrow.mapInArrow(send, _CHUNK).groupBy("part").applyInArrow(meet, _CHUNK)
    by_part = keyed.groupBy(part)
    windows = by_part.cogroup(hits.groupBy("part")).applyInArrow(extend, _CHUNK)
    later = windows.groupBy("part").applyInArrow(compare, _CHUNK)
    stretch = StructType([StructField(name, LongType()) for name in ("start", "length", "first_doc_id")])
    fields = [StructField(f.name, StringType() if f.name == text_column else f.dataType) for f in docs.schema]
    schema = StructType([*fields, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("removed", ArrayType(stretch))])
    return by_part.cogroup(later.groupBy("part")).applyInArrow(finish, schema)


def _without(words: Words, at: np.ndarray, origin: np.ndarray, width: int, cut: bool):
    """The texts without the words under the windows that start at ``at``, and what was removed."""
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + width, -1)
    gone = np.cumsum(cover)[:-1] > 0
    source, window = np.zeros((2, len(words)), np.int64)
    source[at], window[at] = origin, at
    source = source[np.maximum.accumulate(window)]
    total = np.r_[0, np.cumsum(gone)]
    n_removed = total[words.first[1:]] - total[words.first[:-1]]
    buffer, kept = words.buffer, np.flatnonzero(~gone)
    edge = np.zeros(len(buffer) + 2, np.int8)
    if cut:
        doc = words.text_of_word()
        last = np.zeros(len(words), bool)
        last[words.first[1:][words.counts > 0] - 1] = True
        following = np.r_[words.starts[1:], len(buffer)][: len(words)]
        stop = np.where(last, words.offsets[doc + 1], following)
        edge[words.starts[gone]] += 1
        np.subtract.at(edge, stop[gone], 1)
        keep = np.cumsum(edge[: len(buffer)], dtype=np.int8) == 0
    else:
        buffer = buffer.copy()
        doc = words.text_of_word()[kept]
        last = np.r_[doc[1:] != doc[:-1], True][: len(doc)]
        buffer[words.ends[kept[~last]]] = 32
        stop = words.ends[kept] + ~last
        edge[words.starts[kept]] += 1
        np.subtract.at(edge, stop, 1)
        keep = np.cumsum(edge[: len(buffer)], dtype=np.int8) > 0
    size = np.r_[0, np.cumsum(keep)]
    text = pa.Array.from_buffers(pa.large_string(), len(words.counts), [None, pa.py_buffer(size[words.offsets].astype(np.int64)), pa.py_buffer(buffer[keep].tobytes())])
    doc = words.text_of_word()
    joined = np.zeros(len(words), bool)
    joined[1:] = gone[:-1] & (doc[1:] == doc[:-1]) & (source[1:] == source[:-1])
    heads = np.flatnonzero(gone & ~joined)
    ends = np.flatnonzero(gone & ~np.r_[joined[1:] & gone[1:], False][: len(words)]) + 1
    per_doc = np.searchsorted(heads, words.first).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(words.place()[heads]), pa.array(ends - heads), pa.array(source[heads])], names=["start", "length", "first_doc_id"])
    return text.cast(pa.string()), pa.array(words.counts.astype(np.int64)), pa.array(n_removed), pa.ListArray.from_arrays(pa.array(per_doc), spans)
