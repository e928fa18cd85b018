"""Near-duplicate documents: MinHash finds candidates, full shingle sets decide.

Texts with equal shingle sets are folded into one node first. Nodes whose
signatures agree on a band are candidates; connected candidates form a family,
and each family is compared on its full sets where its texts are brought
together. A comparison starts with the member closest to all others and stops
once every member outside the largest component has been held against the whole
family, so links are found without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.frames import fresh_name
from shelfwise.llm.words import Words, mix, run_hashes, slices
from shelfwise.session import ensure_checkpoint_dir, ship_package

SHINGLE_WORDS = 5
#: 36 bands of 7 minima miss a pair of similarity 0.8 once in 4,800 times, and one of 0.85 once in a million.
BANDS, ROWS = 36, 7
#: Shingles that one comparison holds; larger families are compared in pairs of blocks.
BLOCK_SHINGLES = 4_000_000
SORTED_TEXTS = 1 << 11


def shingle_sets(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of some texts, one text after the other, and where each text's begin."""
    words = Words(buffer, offsets, lower=True)
    stop = np.repeat(words.first[1:], words.counts)
    at = np.flatnonzero((stop - np.arange(len(words)) >= SHINGLE_WORDS) | (words.place() == 0))
    full = run_hashes(words.hashes(), at, np.minimum(at + SHINGLE_WORDS, stop[at]))
    doc = words.text_of_word()[at]
    # A shingle is the upper 53 bits of its hash; the other 11 number the texts that are sorted at once.
    both = ((doc % SORTED_TEXTS).astype(np.uint64) << np.uint64(53)) | (full >> np.uint64(11))
    for some in np.split(both, np.searchsorted(doc, np.arange(SORTED_TEXTS, len(words.counts), SORTED_TEXTS))):
        some.sort()
    new = np.r_[True, (both[1:] != both[:-1]) | (doc[1:] != doc[:-1])][: len(both)]
    return both[new] & np.uint64((1 << 53) - 1), np.searchsorted(doc[new], np.arange(len(words.counts) + 1))


def band_keys(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One key for each text (none may be empty) and band."""
    short = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    draws = np.random.default_rng(20).integers(0, 2**32, (BANDS, ROWS, 3), dtype=np.uint64)
    keys = np.zeros((len(begin) - 1, BANDS), np.uint64)
    for band in range(BANDS):
        for a, b, c in draws[band]:
            least = np.minimum.reduceat(short * np.uint32(a | np.uint64(1)) + np.uint32(b), begin[:-1])
            keys[:, band] = keys[:, band] * np.uint64(0x9E3779B97F4A7C15) + mix(least.astype(np.uint64) + (c << np.uint64(32)))
        keys[:, band] = mix(keys[:, band] + np.uint64(band))
    return keys


def link_family(shingles: np.ndarray, begin: np.ndarray, percent: int) -> np.ndarray:
    """For each non-empty set, the smallest index among the sets it is linked with, directly or through others."""
    label = np.arange(len(begin) - 1)
    _, item, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    size = np.diff(begin)
    shared = np.add.reduceat(seen[item] > 1, begin[:-1], dtype=np.int64)
    open_ = 100 * shared >= percent * size
    closeness = np.add.reduceat(seen[item], begin[:-1], dtype=np.int64) / size
    mark = np.zeros(len(seen), bool)
    rank = np.argsort(np.argsort(-closeness, kind="stable"))
    waiting = open_.copy()
    while True:
        largest = np.bincount(label[open_], minlength=1).argmax()
        left = np.flatnonzero(waiting & (label != largest))
        if not len(left):
            break
        one = left[rank[left].argmin()]
        waiting[one] = False
        own = item[begin[one] : begin[one + 1]]
        mark[own] = True
        both = np.add.reduceat(mark[item], begin[:-1], dtype=np.int64)
        mark[own] = False
        near = np.unique(label[100 * both >= percent * (size + size[one] - both)])
        label[np.isin(label, near)] = near[0]
    return label


def near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Shingles are runs of five words with A-Z lower-cased; a shorter text is one
    shingle. Returns for each row of ``docs`` its id as ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``
    (whether that is its own). Null and blank texts have no shingles and stand
    alone. Rows that repeat an id are judged each by its own text; a null id
    counts as larger than all others.
    """
    return _judged(docs, percent, id_column, text_column).drop("row", "first")


def _judged(docs: DataFrame, percent: int, id_column: str, text_column: str) -> DataFrame:
    """The result of :func:`near_duplicates` with a hash of each row's id and text, ``row``, and that of its group's first row."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    keyed = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, buffer, offsets in slices(batch.column(2)):
                shingles, begin = shingle_sets(buffer, offsets)
                size = np.diff(begin)
                some = np.flatnonzero(size)
                heads = np.r_[begin[:-1][some], len(shingles)]
                sums, keys = np.zeros((2, len(size)), np.uint64), np.zeros((len(size), BANDS), np.uint64)
                if len(some):
                    sums[0, some] = np.add.reduceat(mix(shingles + np.uint64(1)), heads[:-1])
                    sums[1, some] = np.add.reduceat(mix(shingles + np.uint64(1 << 60)), heads[:-1])
                    keys[some] = band_keys(shingles, heads)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(size)), batch.column(1).slice(row, len(size)), pa.array(size.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums), bands],
                    names=["row", "id", "n", "set1", "set2", "bands"])

    signed = keyed.mapInArrow(sign, "row long, id long, n long, set1 long, set2 long, bands array<long>").checkpoint()
    alike = ["n", "set1", "set2"]
    nodes = (signed.where("n > 0").groupBy(*alike)
             .agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"), F.any_value("bands").alias("bands"))
             .select(*alike, "first.id", "first.row", "bands"))
    banded = nodes.select("row", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("row").alias("least"), F.max("row").alias("most")).where("least < most")
    families = connected_components(banded.join(shared, "band").select("row", "least"))

    sized = families.join(nodes.select(F.col("row").alias("node"), "n"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("k"))
    block = F.pmod(F.xxhash64("node"), F.col("k")).cast("int")
    placed = sized.join(blocks, "component").select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("k") - 1),
        lambda other: F.struct("component", F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))).alias("family"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        family = None
        for batch in batches:
            ids = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a and ids[a] != family:
                    yield from linked(held)
                    held, family = [], ids[a]
                held.append((batch.column(3).slice(a, b - a), batch.column(4).slice(a, b - a)))
        yield from linked(held)

    def linked(held: list) -> Iterator[pa.RecordBatch]:
        if sum(len(rows) for rows, _ in held) < 2:
            return
        rows, first = np.unique(np.concatenate([r.to_numpy() for r, _ in held]), return_index=True)
        parts, sizes = [], []
        for _, texts in held:
            for _, buffer, offsets in slices(texts):
                shingles, begin = shingle_sets(buffer, offsets)
                parts.extend(np.split(shingles, begin[1:-1]))
        parts = [parts[i] for i in first]
        sizes = np.array([len(p) for p in parts])
        label = link_family(np.concatenate(parts), np.r_[0, np.cumsum(sizes)], percent)
        own = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays([pa.array(rows[own]), pa.array(rows[label[own]])], names=["a", "b"])

    links = (placed.join(keyed, placed["node"] == keyed["row"]).select("family.*", "row", "text")
             .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
             .mapInArrow(compare, "a long, b long"))
    groups = connected_components(links)
    rooted = nodes.join(groups, nodes["row"] == groups["node"], "left").select(*alike, "id", "row", F.coalesce("component", "row").alias("root"))
    least = rooted.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("least"))
    found = rooted.join(least, "root").select(*alike, F.col("least.id").alias("component_id"), F.col("least.row").alias("first"))
    return (signed.join(found, alike, "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"), "row", "first")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest id.

    Rows are judged by id and text, so those that share an id, or have none, all
    stay unless their texts are alike. Null and blank texts resemble nothing and stay.
    """
    row = fresh_name(docs, "row")
    filled = F.coalesce(F.col(text_column), F.lit("")).rlike(r"[^ \t-\r]")
    stay = _judged(docs, percent, id_column, text_column).where("row = first").select(F.col("row").alias(row)).distinct()
    first = docs.where(filled).withColumn(row, F.xxhash64(id_column, text_column)).join(stay, row).dropDuplicates([row]).drop(row)
    return first.union(docs.where(~filled))
