"""Packing: token ids against the tokenizer on whole texts, and sequences without gaps or loss."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.packing import best_two_fit, pack_documents


def vocabulary():
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


def check_bins(lengths, capacity, bins, offsets):
    held = defaultdict(list)
    for size, b, o in zip(lengths, bins, offsets):
        held[int(b)].append((int(o), int(size)))
    for pieces in held.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= capacity
    return len(held)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_bins_hold_everything_once(lengths):
    n = check_bins(lengths, 30, *best_two_fit(np.array(lengths, np.int64), 30))
    assert n <= 11 / 9 * -(-sum(lengths) // 30) + 1 + sum(x > 15 for x in lengths)


def test_bins_are_nearly_full():
    lengths = np.random.default_rng(1).integers(1, 2049, 5000)
    n = check_bins(lengths, 2048, *best_two_fit(lengths, 2048))
    assert n <= 1.02 * lengths.sum() / 2048 + 1


def test_ids_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = ["It's 3.50, isn't it?! Don't...", None, "", "  ", "Ünïcode é,é; Ça, é. T̈X ΑΣ. ΣΑΣ, 'S 't. x'll,'re", "a b c, \x00d", "WORD word, Word " * 2000, "日本語。テスト、42"]
    texts += ["It's 3.50, isn't it?! Don't..."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, piece string")
    rows = pack_documents(docs, vocabulary(), 512, with_ids=True).collect()
    whole = Tokenizer.from_str(vocabulary())
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert [x for r in own for x in r.ids] == ids
        assert [r.start for r in own] == list(range(0, len(ids), 512))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in own)
    check_bins([r.length for r in rows], 512, [r.sequence_id for r in rows], [r.offset for r in rows])
    assert pack_documents(docs.limit(0), vocabulary()).count() == 0
