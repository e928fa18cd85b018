"""Aligned tokens against whole texts encoded by the tokenizers' own libraries."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import token_alignment
from shelfwise.llm.jobs import read_pieces, read_tokenizer
from shelfwise.llm.token_alignment import Aligner, align_tokens, count_links, score_links, shared_cuts

#: Made-up texts with white space, marks, scripts and special strings that tokenizers treat in their own ways.
ODD = ["", "a", " ", "  a  b ", "x.y, z!", "é. è q　w  ", "<|endoftext|> hi <s>", "a▁b", "\ta\n b", "don't it's 3.5, 1,000", " x", "日本語 テスト", "😀😀 a", "I'll.  ok", ".a .b", "a ,b"]


@pytest.fixture(scope="module")
def models():
    return read_tokenizer(name="byte_bpe_50k.json"), read_pieces()


def whole_text(models, texts):
    """Groups and links of each text, from both libraries' tokens of the text as a whole."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second, own = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1]), Aligner(*models)
    first.encode_special_tokens = True
    bytes_of = dict(zip(own.id_of_rank.tolist(), own.bytes_a))
    for text in texts:
        spaced = (" " + (text or "")).encode()
        sides = [[(i, bytes_of[i]) for i in first.encode(spaced.decode(), add_special_tokens=False).ids], [(i, own.bytes_b[i]) for i in second.encode(text or "")]]
        if not text or any(b"".join(b for _, b in side) != spaced for side in sides):
            yield [], []
            continue
        spans = []
        for side in sides:
            ends = np.cumsum([len(b) for _, b in side]).tolist()
            spans.append([(i, end - len(b), end) for (i, b), end in zip(side, ends)])
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        yield groups, [(a, b) for a, low, high in spans[0] for b, start, end in spans[1] if start < high and low < end]


def test_equals_whole_texts(spark, data_root, models, monkeypatch):
    # With few shared links, most counts come from the join.
    monkeypatch.setattr(token_alignment, "SHARED_LINKS", 50)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("length(text) < 1500").select("text").limit(60).collect()
    texts = [*ODD, None, *(r.text for r in docs), docs[0].text]
    table = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "number long, text string").repartition(3)
    stored = align_tokens(table, *models, id_column="number").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    got = Counter(tuple(r) for r in score_links(stored, count_links(stored).checkpoint()).select("number", "n_groups", "n_links", "n_best", "count_sum", "groups").collect())
    found = list(whole_text(models, texts))
    held = Counter(pair for _, links in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    assert got == Counter((i // 2, len(groups), len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links), ";".join(groups))
                          for i, (groups, links) in enumerate(found))


def test_shared_cuts():
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 50, 400):
        for _ in range(20):
            a, b = (np.unique(np.r_[rng.integers(1, 3 * size + 1, size), 3 * size + 1]) for _ in range(2))
            assert a[shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()
    assert shared_cuts(np.zeros(0), np.zeros(0)).tolist() == []


def test_empty_table(spark, models):
    stored = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *models).withColumn("row", F.monotonically_increasing_id())
    assert score_links(stored, count_links(stored)).count() == 0
