"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import fingerprints
from shelfwise.llm.block_dedup import remove_repeated_substrings
from shelfwise.llm.html_text import extract_main_text
from shelfwise.llm.language import fit_languages, held_out
from shelfwise.llm.mixing import count_words, draw_mix
from shelfwise.llm.near_dups import near_duplicates
from shelfwise.llm.neighbours import with_next
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.search import quantise, top_k
from shelfwise.llm.sharding import shuffle_into_shards
from shelfwise.llm.suffix_dedup import remove_repeated_passages
from shelfwise.llm.token_alignment import align_tokens, count_links, score_links
from shelfwise.llm.toxicity import score_toxicity
from shelfwise.plans.store import materialize
from shelfwise.session import fresh_key, work_path
from shelfwise.sources.tables import read_table

#: Words in a block of the mix: the error of a source's share is half of this at most.
MIX_BLOCK_WORDS = 64


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's JSON, from ``folder`` or else from the folder in the environment variable TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A SentencePiece model, found like :func:`read_tokenizer`."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that occur earlier: one row each, with the document that had it first.

    ``start`` and ``length`` count words of the document ``doc_id``. A passage put
    together from several documents has a row for each part, from where the next one's begins.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = remove_repeated_passages(docs).select("doc_id", F.explode("removed").alias("passage"))
    return found.select("doc_id", "passage.first_doc_id", "passage.start", "passage.length")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 40 shards of equal row counts, with each one's size, checksum and place."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs, 40).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint against those of an edited copy and of the next document.

    The edit replaces the second half of the text with the beginning of the next document.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("vector", fingerprints.fingerprint(F.col("text")))
    pairs = with_next(docs, "doc_id", {"text": "next_text", "vector": "next_vector"})
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    pairs = pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "vector", "next_vector")
    pairs = pairs.withColumn("edited_vector", fingerprints.fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("vector")).alias("fingerprint"), fingerprints.as_text(F.col("edited_vector")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        fingerprints.likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product of quantised embeddings, for every fiftieth vector id."""
    table = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return top_k(table, table.where("vec_id % 50 = 0"), 5)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by target weight takes."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    rows = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return draw_mix(rows, MIX_BLOCK_WORDS).select("doc_id", "size", "source_size", "target", "taken")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the windows of 20 words that occur earlier: counts, and a hash of what is kept."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return remove_repeated_substrings(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 2048 ids: where each piece lies."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return pack_documents(docs, read_tokenizer()).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, from a classifier that never saw the labels of the held-out fifth."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    return score_toxicity(docs, labels).select("doc_id", "held_out", "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]), percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that saw two thirds of their labels; the others are held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "lang", "text"])
    model = fit_languages(docs.where(~held_out()))
    return model.identify(docs.select("doc_id", held_out().alias("held_out"), "text")).select("doc_id", "held_out", "lang_pred", "score", "languages")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fall together in each document, and how common its token pairs are in all.

    ``n_best`` counts links that no other link of the same first token surpasses
    in documents; ``count_sum`` adds up the documents that hold each link.
    """
    aligned = align_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_tokenizer(name="byte_bpe_50k.json"), read_pieces())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    folder = work_path(spark, "aligned_tokens", fresh_key())
    kept = aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
    stored = materialize(kept, f"{folder}/documents")
    counts = materialize(count_links(stored), f"{folder}/links")
    return score_links(stored, counts).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
