"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept: toxic documents go, one document
of each group of near-duplicates stays, long passages that repeat are cut,
sources are mixed to their target weights, and the result is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.jobs import read_tokenizer
from shelfwise.llm.mixing import mix_documents
from shelfwise.llm.near_dups import drop_near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.suffix_dedup import remove_repeated_passages
from shelfwise.llm.toxicity import drop_toxic
from shelfwise.session import fresh_key, work_path
from shelfwise.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the ``labels`` table, does not call toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more."""
    return drop_near_duplicates(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that occur earlier; those with nothing else go."""
    left = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The passages that a mix by target weight takes, repeated as often as it takes them."""
    return mix_documents(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence of 2048 ids and its offset there."""
    return pack_documents(docs, read_tokenizer(), with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written as Parquet and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_path(spark, "corpus", fresh_key())
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
