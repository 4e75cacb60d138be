"""Ready-made jobs for the corpus tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import (alignment, decontamination, exact_dedup, language, line_dedup, mixing, near_dedup, neighbours,
                            packing, token_counts, url_filter)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text up to white space, and which one stays."""
    return exact_dedup.mark_copies(table(spark, data_dir, "documents"), with_columns=False)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of each document, and whether they exceed 512."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def fold(document_id: Column) -> Column:
    """One of four folds by checksum of the id as text; null for a null id."""
    return F.crc32(document_id.cast("string").cast("binary")) % 4


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learnt without the held-out fold 2."""
    documents = table(spark, data_dir, "documents")
    model = language.learn(documents, fold(F.col("doc_id")) != 2)
    return language.identify(documents, model, columns=["doc_id"]).select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document when the sources' weights are 1, 2, 3, repeating."""
    documents = table(spark, data_dir, "documents")
    return mixing.mix_report(documents, mixing.repeating_weights(documents))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's tokens in sequences of 2048."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    embeddings = table(spark, data_dir, "embeddings")
    return neighbours.nearest(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))


#: Rules for pages: host, path, verdict.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by its URL."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_filter.judge(table(spark, data_dir, "pages"), rules)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that repeat another of the corpus, the same or alike."""
    return line_dedup.repeated_lines(table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    return decontamination.summary(decontamination.find_passages(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of two tokenizers end together, and how common these pairs of tokens are."""
    return alignment.summary(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
