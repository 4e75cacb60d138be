"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and writes its own
result as a Parquet table before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import exact_dedup, language, mixing, near_dedup, packing
from fleetscope.llm.queries import table, tokenizer
from fleetscope.session import written


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones have."""
    return language.in_some_language(docs, language.learn(docs, F.lit(True)))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs, mixing.repeating_weights(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document's tokens in sequences of 2048."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
