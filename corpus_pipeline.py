"""Prepares a document corpus for training: from raw rows to packed sequences.

Each stage takes all the rows that the one before it kept.  ``run`` writes every
stage as Parquet into the shared folder and reads it again, so that a lost
executor never repeats more than the current stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, language, packing, repeats, simhash
from tidewater.session import input_table, shared_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without letters.

    Where ``lang`` names no language at all there is nothing to compare with,
    so every text with a letter stays.
    """
    profiles = language.language_profiles(docs.where(F.col("lang") != language.UNDETERMINED))
    if not profiles:
        return docs.where(language.has_letters(F.col("text")))
    found = docs.withColumn("__lang", language.language_of(F.col("text"), profiles)["lang"])
    return found.where(F.col("__lang") != language.UNDETERMINED).drop("__lang")


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose texts are equal but for the case of A-Z."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: 3-word shingles, at most 3 differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, most_bits=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what an earlier document already says in 50 bytes or more; ``n_chars`` follows the text."""
    cut = repeats.remove_repeats(docs, length=50)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, vocabulary, capacity=1024, end_id=2)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_exact_copies),
    ("SimHash near-dedup", without_near_copies),
    ("suffix-array dedup", without_repeated_passages),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = input_table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
