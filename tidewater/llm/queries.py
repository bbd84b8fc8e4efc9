"""Corpus-preparation queries over a folder of tables, with production parameters.

Each function takes a session and the folder and returns the full result for
every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (bpe, chat, clusters, exact_dedup, language, language_model, packing, quality, repeats,
                           simhash, token_counts, toxicity)
from tidewater.session import input_table


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the ids that no model may learn from."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(5)) == 0


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document: ``score``, and ``predicted`` 1 from a score of one half."""
    docs = input_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, input_table(spark, sf_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of each document, and the smallest id of the near-duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(input_table(spark, sf_dir, "documents"), shingle_words=3, most_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of each document, and whether the document stays."""
    return exact_dedup.exact_groups(input_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each document and how close its profile is."""
    docs = input_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    profiles = language.language_profiles(docs.where(~held_out()))
    found = language.identify_languages(docs, profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is kept.

    The trusted corpus is a sample of at most 20,000 documents labelled as good.
    """
    docs = input_table(spark, sf_dir, "documents").select("doc_id", "text")
    good = (input_table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(20_000))
    ratios = quality.ngram_log_ratios(docs.join(F.broadcast(good), "doc_id", "left_semi"), docs)
    verdicts = quality.judge_quality(docs, ratios)
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "target_score")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(input_table(spark, sf_dir, "documents"), vocabulary, capacity=1024, end_id=2)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = input_table(spark, sf_dir, "documents")
    return docs.select("doc_id", bpe.token_digests(F.col("text"), path).alias("t")).select("doc_id", "t.*")


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens within every context limit at which the corpus total changes."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_counts.totals_by_limit(token_counts.length_histogram(input_table(spark, sf_dir, "documents"), vocabulary))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document that lie in a 50-byte string of an earlier document, and a digest of the rest."""
    docs = input_table(spark, sf_dir, "documents").select("doc_id", F.col("text").cast("binary").alias("text"))
    cut = repeats.remove_repeats(docs, length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as each of its participants would have to answer it."""
    return chat.rotate_perspectives(input_table(spark, sf_dir, "conversations"))


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of them."""
    test = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(7)) == 2
    scores = language_model.score_texts(input_table(spark, sf_dir, "documents"), learn_from=~test)
    return scores.select("doc_id", test.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each embedding of 64 components after five rounds with 40 centroids."""
    first = lambda vec_id: F.sha2(F.concat(F.lit("2:"), F.coalesce(vec_id.cast("string"), F.lit(""))), 256)
    return clusters.cluster_vectors(input_table(spark, sf_dir, "embeddings"), clusters=40, rounds=5, first=first)
