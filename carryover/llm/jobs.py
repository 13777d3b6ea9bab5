"""Jobs that apply the text operators to the tables of a data folder.

Each takes the session and the folder that holds ``documents.parquet`` and the
like, and returns one row for each document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm import (
    alignment,
    bpe,
    importance_resampling,
    kneser_ney,
    license_scan,
    line_dedup,
    mixture,
    near_dedup,
    pii_crf,
    quality_divergence,
    token_files,
    topk_search,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file for texts, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, its 20 highest inner products with all others."""
    vectors = _table(spark, folder, "embeddings")
    scaled = vectors.select(F.col("vec_id").alias("id"), topk_search.scaled(F.col("embedding")).alias("vector"))
    return topk_search.top_k(scaled, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repeats, and whether the text is spread as its language is."""
    return quality_divergence.judge(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each text."""
    return pii_crf.find_personal_data(_table(spark, folder, "documents"))


def training_sample(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document is to labelled good ones, and whether it is sampled."""
    return importance_resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because others hold them too."""
    return line_dedup.line_report(_table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and licences in each text."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, by runs of four words; the smallest id is kept."""
    groups = near_dedup.near_duplicates(_table(spark, folder, "documents"), width=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each text, and hashes of them and of the text they decode to."""
    return bpe.round_trip_report(_table(spark, folder, "documents"), word_tokenizer())


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixture.mixture_report(_table(spark, folder, "documents"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each text under a model learnt from six sevenths of them."""
    return kneser_ney.score(_table(spark, folder, "documents"), kneser_ney.by_checksum())


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all texts to files, and read each document back from them."""
    return token_files.stored_documents(spark, token_files.write_tokens(_table(spark, folder, "documents"), word_tokenizer(), end_id=2))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer meet in each text."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.alignment_report(_table(spark, folder, "documents"), *files)
