"""From raw documents to token ids for training, stage by stage.

Each stage takes the session, the documents its predecessor kept, and the data
folder. ``run`` writes every stage's result to the shared checkpoint folder and
reads it again, so a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.llm import bpe, importance_resampling, line_dedup, mixture, near_dedup
from carryover.llm.jobs import word_tokenizer
from carryover.llm.staging import new_run_dir


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are clearly unlike those labelled as good."""
    return importance_resampling.select_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that several documents hold from all but one of them."""
    return line_dedup.drop_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its runs of five words."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share."""
    return mixture.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode(docs, word_tokenizer())


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
