"""Corpus pipeline: from raw documents to token ids, one stage after the other.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before it kept.
``run`` writes every stage's result to the shared folder and reads it back, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import benchmark_leaks, byte_pairs, near_duplicates, rule_classifier, similar_lines
from rivulet.llm.tables import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the rule ensemble scores as poor."""
    return rule_classifier.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus."""
    return similar_lines.deduplicated(docs)


def copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    return benchmark_leaks.drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text, and decode it again as the text to be read beside its ids."""
    pairs = byte_pairs.BytePairs.load(byte_pairs.tokenizer_file())
    return byte_pairs.decode_column(byte_pairs.encode_column(docs, pairs).drop("text"), pairs, text="text")


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near duplicates", copies),
    ("benchmark decontamination", benchmarks),
    ("byte-pair encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
