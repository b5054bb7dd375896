"""Prepares a document collection for language-model training.

The stages run in order, each on all documents that the one before kept: toxic
documents go, then repeated texts, then near copies, then documents that hold
benchmark passages; the rest is tokenized.  Every stage's result is written as
Parquet below the shared checkpoint folder, so a run that loses executors repeats
work of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.byte_bpe import coder, read_ranks, vocabulary_folder
from incident_analytics.llm.decontaminate import drop_contaminated
from incident_analytics.llm.exact_dedup import DigestIndex, bucket_count, drop_copies
from incident_analytics.llm.near_dedup import drop_near_copies
from incident_analytics.llm.tables import stored
from incident_analytics.llm.toxicity import drop_toxic
from incident_analytics.session import fresh_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the labels scores below 0.5."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    index = DigestIndex(spark, fresh_folder(spark, "digest-index"), bucket_count(docs.count()))
    return drop_copies(docs, index)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    ranks = read_ranks(os.path.join(vocabulary_folder(), "byte_bpe_multi_50k.tiktoken"))
    coded = docs.select("doc_id", "source", "lang", "text", coder(spark, ranks)("text").alias("code"))
    exact = F.col("code.bytes") == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return coded.select(
        "doc_id", "source", "lang", F.col("code.ids").alias("tokens"), exact.alias("decodes_to_text")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
