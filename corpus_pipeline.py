"""From raw documents to packed training sequences.

Stages take ``(spark, docs, root)`` and return what the next one reads.  All but the last
return the columns of the documents table, with fewer or shorter documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, frames, line_dedup, minhash, ordinal_quality, packing


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents more likely than not of the top grade; poor and toxic ones go."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = ordinal_quality.train(docs, ordinal_quality.grade_labels(labels), 3)
    return ordinal_quality.score(docs, model).filter("top_chance >= 0.5").select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that many of them hold; one copy of each line stays."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    copies = minhash.near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(frames.dealt(copies), "doc_id", "left_anti").select(*docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return packing.pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("line_dedup", without_shared_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_test_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; each result is written and read again."""
    docs = frames.documents(spark, root)
    for name, stage in STAGES:
        docs = frames.stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
