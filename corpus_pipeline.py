"""A training corpus from raw documents: filter, clean, remove duplicates, pack.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result as Parquet and reads it again, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logrange.llm import line_dedup, line_labels, quality_neighbours, queries, simhash
from logrange.llm.frames import table, written


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that labelled neighbours vote to be good enough."""
    model = quality_neighbours.fit_quality(queries.training_texts(spark, folder, "quality"), "text", "label")
    return quality_neighbours.score_quality(docs, model).where("score >= 0.3").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with enough words, little repetition and mostly content lines."""
    field = line_labels.fit_line_field(queries.training_texts(spark, folder, "quality"), "text", "label")
    return line_labels.judge_lines(docs, field).where("kept").select(*docs.columns)


def line_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more sources share."""
    return line_dedup.remove_spread_lines(docs, min_sites=10).select(*docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, shingle=4, radius=4)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences."""
    return queries.packed_sequences(spark, folder, docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("line dedup", line_removal),
    ("near duplicates", near_duplicate_removal),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
