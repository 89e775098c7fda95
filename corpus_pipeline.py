"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables.
All stages except the last preserve the input columns. Handling of nulls, empty texts and duplicate rows is
documented on the operator each stage calls; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwright.llm.language import filter_by_language
from dunwright.llm.line_dedup import RepeatedLines
from dunwright.llm.queries import (
    read_corpus_table,
    language_model,
    packed_pieces,
    toxicity_model,
)
from dunwright.llm.simhash import NearDuplicates
from dunwright.llm.toxicity import drop_toxic
from dunwright.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are retained."""
    return drop_toxic(
        docs, toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages. `lang` is not modified."""
    return filter_by_language(docs, language_model(docs))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence. Recompute `n_chars` and drop documents left empty."""
    return (
        RepeatedLines(docs)
        .documents()
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows."""
    return NearDuplicates(docs, shingle_words=3, max_distance=3).first_of_each()


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks with ids and positions in the packed sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("language_id", in_known_languages),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
