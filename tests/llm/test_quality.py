"""Test document statistics against reference SQL, and boosted trees for accuracy and monotonic constraints."""

import random

import numpy as np
import pyarrow.parquet as pq

from dunwright.llm import expected_sql, queries
from dunwright.llm.boosting import fit_trees
from dunwright.llm.frames import bounded_sample
from dunwright.llm.quality import fit_quality
from dunwright.session import create_small_dataframe
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def predict_quality(model, docs_df):
    return docs_df.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > -0.2)).astype(int)
    trees = fit_trees(features[:3000], labels[:3000], [0, 0, 0])
    assert ((trees.log_odds(features[3000:]) > 0) == labels[3000:]).mean() > 0.97


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    features = np.random.default_rng(0).uniform(-2, 2, (3000, 3))
    labels = (
        np.sin(4 * features[:, 0])
        + features[:, 0]
        - features[:, 1] * (1 + features[:, 2])
        > 0
    ).astype(int)
    unconstrained = fit_trees(features, labels, [0, 0, 0])
    constrained = fit_trees(features, labels, [1, -1, 0])
    for step in ([0.3, 0, 0], [0, -0.3, 0]):
        assert (
            unconstrained.log_odds(features + step) - unconstrained.log_odds(features)
        ).min() < 0
        delta = constrained.log_odds(features + step) - constrained.log_odds(features)
        assert delta.min() >= 0 < delta.max()


def test_statistics_match_reference_sql_on_edge_case_and_repetitive_texts(
    spark, tmp_path
):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "é\t"], [5, 3, 1, 1], k=length))
        for length in range(90)
    ]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            "x " * 8,
            "x " * 8,
            "x " * 9,
            "#*$%&|<>",
            generate_text(0, 250_000),
        ],
    )
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    predictions_df = predict_quality(
        fit_quality(docs_df.limit(0), create_small_dataframe(spark, [], LABELS_SCHEMA)),
        docs_df,
    )
    assert_matches_sql(
        predictions_df.drop("kept", "score"),
        str(tmp_path),
        expected_sql.QUALITY_STATISTICS,
    )
    assert predictions_df.filter("kept = base_failed OR score <> 0.5").isEmpty()


def test_trees_reject_low_quality_documents_that_pass_base_rules(spark):
    texts = [
        generate_text(seed, 30 + seed).replace(" ", "$$$ " if seed % 2 else " ")
        for seed in range(60)
    ]
    labels = [(seed, 1 - seed % 2) for seed in range(58)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (70, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*texts, texts[-2], "too short", None], [*range(60), 58, 70, None]
        )
    )
    model = fit_quality(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA), max_examples=40
    )
    actual = predict_quality(model, docs_df).select("base_failed", "kept").tail(5)
    assert actual == [
        (False, True),
        (False, False),
        (False, True),
        (True, False),
        (True, False),
    ]
    assert predict_quality(model, docs_df.limit(0)).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        sorted(
            bounded_sample(spark.range(0, 5000, 1, n_partitions), ["id"], 100).collect()
        )
        for n_partitions in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 100


def test_quality_verdicts_statistics_match_reference_sql(spark, sample):
    predictions_df = queries.quality_verdicts(spark, sample)
    assert_matches_sql(
        predictions_df.drop("kept", "score"), sample, expected_sql.QUALITY_STATISTICS
    )


def test_accuracy_on_held_out_documents(spark, sample):
    docs_df = queries.read_corpus_table(spark, sample)
    labels_df = queries.read_corpus_table(spark, sample, "labels")
    model = fit_quality(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = predict_quality(model, docs_df).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    assert (
        held_out_df.filter("NOT base_failed")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()[0]
        > 0.97
    )
