"""Test toxic passage detection and scoring, using made-up words in place of real insults."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dunwright.llm import queries
from dunwright.llm.toxicity import (
    NullDistribution,
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
)
from dunwright.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def reference_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    """Find the highest-scoring positive segment by brute force (shortest on ties), then recurse on both sides."""
    spans = [
        (left, right)
        for left in range(start, end)
        for right in range(left + 1, end + 1)
    ]
    best = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[slice(*best)]) <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, best[0]),
        best,
        *reference_maximal_segments(scores, best[1], end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert [
        segment[:2] for segment in find_maximal_segments(scores)
    ] == reference_maximal_segments(scores, 0, len(scores))


def test_p_value_increases_with_text_length():
    distribution = NullDistribution(rate=0.001, decay=1.0)
    assert (
        distribution.p_value(5.0, 10)
        < 0.001
        < 0.5
        < distribution.p_value(5.0, 1_000_000)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where every eighth text is toxic, plus 100 copies of a toxic text with a rare harmless word."""
    texts = [
        f"{generate_text(seed, 40)} {'' if seed % 8 else 'zorgle blatch'} {generate_text(-seed, 40)}"
        for seed in range(400)
    ]
    texts += [f"{generate_text(0, 80)} zorgle lighthouse"] * 100
    labels = [(doc_id, int("zorgle" in text)) for doc_id, text in enumerate(texts)]
    labels += [(1, 1), (2, None), (None, 1), (8, 1)]
    docs = with_conflicting_columns(
        documents(
            spark, [*texts, *EDGE_CASE_TEXTS], [*range(500), *range(1, 8), *[None] * 4]
        )
    )
    return fit_toxicity(
        docs,
        with_conflicting_columns(create_small_dataframe(spark, labels, LABELS_SCHEMA)),
    )


def assess_toxicity(spark, model, texts):
    return (
        documents(spark, texts)
        .select(model.assess("text").alias("found"))
        .select("found.*")
        .collect()
    )


def test_detects_passages_at_start_and_end_of_long_text(spark, model):
    text = f"😀 Zorgle, ba BLATCH! {'ba ke mi ' * 100_000} blatch zorgles"
    (result,) = assess_toxicity(spark, model, [text])
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        "Zorgle, ba BLATCH",
        "blatch zorgles",
    ]
    assert result.score > 0.5


def test_edge_case_and_clean_texts_score_low(spark, model):
    results = assess_toxicity(
        spark, model, [*EDGE_CASE_TEXTS, generate_text(7777, 50_000), "the lighthouse"]
    )
    assert all(0 <= row.score < 0.1 and row.passages == [] for row in results)


def test_drop_toxic_preserves_columns_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["ba ke", "ba ke", None, "ba zorgle blatch"], [1, 1, None, 2])
    )
    assert drop_toxic(docs, model).collect() == docs.collect()[:3]


@pytest.mark.parametrize("texts", [[], ["zorgle", "blatch"]])
def test_empty_or_single_class_training_data_yields_low_scores(spark, texts):
    labels = create_small_dataframe(
        spark, [(doc_id, 1) for doc_id in range(len(texts))], LABELS_SCHEMA
    )
    assert (
        assess_toxicity(
            spark, fit_toxicity(documents(spark, texts), labels), ["zorgle"]
        )[0].score
        < 0.01
    )


def test_high_precision_and_recall_on_held_out_documents(spark, large_sample):
    scores = queries.toxicity_scores(spark, large_sample).filter("held_out")
    labelled_scores = scores.join(
        queries.read_corpus_table(spark, large_sample, "labels"), "doc_id"
    )
    # Exclude low-quality documents from recall: they may no longer contain any of the words behind their label.
    precision, recall = labelled_scores.selectExpr(
        "avg(toxic) FILTER (WHERE predicted = 1)",
        "avg(predicted) FILTER (WHERE toxic = 1 AND quality = 1)",
    ).first()
    assert precision > 0.95 and recall > 0.95
