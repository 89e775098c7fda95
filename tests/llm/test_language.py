"""Test language identification on synthetic languages and held-out documents."""

import pytest

from dunwright.llm import queries
from dunwright.llm.language import fit_language_filter, filter_by_language
from dunwright.session import create_small_dataframe
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

# Use more languages than fit in a single-byte bitmask.
SYLLABLES = {
    f"l{consonant}": " ".join(consonant + vowel for vowel in "aeiou")
    for consonant in "bcdfghжλkm"
}
SCHEMA = "text string, lang string"


def make_training_df(spark):
    rows = [
        (generate_text(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(8)
    ]
    mixed_text = f"{generate_text(1, 200, SYLLABLES['lm'])} {generate_text(2, 20, SYLLABLES['lb'])}"
    return with_conflicting_columns(
        create_small_dataframe(
            spark, [*rows, (mixed_text, "lm"), (None, "lm"), ("zu zi", None)], SCHEMA
        )
    )


def identify_languages(spark, model, texts):
    return (
        documents(spark, texts)
        .select(model.identify("text").alias("found"))
        .select("found.*")
        .collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_filter(make_training_df(spark))


def test_identifies_each_language_case_insensitively(spark, model):
    predictions = identify_languages(
        spark,
        model,
        [generate_text(99, 6, syllables).upper() for syllables in SYLLABLES.values()],
    )
    assert [row.language for row in predictions] == list(SYLLABLES) and all(
        0.8 < row.score <= 1 for row in predictions
    )


def test_scores_long_text_without_truncation(spark, model):
    (prediction,) = identify_languages(
        spark,
        model,
        [
            f"{generate_text(0, 100_000, SYLLABLES['lb'])} {generate_text(0, 200_000, SYLLABLES['lc'])}"
        ],
    )
    assert prediction.language == "lc" and 0.6 < prediction.score < 0.8


def test_text_without_letters_is_undetermined_and_ties_use_most_common_language(
    spark, model
):
    assert identify_languages(spark, model, [None, "", "123 !? ́", "日本語"]) == [
        ("und", 0)
    ] * 3 + [("lm", 0)]


def test_scores_correct_for_false_positives_in_saturated_filter(spark):
    saturated_model = fit_language_filter(make_training_df(spark), slots=512)
    unknown_text = generate_text(
        0,
        2000,
        " ".join(first + second for first in "qrstvwxz" for second in "qrstvwxz"),
    )
    unknown, known = identify_languages(
        spark, saturated_model, [unknown_text, generate_text(99, 50, SYLLABLES["lk"])]
    )
    assert (
        saturated_model.false_positive_rates.min() > 0.3
        and unknown.score < 0.25
        and known.language == "lk"
    )


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark, ["baba be", "baba be", "caci", "日本語", None], [1, 1, None, 2, 3]
        )
    )
    assert filter_by_language(docs_df, model).collect() == docs_df.collect()[:3]
    assert (
        filter_by_language(docs_df, model, wanted=["lc"]).collect()
        == docs_df.collect()[2:3]
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    assert identify_languages(
        spark, fit_language_filter(create_small_dataframe(spark, [], SCHEMA)), ["baba"]
    ) == [("und", 0)]


def test_accuracy_on_held_out_documents(spark, sample):
    held_out_df = queries.document_languages(spark, sample).filter("held_out")
    joined_df = held_out_df.join(queries.read_corpus_table(spark, sample), "doc_id")
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
