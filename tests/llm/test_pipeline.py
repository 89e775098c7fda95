"""Test the pipeline and CLI end to end on a small synthetic corpus."""

import pytest

import corpus_pipeline
from dunwright.llm.__main__ import main
from dunwright.llm.token_files import read_token_files
from dunwright.session import materialize, create_small_dataframe
from tests.llm.corpus import unpack_token_ids, generate_text, with_conflicting_columns

BOILERPLATE_TEXT = "ba ke mi no ru sa te vo " * 3
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, "xx" if doc_id in range(200) else None, None, 0)
        for doc_id, text in texts
    ]
    with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    labelled_docs = [
        (seed, generate_text(seed, 40) + ("" if seed % 8 else " zorgle blatch"))
        for seed in range(200)
    ]
    long_text = generate_text(1000, 40_000)
    edge_case_docs = [
        (1001, f"{generate_text(1001, 500)} zorgle blatch"),
        (1002, None),
        (1003, "日本語のテキスト"),
        (1004, f"{BOILERPLATE_TEXT}\n{long_text}"),
        (1005, f"{BOILERPLATE_TEXT}\n{generate_text(1005, 30)}"),
        (1006, f"{BOILERPLATE_TEXT}\n{long_text}"),
        (1007, f"{BOILERPLATE_TEXT}{long_text} ba"),
        *[(1008, generate_text(1008, 30))] * 3,
        (None, generate_text(1009, 30)),
    ]
    labels = [(seed, int(seed % 8 == 0)) for seed in range(200)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), labelled_docs + edge_case_docs, labels
    )


def test_each_stage_drops_only_expected_documents(spark, corpus):
    docs_df, dropped_ids = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus), name)
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs_df.collect()
        }
    assert dropped_ids == {
        "toxicity": {*range(0, 200, 8), 1001},
        "language_id": {1002, 1003},
        "line_dedup": {1006},
        "simhash_near_dedup": {1007},
    }
    assert docs_df.filter("doc_id = 1005").select("text", "n_chars").first() == (
        generate_text(1005, 30),
        len(generate_text(1005, 30)),
    )

    last_chunks = (
        pack(spark, docs_df, corpus).filter("start + length = doc_tokens").collect()
    )
    assert len(last_chunks) == 175 + 4 and all(
        unpack_token_ids(chunk.ids)[-1] == 0 for chunk in last_chunks
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_cli_writes_result_and_token_files(spark, corpus, output):
    main(
        [
            "stored-tokens",
            "--data",
            corpus,
            "--result",
            f"{output}/index",
            "--output",
            f"{output}/tokens",
        ]
    )
    assert (
        spark.read.parquet(f"{output}/index").count()
        == read_token_files(spark, f"{output}/tokens").count()
        == 211
    )
