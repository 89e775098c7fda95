"""Queries that run each operator on its full input table with production settings.

`folder` contains `documents`, `labels`, `embeddings` and `pages`, each as `<name>.parquet`. The classifiers hold
out a fixed fraction of the documents so that their accuracy can be evaluated from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwright.llm.embeddings import link_embeddings
from dunwright.llm.extraction import fit_extractor
from dunwright.llm.language import LanguageFilter, fit_language_filter
from dunwright.llm.line_dedup import RepeatedLines
from dunwright.llm.packing import pack_documents
from dunwright.llm.pieces import encode_and_verify
from dunwright.llm.quality import fit_quality
from dunwright.llm.simhash import NearDuplicates
from dunwright.llm.token_files import read_token_files, write_token_files
from dunwright.llm.tokenizing import TOKEN_ID, Vocabulary
from dunwright.llm.toxicity import ToxicityModel, fit_toxicity
from dunwright.session import create_scratch_dir

# Vocabulary files and their end-of-document token ids.
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_VOCABULARY = "word_bpe_49k.json"
FILE_END_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 1024


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, folds=5)


def _is_language_holdout() -> Column:
    return _in_fold(2, folds=4)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, excluding held-out labels."""
    return fit_toxicity(docs, labels.filter(~_is_toxicity_holdout()))


def language_model(docs: DataFrame) -> LanguageFilter:
    """Train the language filter, excluding held-out documents."""
    return fit_language_filter(docs.filter(~_is_language_holdout()))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each document chunk with its token ids and checksum."""
    vocabulary = Vocabulary.read(docs.sparkSession, PACKING_VOCABULARY, tokenizer_dir)
    return pack_documents(docs, vocabulary, PACKING_END_ID, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links at cosine similarity 0.9 or higher, its connected component and its keep flag."""
    return link_embeddings(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.9
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = read_corpus_table(spark, folder)
    model = toxicity_model(docs, read_corpus_table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id", _is_toxicity_holdout(), model.assess("text").alias("found")
    )
    predicted = (F.col("found.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "found.score", predicted, "found.passages"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and the fraction of its n-grams that match that language."""
    docs = read_corpus_table(spark, folder)
    predictions = docs.select(
        "doc_id",
        _is_language_holdout(),
        language_model(docs).identify("text").alias("found"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.language AS lang_pred", "found.score"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    report = RepeatedLines(
        read_corpus_table(spark, folder).select("doc_id", "text")
    ).report()
    return report.withColumn(
        "n_removed_lines",
        F.aggregate("removed.n_lines", F.lit(0), lambda acc, n: acc + n),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packed_pieces(read_corpus_table(spark, folder), tokenizer_dir).drop("ids")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the heuristic rules and the quality model."""
    docs = read_corpus_table(spark, folder)
    model = fit_quality(docs, read_corpus_table(spark, folder, "labels"))
    return docs.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_corpus_table(spark, folder, "pages")
    extracted = pages.select(
        "page_id", "url", fit_extractor(pages).main_text("html").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, token id checksum and round-trip check result."""
    model = Vocabulary.read(spark, PIECE_MODEL, tokenizer_dir)
    return encode_and_verify(read_corpus_table(spark, folder), model).selectExpr(
        "doc_id",
        f"octet_length(ids) div {TOKEN_ID.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
        "round_trip",
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files, read them back, and return each document's offset, token count and checksum."""
    output = output or create_scratch_dir(spark, "token-files")
    vocabulary = Vocabulary.read(spark, FILE_VOCABULARY, tokenizer_dir)
    write_token_files(read_corpus_table(spark, folder), output, vocabulary, FILE_END_ID)
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster at a maximum Hamming distance of 3."""
    components = NearDuplicates(
        read_corpus_table(spark, folder), shingle_words=3, max_distance=3
    ).components()
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
