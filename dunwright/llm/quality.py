"""Document quality filtering with two heuristic rules and boosted trees trained on text statistics.

A word is a run of characters other than ASCII whitespace. A null text has no words.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    factorize,
    flatten_binary,
    flatten_lists,
    segment_sums,
    parent_indices,
)
from dunwright.llm.boosting import BoostedTrees, fit_trees, sigmoid
from dunwright.llm.frames import get_consistent_labels, bounded_sample
from dunwright.llm.tasks import Columns, map_rows, sanitize_text
from dunwright.session import materialize

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
# Non-leading bytes of a multi-byte UTF-8 character.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

# Model features and their monotonic constraints on the score: -1 non-increasing, 1 non-decreasing, 0 unconstrained.
FEATURES = {
    "words": 0,
    "chars_per_word": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "distinct_word_share": 0,
    "stops_per_word": 0,
    "capital_share": 0,
    "digit_share": 0,
    "punctuation_share": -1,
    "symbol_share": -1,
    "duplicate_line_share": -1,
    "repeat_word_share": -1,
    "stutter_share": -1,
}

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "base_failed boolean",
        "kept boolean",
        "score double",
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """A document quality classifier trained by `fit_quality`."""

    trees: BoostedTrees

    def judge(self, text: Column | str, threshold: float = 0.5) -> Column:
        """Return a struct column with the statistics, quality score and filter result for the full text.

        `word_chars` counts the code points in words, `n_symbols` the `SYMBOLS`, and `n_dup_lines` the non-blank
        lines that duplicate an earlier line. `n_repeat_words` counts the words covered by a repeated 8-gram.
        `base_failed` flags texts with fewer than 20 words (including null or empty texts) or over 30% of words in
        repeated 8-grams. `kept` is true if the text passes both rules and its `score` is at least `threshold`.
        """

        def score_batch(texts: pa.Array) -> Columns:
            counts, features = compute_text_statistics(texts)
            n_words = counts["n_words"]
            failed = (n_words < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
            )
            score = sigmoid(self.trees.log_odds(features))
            return {
                **counts,
                "base_failed": failed,
                "kept": ~failed & (score >= threshold),
                "score": score,
            }

        return map_rows(score_batch, VERDICT_SCHEMA, sanitize_text(text))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 50_000,
) -> QualityModel:
    """Train a quality model on the statistics of at most `max_examples` documents. Label 1 means high quality.

    Null and conflicting labels are ignored. Without labels every score is 0.5, so only the heuristic rules apply.
    """
    sample = bounded_sample(
        get_consistent_labels(labels, id_column, label_column), ["id"], max_examples
    )
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    feature_vector = map_rows(
        lambda batch: {"row": list(compute_text_statistics(batch)[1])},
        "row array<float>",
        F.col("text"),
    )["row"]
    examples = (
        texts.join(F.broadcast(sample), "id")
        .select("label", feature_vector.alias("row"))
        .distinct()
    )
    # Duplicate document ids can fan out the join, so apply the limit again.
    table = bounded_sample(
        materialize(examples, "quality-examples"), ["row"], max_examples
    ).toArrow()
    features = flatten_lists(table["row"].combine_chunks())[0].reshape(
        -1, len(FEATURES)
    )
    order = np.lexsort(features.T)
    return QualityModel(
        fit_trees(
            features[order], table["label"].to_numpy()[order], list(FEATURES.values())
        )
    )


def compute_text_statistics(
    texts: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the `COUNT_COLUMNS` values and the `FEATURES` matrix, with one row per text."""
    data, offsets = flatten_binary(texts)
    contents = [data[start:end] for start, end in pairwise(offsets)]
    byte_counts = np.array(
        [np.bincount(content, minlength=256) for content in contents]
    )
    n_lines, n_distinct_lines = np.array(
        [_count_lines(content.tobytes()) for content in contents]
    ).T

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return byte_counts[:, list(byte_values)].sum(axis=1)

    word_ids, word_lengths, word_offsets = _assign_word_ids(data, offsets)
    n_words = np.diff(word_offsets)
    counts = {
        "n_words": n_words,
        "word_chars": np.diff(offsets)
        - count_bytes(WHITE_SPACE + UTF8_CONTINUATION_BYTES),
        "n_symbols": count_bytes(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(
            _in_repeated_window(word_ids, parent_indices(word_offsets)), word_offsets
        ),
    }
    # Ids are assigned in order of first occurrence, so each new word increases the running maximum.
    is_new = np.diff(np.maximum.accumulate(word_ids), prepend=-1) > 0
    fractions = {
        "words": (n_words, 1),
        "chars_per_word": (counts["word_chars"], n_words),
        "words_per_line": (n_words, n_lines),
        "short_word_share": (segment_sums(word_lengths <= 3, word_offsets), n_words),
        "distinct_word_share": (segment_sums(is_new, word_offsets), n_words),
        "stops_per_word": (count_bytes(b".!?"), n_words),
        "capital_share": (
            count_bytes(string.ascii_uppercase.encode()),
            counts["word_chars"],
        ),
        "digit_share": (count_bytes(string.digits.encode()), counts["word_chars"]),
        "punctuation_share": (
            count_bytes(string.punctuation.encode()),
            counts["word_chars"],
        ),
        "symbol_share": (counts["n_symbols"], counts["word_chars"]),
        "duplicate_line_share": (counts["n_dup_lines"], n_lines),
        "repeat_word_share": (counts["n_repeat_words"], n_words),
        "stutter_share": (
            segment_sums(np.diff(word_ids, prepend=-1) == 0, word_offsets),
            n_words,
        ),
    }
    features = [
        numerator / np.maximum(denominator, 1)
        for numerator, denominator in map(fractions.get, FEATURES)
    ]
    return counts, np.column_stack(features).astype(np.float32)


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines), len(set(lines))


def _assign_word_ids(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids, word lengths in bytes and per-text word offsets. Only equal words in one text share an id."""
    in_word = np.isin(np.arange(256), list(WHITE_SPACE), invert=True).take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    vocab_ids, _ = factorize(
        to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
    )
    word_offsets = starts.searchsorted(offsets)
    return (
        factorize(parent_indices(word_offsets) * len(starts) + vocab_ids)[0],
        ends - starts,
        word_offsets,
    )


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag words covered by a repeated n-gram. Matching is exact: an n-gram repeats only if both its halves do."""
    ngram_ids = word_ids
    positions = np.arange(len(word_ids))
    span = 1
    while True:
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        ngram_ids = ngram_ids[is_repeated]
        positions = positions[is_repeated]
        if span == WINDOW_WORDS:
            break
        id_by_position = np.full(len(word_ids) + span, -1)
        id_by_position[positions] = ngram_ids
        positions = positions[id_by_position[positions + span] >= 0]
        positions = positions[text_indices[positions] == text_indices[positions + span]]
        ngram_ids, _ = factorize(
            id_by_position[positions] * len(word_ids) + id_by_position[positions + span]
        )
        span *= 2
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[positions + offset] = True
    return is_covered
