"""Language identification using a bit-sliced Bloom filter of character n-grams.

Each language has its own Bloom filter. The filters share hash functions and are interleaved so that each slot holds
one bit per language. ANDing an n-gram's slots gives a bitmask of the languages that contain it. To classify a text,
hits are counted per language and corrected for each filter's false positive rate, and the top language is selected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunwright.llm.arrays import (
    lengths_to_offsets,
    factorize,
    segment_sums,
    concat_ranges,
)
from dunwright.llm.frames import hash_uniform
from dunwright.llm.tasks import (
    Columns,
    chunks,
    map_groups,
    map_rows,
    map_partitions,
    sanitize_text,
)
from dunwright.llm.words import Words
from dunwright.session import collect_small, create_small_dataframe

UNDETERMINED = "und"

# Character n-gram lengths. N-grams include the space on either side of a word.
NGRAM_LENGTHS = (2, 3, 5)
NUM_HASHES = 3

# Documents can quote other languages, so an n-gram is added to a language's filter only if its frequency in that
# language is at least this fraction of its highest frequency in any language.
MIN_RELATIVE_RATE = 0.2

MAX_LANGUAGES = 512
SLOTS_PER_TASK = 1 << 14


@dataclass(frozen=True)
class LanguageFilter:
    """A fitted language model. `masks` has one row per slot and one bit per language, most common language first."""

    languages: Sequence[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's `language` and `score`, the fraction of its n-grams in that language.

        Returns `und` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties are broken by training document count (highest first), then by language name.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_rows(
            lambda texts: broadcast_model.value._identify(texts),
            "language string, score double",
            sanitize_text(text),
        )

    def _identify(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "language": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        hits, ngram_counts = self._count_hits(Words(texts))
        fp_rates = self.false_positive_rates[:, None]
        scores = np.clip(
            (hits / np.maximum(ngram_counts, 1) - fp_rates)
            / np.maximum(1 - fp_rates, 1e-9),
            0,
            1,
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[scores.argmax(axis=0)]
        return {
            "language": np.where(has_letter, predictions, UNDETERMINED),
            "score": scores.max(axis=0) * has_letter,
        }

    def _count_hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return hit counts per language and text, and n-gram counts per text. Each distinct word is probed once."""
        word_ids, ngram_hashes, offsets = _hash_word_ngrams(words)
        masks = reduce(
            np.bitwise_and,
            (
                self.masks.take(slots, axis=0)
                for slots in _bloom_slots(ngram_hashes, len(self.masks))
            ),
        )
        word_hits = (
            segment_sums(_get_language_bit(masks, language), offsets)
            for language in range(len(self.languages))
        )
        hits = np.array(
            [segment_sums(counts[word_ids], words.bounds) for counts in word_hits]
        )
        return hits, segment_sums(np.diff(offsets)[word_ids], words.bounds)


def filter_by_language(
    docs: DataFrame,
    model: LanguageFilter,
    wanted: Sequence[str] | None = None,
    text_column: str = "text",
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows in one of the `wanted` languages (default: all of the model's), preserving all columns.

    Drops texts that have no letters or that score below `min_score` in every language.
    """
    allowed_languages = [
        language
        for language in (model.languages if wanted is None else wanted)
        if language != UNDETERMINED
    ]
    prediction = model.identify(text_column)
    return docs.filter(
        prediction["language"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def fit_language_filter(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    examples_per_language: int = 20_000,
    slots: int = 1 << 22,
) -> LanguageFilter:
    """Fit a filter on the labelled rows, downsampled by text hash to about `examples_per_language`.

    The filter uses `slots` bits per language regardless of input size and supports up to `MAX_LANGUAGES` languages.
    """
    labelled = docs.select(
        F.col(language_column).cast("string").alias("name"),
        sanitize_text(text_column).alias("text"),
    )
    language_counts = collect_small(
        labelled.dropna(subset="name").groupBy("name").count(),
        "languages",
        MAX_LANGUAGES,
    )
    language_counts.sort(key=lambda row: (-row["count"], row["name"]))
    sample_fractions = [
        (name, language_id, examples_per_language / count)
        for language_id, (name, count) in enumerate(language_counts)
    ]
    language_lookup = create_small_dataframe(
        docs.sparkSession, sample_fractions, "name string, language int, share double"
    )
    examples = labelled.join(F.broadcast(language_lookup), "name").filter(
        hash_uniform("text") < F.col("share")
    )

    masks = _build_masks(
        _select_frequent_ngrams(examples.select("language", "text")),
        slots,
        len(language_counts),
    )
    fp_rates = np.array(
        [
            _get_language_bit(masks, language).mean() ** NUM_HASHES
            for language in range(len(language_counts))
        ]
    )
    return LanguageFilter([name for name, _ in language_counts], masks, fp_rates)


def _hash_word_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's index into the distinct words, plus the n-gram hashes and offsets of the distinct words."""
    word_ids, unique_words = factorize(words.hashes(words.starts, words.ends))
    occurrence_indices = np.empty(len(unique_words), np.int64)
    occurrence_indices[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_indices] - 1
    ends = words.ends[occurrence_indices] + 1
    counts = np.maximum((ends - starts)[:, None] - np.array(NGRAM_LENGTHS) + 1, 0)
    ngram_starts = concat_ranges(np.repeat(starts, len(NGRAM_LENGTHS)), counts.ravel())
    ngram_ends = ngram_starts + np.repeat(
        np.tile(NGRAM_LENGTHS, len(starts)), counts.ravel()
    )
    return (
        word_ids,
        words.hashes(ngram_starts, ngram_ends),
        lengths_to_offsets(counts.sum(axis=1)),
    )


def _bloom_slots(ngram_hashes: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    """Compute each n-gram's slots by double hashing with the halves of its hash (Kirsch and Mitzenmacher, 2006)."""
    base = ngram_hashes.astype(np.uint32)
    step = (ngram_hashes >> 32).astype(np.uint32) | 1
    return ((base + probe * step) % slots for probe in range(NUM_HASHES))


def _get_language_bit(masks: np.ndarray, language: int) -> np.ndarray:
    return masks[:, language // 8] >> language % 8 & 1


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in chunks(texts):
                word_ids, ngram_hashes, offsets = _hash_word_ngrams(Words(texts[chunk]))
                ngram_ids, unique_ngrams = factorize(ngram_hashes.view(np.int64))
                counts = np.bincount(
                    ngram_ids, np.repeat(np.bincount(word_ids), np.diff(offsets))
                )
                yield {
                    "gram": unique_ngrams,
                    "language": np.full(len(unique_ngrams), language),
                    "uses": counts,
                }


def _select_frequent_ngrams(examples: DataFrame) -> DataFrame:
    """Select the (`gram`, `language`) pairs to add to the filter. A window partition holds one row per language."""
    partial_counts = map_partitions(
        examples, _count_ngrams, "gram long, language int, uses double"
    )
    counts = partial_counts.groupBy("gram", "language").agg(F.sum("uses").alias("uses"))
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rates = counts.join(F.broadcast(totals), "language").withColumn(
        "rate", F.expr("uses / total")
    )
    with_max_rate = rates.withColumn(
        "highest", F.max("rate").over(Window.partitionBy("gram"))
    )
    return with_max_rate.filter(
        F.col("rate") >= MIN_RELATIVE_RATE * F.col("highest")
    ).select("gram", "language")


def _build_masks(ngrams: DataFrame, slots: int, n_languages: int) -> np.ndarray:
    """Build the bitmasks in stripes on the executors, so that only the finished filter is collected."""
    slot_bytes = -(-n_languages // 8)
    stripe_bytes = SLOTS_PER_TASK * slot_bytes

    def compute_bit_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            languages = batch["language"].to_numpy()
            for slot in _bloom_slots(batch["gram"].to_numpy().view(np.uint64), slots):
                stripe, byte_offset = np.divmod(
                    slot.astype(np.int64) * slot_bytes + languages // 8, stripe_bytes
                )
                yield {
                    "stripe": stripe,
                    "byte": byte_offset,
                    "bits": 1 << languages % 8,
                }

    def build_stripe(byte_masks: pa.RecordBatch) -> Columns:
        content = np.zeros(stripe_bytes, np.uint8)
        content[byte_masks["byte"].to_numpy()] = byte_masks["bits"].to_numpy()
        return {"stripe": byte_masks["stripe"][:1], "content": [content.tobytes()]}

    bit_updates = map_partitions(
        ngrams, compute_bit_updates, "stripe long, byte long, bits int"
    )
    byte_masks = bit_updates.groupBy("stripe", "byte").agg(
        F.bit_or("bits").alias("bits")
    )
    stripes = map_groups(
        byte_masks.groupBy("stripe"), build_stripe, "stripe long, content binary"
    )
    masks = np.zeros((-(-slots // SLOTS_PER_TASK), stripe_bytes), np.uint8)
    for stripe, content in collect_small(stripes, "stripes of the filter", len(masks)):
        masks[stripe] = np.frombuffer(content, np.uint8)
    return masks.reshape(len(masks) * SLOTS_PER_TASK, slot_bytes)[:slots]
