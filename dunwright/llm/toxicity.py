"""Detect toxic passages and use them to score documents.

1. Score each word by its toxic-versus-clean log-odds under a Dirichlet prior (Monroe, Colaresi and
   Quinn, "Fightin' Words", 2008), minus an uncertainty margin and a small per-word penalty.
2. Find all maximal-scoring segments of a text in a single pass (Ruzzo and Tompa, 1999).
3. In clean text of n words, about `K n exp(-lambda s)` segments score at least s (Karlin and Altschul, 1990 and
   1993). Both constants are fitted on clean documents. This gives each passage a p-value adjusted for
   text length, and the passages' total surprisal is mapped to the probability that the document is toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwright.llm.arrays import factorize, find_sorted, parent_indices, mix_hashes
from dunwright.llm.boosting import sigmoid
from dunwright.llm.frames import get_consistent_labels, bounded_sample
from dunwright.llm.tasks import Columns, chunks, map_rows, map_partitions, sanitize_text
from dunwright.llm.words import Words
from dunwright.session import collect_small, materialize

# A word's prefix is also a term (its stem), so unseen word forms are scored like related ones.
STEM_LETTERS = 5

# Pseudo-count of documents added to each term, split between the classes in proportion to their text size.
PRIOR_DOCUMENTS = 2.0
# Lower log-odds reflect topic and language, and would accumulate over a long text.
MIN_LOG_ODDS = 1.0
STANDARD_ERRORS = 2.0

# Subtracted from every word's score, so passages do not extend beyond the evidence.
WORD_PENALTY = 0.05
# A word repeated within this many words does not count as new evidence.
REPEAT_WINDOW_WORDS = 64

ASSESSMENT_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


class Segment(NamedTuple):
    """The range `[start, end)` of a sequence, with the cumulative score before and after it."""

    start: int
    end: int
    before: float
    after: float

    @property
    def score(self) -> float:
        """The sum of the scores in the segment."""
        return self.after - self.before


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all maximal-scoring segments in positional order, using the linear-time Ruzzo-Tompa algorithm."""
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier segment that starts at a lower cumulative score.
    prev_lower: list[int] = []
    total = 0.0
    for index, score in enumerate(scores):
        start, before, total = index, total, total + score
        if score <= 0:
            continue
        left = len(segments) - 1
        while left >= 0:
            if segments[left].before >= before:
                left = prev_lower[left]
            elif segments[left].after < total:
                start = segments[left].start
                before = segments[left].before
                merge_from = left
                left = prev_lower[left]
                del segments[merge_from:], prev_lower[merge_from:]
            else:
                break
        segments.append(Segment(start, index + 1, before, total))
        prev_lower.append(left)
    return segments


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the terms associated with toxicity, and each term's contribution to a passage score.

    `gains` has three columns: leave-one-out for clean examples, leave-one-out for toxic examples, and full
    counts for new text. The first two allow training examples to be scored as if they were held out.
    """

    terms: np.ndarray
    gains: np.ndarray

    def passages(
        self, words: Words, labels: np.ndarray | None = None
    ) -> list[list[Segment]]:
        """Return each text's maximal-scoring segments as ranges of `words`. Pass `labels` for training examples."""
        word_hashes, stem_hashes = _hash_terms(words)
        text_indices = parent_indices(words.bounds)
        gains = np.zeros(len(word_hashes))
        for terms in (word_hashes, stem_hashes):
            term_indices = find_sorted(self.terms, terms)
            matched = np.flatnonzero(term_indices >= 0)
            column = -1 if labels is None else labels[text_indices[matched]]
            gains[matched] = np.maximum(
                gains[matched], self.gains[term_indices[matched], column]
            )
        hits = _drop_repeated_hits(
            np.flatnonzero(gains > WORD_PENALTY), word_hashes, text_indices
        )
        return [
            _scan(text_hits, gains[text_hits])
            for text_hits in np.split(hits, hits.searchsorted(words.bounds[1:-1]))
        ]


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word (including its trailing space) and its stem. A short word is its own stem."""
    ends = words.ends + 1
    stem_ends = np.minimum(ends, words.starts + STEM_LETTERS)
    return words.hashes(words.starts, ends).view(np.int64), words.hashes(
        words.starts, stem_ends
    ).view(np.int64)


def _drop_repeated_hits(
    hits: np.ndarray, terms: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    by_term = hits[np.argsort(terms[hits], kind="stable")]
    prev, curr = by_term[:-1], by_term[1:]
    is_repeat = (
        (terms[prev] == terms[curr])
        & (text_indices[prev] == text_indices[curr])
        & (curr - prev <= REPEAT_WINDOW_WORDS)
    )
    return np.setdiff1d(hits, curr[is_repeat], assume_unique=True)


def _scan(positions: np.ndarray, gains: np.ndarray) -> list[Segment]:
    """Find the maximal segments of one text, collapsing each gap between hits into a single negative score."""
    if not len(positions):
        return []
    scores = np.empty(2 * len(positions) - 1)
    scores[::2] = gains - WORD_PENALTY
    scores[1::2] = -WORD_PENALTY * (np.diff(positions) - 1)
    return [
        segment._replace(
            start=int(positions[segment.start // 2]),
            end=int(positions[segment.end // 2]) + 1,
        )
        for segment in find_maximal_segments(scores.tolist())
    ]


@dataclass(frozen=True)
class NullDistribution:
    """Extreme-value distribution for clean text: `rate` passages per word, with exponential score decay `decay`."""

    rate: float
    decay: float

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log of the expected count of passages scoring at least `score` in `n_words` clean words."""
        return self.decay * score - math.log(self.rate * n_words)

    def p_value(self, score: float, n_words: int) -> float:
        """Return the probability that a clean text of `n_words` words has a passage scoring at least `score`."""
        return -math.expm1(-math.exp(-self.surprise(score, n_words)))

    def evidence(self, scores: Iterable[float], n_words: int) -> float:
        """Return `log1p` of the sum of the positive surprisals of a text's passages."""
        return math.log1p(
            sum(max(0.0, self.surprise(score, n_words)) for score in scores)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted model returned by `fit_toxicity`."""

    lexicon: Lexicon
    tail: NullDistribution
    intercept: float
    slope: float

    def assess(self, text: Column | str, significance: float = 0.01) -> Column:
        """Return a struct of the text's overall `score` (0 to 1) and its `passages` with p-values below `significance`.

        Each passage spans code points `[start, end)`. Null or empty text has no passages and gets the minimum score.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_rows(
            lambda texts: broadcast_model.value._assess(texts, significance),
            ASSESSMENT_SCHEMA,
            sanitize_text(text),
        )

    def _assess(self, texts: pa.Array, significance: float) -> Columns:
        words = Words(texts)
        word_counts = np.diff(words.bounds).tolist()
        text_offsets = words.text_starts[:-1]
        evidence, passages = [], []
        for segments, n_words, offset in zip(
            self.lexicon.passages(words), word_counts, text_offsets, strict=True
        ):
            evidence.append(
                self.tail.evidence((passage.score for passage in segments), n_words)
            )
            passages.append(
                [
                    (
                        words.starts[passage.start] - offset,
                        words.ends[passage.end - 1] - offset,
                        passage.score,
                        p_value,
                    )
                    for passage in segments
                    if (p_value := self.tail.p_value(passage.score, n_words))
                    < significance
                ]
            )
        return {
            "score": sigmoid(self.intercept + self.slope * np.array(evidence)),
            "passages": passages,
        }


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return rows scoring below `threshold`, with all columns. Rows are scored independently; null texts are kept."""
    return docs.filter(model.assess(text_column)["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 200_000,
    max_terms: int = 500_000,
) -> ToxicityModel:
    """Fit a model of at most `max_terms` terms on at most `max_examples` labelled documents.

    Null and conflicting labels are ignored, and texts are deduplicated. If either class has no examples,
    the model scores every text near 0.
    """
    sample_df = bounded_sample(
        get_consistent_labels(labels, id_column, label_column), ["id"], max_examples
    )
    texts_df = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    examples_df = materialize(
        _drop_near_duplicates(texts_df.join(F.broadcast(sample_df), "id")),
        "toxicity-examples",
    )
    lexicon = _fit_lexicon(examples_df, max_terms)
    held_out_df = materialize(
        _score_leave_one_out(examples_df, lexicon), "toxicity-scores"
    )
    null_dist = _fit_null_distribution(held_out_df)
    return ToxicityModel(
        lexicon, null_dist, *_fit_platt_scaling(held_out_df, null_dist)
    )


def _drop_near_duplicates(examples_df: DataFrame) -> DataFrame:
    """Deduplicate by label and word-trigram MinHash, so heavily duplicated texts do not bias the term counts."""

    def compute_minhash(texts: pa.Array) -> Columns:
        words = Words(texts)
        hashes = words.hashes(words.starts, words.ends)
        trigrams = mix_hashes(hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:])
        spans = zip(words.bounds[:-1], words.bounds[1:], strict=True)
        minhashes = [
            (
                trigrams[start : end - 2].min()
                if end - start > 2
                else hashes[start:end].sum()
            )
            for start, end in spans
        ]
        return {"family": np.array(minhashes, np.uint64).view(np.int64)}

    hashed_df = examples_df.withColumn(
        "family", map_rows(compute_minhash, "family long", F.col("text"))["family"]
    )
    return (
        hashed_df.groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each term's document frequency in clean and toxic examples, per chunk."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            words = Words(batch["text"][chunk])
            term_ids, terms = factorize(np.concatenate(_hash_terms(words)))
            doc_term_pairs = np.sort(
                np.tile(parent_indices(words.bounds), 2) << 32 | term_ids
            )
            doc_term_pairs = doc_term_pairs[np.diff(doc_term_pairs, prepend=-1) != 0]
            labels = batch["label"][chunk].to_numpy()[doc_term_pairs >> 32]
            counts = np.bincount(
                2 * (doc_term_pairs & 0xFFFFFFFF) + labels, minlength=2 * len(terms)
            )
            yield {"term": terms, "clean": counts[::2], "toxic": counts[1::2]}


def _fit_lexicon(examples_df: DataFrame, max_terms: int) -> Lexicon:
    class_bytes = dict(
        collect_small(
            examples_df.groupBy("label").agg(F.sum(F.octet_length("text"))), "classes"
        )
    )
    if not (class_bytes.get(0) and class_bytes.get(1)):
        return Lexicon(np.zeros(0, np.int64), np.zeros((0, 3)))
    clean_prior, toxic_prior = (
        PRIOR_DOCUMENTS * class_bytes[label] / sum(class_bytes.values())
        for label in (0, 1)
    )

    def term_gain(clean_left_out: int, toxic_left_out: int) -> Column:
        clean = F.greatest(F.col("clean") - clean_left_out, F.lit(0)) + clean_prior
        toxic = F.greatest(F.col("toxic") - toxic_left_out, F.lit(0)) + toxic_prior
        log_odds = F.log(toxic / toxic_prior) - F.log(clean / clean_prior)
        lower_bound = log_odds - STANDARD_ERRORS * F.sqrt(1 / toxic + 1 / clean)
        return F.when(
            (log_odds >= MIN_LOG_ODDS) & (lower_bound > 0), lower_bound
        ).otherwise(0.0)

    gains = {
        "in_clean": term_gain(1, 0),
        "in_toxic": term_gain(0, 1),
        "in_new": term_gain(0, 0),
    }
    terms = (
        map_partitions(examples_df, _count_terms, "term long, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumns(gains)
        .filter(F.col("in_clean") > WORD_PENALTY)
        .orderBy(F.desc("in_new"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    return Lexicon(
        terms["term"].to_numpy(),
        np.column_stack([terms[name].to_numpy() for name in gains]),
    )


def _score_leave_one_out(examples_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    def score_passages(texts: pa.Array, labels: pa.Array) -> Columns:
        words = Words(texts)
        passages = lexicon.passages(words, labels.to_numpy())
        return {
            "n_words": np.diff(words.bounds),
            "scores": [
                [segment.score for segment in segments] for segments in passages
            ],
        }

    scores_col = map_rows(
        score_passages,
        "n_words long, scores array<double>",
        F.col("text"),
        F.col("label"),
    )
    return examples_df.select("label", scores_col.alias("found")).select(
        "label", "found.*"
    )


def _fit_null_distribution(held_out_df: DataFrame) -> NullDistribution:
    """Fit by maximum likelihood. One pseudo-observation with score 1 keeps both parameters finite."""
    clean_df = held_out_df.filter("label = 0")
    sums = clean_df.selectExpr(
        "sum(n_words)",
        "sum(size(scores))",
        "sum(aggregate(scores, 0D, (a, b) -> a + b))",
    ).first()
    n_words, n_passages, total_score = (1 + (value or 0) for value in sums)
    return NullDistribution(rate=n_passages / n_words, decay=n_passages / total_score)


def _fit_platt_scaling(
    held_out_df: DataFrame, null_dist: NullDistribution
) -> tuple[float, float]:
    """Return the Platt scaling intercept and slope that map evidence to log-odds, fitted on bins of width 0.01."""

    def bin_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            values = map(
                null_dist.evidence,
                batch["scores"].to_pylist(),
                batch["n_words"].to_pylist(),
            )
            yield {
                "evidence": [round(value, 2) for value in values],
                "label": batch["label"],
            }

    bins_df = (
        map_partitions(held_out_df, bin_evidence, "evidence double, label int")
        .groupBy("evidence", "label")
        .count()
    )
    values, labels, counts = (
        np.array(sorted(collect_small(bins_df, "steps of evidence"))).reshape(-1, 3).T
    )
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    if not (n_toxic and n_clean and values.any()):
        return -10.0, 0.0

    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones_like(values), values])
    weights = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(design @ weights)
        hessian = design.T * (counts * fitted * (1 - fitted)) @ design + 1e-3 * np.eye(
            2
        )
        weights += np.linalg.solve(hessian, design.T @ (counts * (targets - fitted)))
    # Clamp so that a text with no evidence is never classified as toxic and more evidence never lowers the score.
    return min(float(weights[0]), -0.1), max(float(weights[1]), 0.0)
