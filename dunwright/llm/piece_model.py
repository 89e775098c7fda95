"""Sorted NumPy lookup tables for a SentencePiece vocabulary, and Viterbi segmentation over them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from dunwright.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    code_points,
    find_sorted,
    powers,
    concat_ranges,
    mix_hashes,
)

NO_PIECE = -1
# Number of entries in the cache of BPE pair compatibility results.
PAIR_CACHE_SIZE = 1 << 21


class PieceTable:
    """Pieces sorted by hash. A piece is referenced by its table index; `ids` maps indices to the model's token ids."""

    def __init__(
        self, ids: Sequence[int], texts: Sequence[str], scores: Sequence[float]
    ):
        lengths = np.array([len(text) for text in texts])
        offsets = lengths_to_offsets(lengths)
        self.longest = int(lengths.max())
        self._weights = powers(HASH_BASE, self.longest + 1)
        exponents = -concat_ranges(1 - lengths, lengths)
        keys = np.add.reduceat(
            (code_points("".join(texts)) + 1) * self._weights[exponents], offsets[:-1]
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.lengths = lengths[order]
        self.ids = np.array(ids)[order]
        self.texts = [texts[index] for index in order]
        self.scores = np.array(scores, np.float32)[order]

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the piece formed by concatenating each pair, or `NO_PIECE` if there is none."""
        return find_sorted(
            self.keys,
            self.keys[left] * self._weights[self.lengths[right]] + self.keys[right],
        )


class UnigramScores:
    """Unigram scoring: each piece scores its log-probability, and an unknown character scores below any piece."""

    UNKNOWN_PENALTY = 10

    def __init__(self, table: PieceTable):
        self._scores = np.append(
            table.scores, table.scores.min() - self.UNKNOWN_PENALTY
        )

    def __call__(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._scores[pieces]


class MergeScores:
    """BPE scoring: a transition scores 0 if BPE would produce its two pieces unchanged, and -inf otherwise.

    BPE model scores are merge ranks, so summing them gives a different segmentation than applying the merges. However,
    a sequence is the BPE encoding if and only if each adjacent pair is the encoding of its own text (Berglund and van
    der Merwe, "Formalizing BPE Tokenization", 2023). The correct path is therefore the only one with a finite score.
    """

    def __init__(self, table: PieceTable):
        self._table = table
        self._priority = np.append(table.scores, -np.inf)
        piece_to_index = {text: index for index, text in enumerate(table.texts)}
        priorities = dict(zip(table.texts, table.scores.tolist(), strict=True))
        # For each merge step of each piece's text, record the first symbol, last symbol and next merge's priority.
        self._first, self._last = np.full(
            (2, len(piece_to_index), table.longest), NO_PIECE, np.int32
        )
        self._next = np.full((len(piece_to_index), table.longest), -np.inf)
        self._reachable = np.ones(len(piece_to_index) + 1, bool)
        for index, text in enumerate(table.texts):
            symbols = list(text)
            for step in range(len(text)):
                self._first[index, step], self._last[index, step] = (
                    piece_to_index[symbols[0]],
                    piece_to_index[symbols[-1]],
                )
                merge_priorities = [
                    priorities.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (max_priority := max(merge_priorities, default=-np.inf)) == -np.inf:
                    break
                pos = merge_priorities.index(max_priority)
                self._next[index, step], symbols[pos : pos + 2] = max_priority, [
                    symbols[pos] + symbols[pos + 1]
                ]
            self._reachable[index] = len(symbols) == 1
        self._remembered = np.full(PAIR_CACHE_SIZE, -1, np.int64)

    def __call__(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        allowed = self._reachable[pieces]
        pair_indices = np.flatnonzero(
            allowed & (previous != NO_PIECE) & (pieces != NO_PIECE)
        )
        allowed[pair_indices] = self._recall(
            previous[pair_indices].astype(np.int64), pieces[pair_indices]
        )
        return np.where(allowed, 0, -np.inf)

    def _recall(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize `_stay_apart` in a direct-mapped cache. Each entry is a pair key with the result in the low bit."""
        pair_keys = left * len(self._reachable) + right
        slots = (mix_hashes(pair_keys.view(np.uint64)) % PAIR_CACHE_SIZE).view(np.int64)
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            self._remembered[slots[misses]] = entries[misses] = pair_keys[
                misses
            ] << 1 | self._stay_apart(left[misses], right[misses])
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge crosses the pair's boundary by replaying merges in priority order, leftmost on ties."""
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            left_priority = self._next[left, left_step]
            right_priority = self._next[right, right_step]
            boundary_priority = self._priority[
                self._table.joined(
                    self._last[left, left_step], self._first[right, right_step]
                )
            ]
            crosses_boundary = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_compatible[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            left_first = left_priority >= right_priority
            left_step = (left_step + left_first)[active]
            right_step = (right_step + ~left_first)[active]
            pending = pending[active]
            left = left[active]
            right = right[active]
        return is_compatible


def viterbi(
    words: np.ndarray, table: PieceTable, step_scores: UnigramScores | MergeScores
) -> tuple[np.ndarray, ...]:
    """Segment equal-length words, given as a matrix of code points with one column per word.

    Returns a boolean mask of piece end positions and a matrix of those pieces. `NO_PIECE` marks an unknown character.
    """
    length, n_words = words.shape
    columns = np.arange(n_words)
    best_scores = np.zeros((length + 1, n_words), np.float32)
    backpointers = np.full((length + 1, n_words), NO_PIECE, np.int32)
    # Row k holds the rolling hashes of the substrings of length `longest - k` that end at the current position.
    hashes = np.zeros((table.longest + 1, n_words), np.uint64)
    for end in range(1, length + 1):
        lookback = min(end, table.longest)
        hashes[-lookback - 1 : -1] = hashes[-lookback:] * np.uint64(HASH_BASE) + (
            words[end - 1] + 1
        )
        pieces = find_sorted(table.keys, hashes[-lookback - 1 : -1])
        valid = pieces != NO_PIECE
        valid[-1] = True
        path_scores = np.full(pieces.shape, -np.inf, np.float32)
        path_scores[valid] = best_scores[end - lookback : end][valid] + step_scores(
            backpointers[end - lookback : end][valid], pieces[valid]
        )
        best_rows = path_scores.argmax(axis=0)
        best_scores[end], backpointers[end] = (
            path_scores[best_rows, columns],
            pieces[best_rows, columns],
        )

    piece_lengths = np.append(table.lengths, 1)
    is_end = np.zeros((length + 1, n_words), bool)
    ends = np.full(n_words, length)
    while len(columns):
        is_end[ends, columns] = True
        ends = ends - piece_lengths[backpointers[ends, columns]]
        ends, columns = ends[ends > 0], columns[ends > 0]
    return is_end[1:], backpointers[1:]
