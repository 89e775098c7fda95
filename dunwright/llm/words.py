"""Vectorized, case-insensitive word splitting and hashing for text in any script."""

from __future__ import annotations

import functools
import sys

import numpy as np
import pyarrow as pa
import regex

from dunwright.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    code_points,
    powers,
    mix_hashes,
)
from dunwright.llm.tasks import CHUNK_BYTES

BLANK = ord(" ")

# Each worker caches enough hash weights for one chunk plus the spaces that separate its texts.
CACHED_WEIGHTS_LENGTH = CHUNK_BYTES + (1 << 16)


class Words:
    """The words (runs of letters and combining marks) in a batch of texts.

    The texts are concatenated into one lowercased buffer, separated and padded by spaces, with all non-word
    characters replaced by spaces. `starts` and `ends` are word offsets into that buffer, `text_starts` holds
    the offset of each text, and text `i` contains the words in `[bounds[i], bounds[i + 1])`.
    """

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        folded = _case_folding_table().take(code_points(" ".join(["", *strings, ""])))
        in_word = folded != BLANK
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = (
            lengths_to_offsets([len(string) + 1 for string in strings]) + 1
        )
        self.bounds = self.starts.searchsorted(self.text_starts)

        base_powers, self._falling = (
            _cached_hash_weights()
            if len(folded) <= CACHED_WEIGHTS_LENGTH
            else _hash_weights(len(folded))
        )
        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.multiply(folded, base_powers[: len(folded)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit polynomial hash of each span of the buffer."""
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._falling[starts]
        )


def _hash_weights(length: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(HASH_BASE, length), powers(pow(HASH_BASE, -1, 1 << 64), length)


@functools.cache
def _cached_hash_weights() -> tuple[np.ndarray, np.ndarray]:
    return _hash_weights(CACHED_WEIGHTS_LENGTH)


@functools.cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps word characters to lowercase and all others to a space."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    letters = "".join(regex.findall(r"[\p{L}\p{M}]+", all_chars))
    table = np.full(sys.maxunicode + 1, BLANK, np.uint32)
    table[code_points(letters)] = [ord(letter.lower()[0]) for letter in letters]
    return table
