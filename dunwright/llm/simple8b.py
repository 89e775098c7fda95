"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each word has a 4-bit selector in its top bits that determines how many ids its 60-bit payload holds. Large
outlier ids are escaped: the slot holds a marker, and the id is stored in a separate array. Words never span
blocks, and each block's word and escape offsets are recorded, so any range of ids can be decoded without reading
earlier blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dunwright.llm.arrays import lengths_to_offsets

# Ids per word and bits per id for each selector. A width of zero encodes a run of zeros.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
PAYLOAD_BITS = 60

IDS_PER_BLOCK = 1024
# Number of blocks encoded in one vectorized batch.
BLOCK_BATCH_SIZE = 1024
# The escape marker is the maximum value of whichever of these widths compresses the first blocks best.
MARKER_WIDTHS = (30, 20, 15, 12, 10, 8, 4)
SAMPLE_BLOCKS = 16


@dataclass(frozen=True)
class EncodedIds:
    """Encoded token ids. `offsets` holds each block's word and escape offsets, plus a final row with the totals."""

    marker: int
    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the ids in `[start, end)`, reading only the blocks that contain them."""
        start_block = start // IDS_PER_BLOCK
        end_block = -(-end // IDS_PER_BLOCK)
        (start_word, start_escape), (end_word, end_escape) = self.offsets[
            [start_block, end_block]
        ]
        ids = _unpack(self.words[start_word:end_word])
        ids[ids == self.marker] = self.escapes[start_escape:end_escape]
        return ids[
            start - start_block * IDS_PER_BLOCK : end - start_block * IDS_PER_BLOCK
        ]


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode an array of unsigned 32-bit ids."""
    marker = _choose_escape_marker(ids[: SAMPLE_BLOCKS * IDS_PER_BLOCK])
    words = [np.zeros(0, np.uint64)]
    block_sizes = [np.zeros(0, np.int64)]
    for batch_start in range(0, len(ids), BLOCK_BATCH_SIZE * IDS_PER_BLOCK):
        values = np.minimum(
            ids[batch_start : batch_start + BLOCK_BATCH_SIZE * IDS_PER_BLOCK], marker
        )
        starts, selectors = _choose_words(values)
        words.append(_pack(values, starts, selectors))
        block_sizes.append(np.bincount(starts // IDS_PER_BLOCK))
    word_offsets = lengths_to_offsets(np.concatenate(block_sizes))
    escaped = np.flatnonzero(ids >= marker)
    escape_offsets = escaped.searchsorted(np.arange(len(word_offsets)) * IDS_PER_BLOCK)
    return EncodedIds(
        marker,
        np.column_stack([word_offsets, escape_offsets]),
        np.concatenate(words),
        ids[escaped],
    )


def _choose_escape_marker(sample: np.ndarray) -> int:
    def compute_encoded_size(marker: int) -> int:
        return 8 * len(
            _choose_words(np.minimum(sample, marker))[0]
        ) + 4 * np.count_nonzero(sample >= marker)

    return min(((1 << width) - 1 for width in MARKER_WIDTHS), key=compute_encoded_size)


def _choose_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector. Packing is greedy and vectorized across blocks."""
    selectors = _densest_selectors(values)
    is_start = np.zeros(len(values), bool)
    positions = np.arange(0, len(values), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK != 0) & (positions < len(values))
        ]
    starts = np.flatnonzero(is_start)
    return starts, selectors[starts]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest selector for each start position. If a selector fits, so do all that hold fewer ids."""
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    remaining = np.resize(np.arange(IDS_PER_BLOCK, 0, -1, dtype=np.int16), len(values))
    rolling_max = values
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        step = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
        fits = (rolling_max < 1 << SELECTOR_WIDTHS[selector]) & (
            remaining[: len(rolling_max)] >= int(SELECTOR_COUNTS[selector])
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _pack(values: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        word_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(SELECTOR_COUNTS[selector]):
            payload |= (
                values[word_starts + slot].astype(np.uint64)
                << slot * SELECTOR_WIDTHS[selector]
            )
        words[word_indices] |= payload
    return words


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.empty(offsets[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        word_starts = offsets[word_indices]
        payload = words[word_indices]
        width = SELECTOR_WIDTHS[selector]
        for slot in range(SELECTOR_COUNTS[selector]):
            values[word_starts + slot] = payload >> slot * width & (1 << width) - 1
    return values
