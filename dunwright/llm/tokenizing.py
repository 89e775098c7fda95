"""Tokenize text, using a cache to avoid re-encoding repeated words.

Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import functools
import hashlib
import os
import string
import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dunwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary,
    concat_ranges,
)
from dunwright.sources.files import Folder

TOKEN_ID = np.dtype("<u4")

# Larger chunks contain more repeated words, and encoding uses less memory per byte than other text operations.
ENCODING_CHUNK_BYTES = 3 << 20

# Per-worker word cache limits: its size in bytes, and the number of Arrow chunks allowed before compaction.
CACHE_BYTES = 32 << 20
CACHE_PIECES = 256

# The overhead of a tokenizer call exceeds the cost of encoding a word, so words and texts are batched.
ENCODE_BATCH_SIZE = 256
NEW_WORD_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. Shipped with the job, so executors do not need a local copy."""

    digest: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def read(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> Vocabulary:
        """Read a tokenizer file from `folder` (default `$TOKENIZER_DIR`). Paths without a URI scheme are local."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise FileNotFoundError(
                f"Name the folder that holds {name}, or set TOKENIZER_DIR."
            )
        content = Folder(
            spark, folder if "://" in folder else f"file://{os.path.abspath(folder)}"
        ).read_bytes(name)
        return cls(hashlib.sha256(content).hexdigest(), content)


class WordwiseEncoder:
    """Splits texts into words at boundaries that no token can span, and caches each word's token ids.

    `boundary_table[a, b]` is true if splitting between bytes `a` and `b` leaves the token ids unchanged.
    `encode_words` returns the token ids and offsets for a list of words.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        boundary_table: np.ndarray,
    ):
        self._encode_words = encode_words
        self._may_cut = boundary_table.ravel()
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets for `texts`, appending `end_id` to each text if provided."""
        data, offsets = flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = flatten_binary(
            self._ids_of(words.dictionary).take(words.indices)
        )
        ids = id_bytes.view(TOKEN_ID)
        offsets = id_offsets[word_offsets.searchsorted(offsets)] // TOKEN_ID.itemsize
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct `words`. The hash table is built on `words` to avoid hashing the large cache."""
        words = words.cast(pa.binary())
        indices = pc.index_in(self._known["word"], value_set=words)
        ids = self._known["ids"].filter(indices.is_valid()).chunks
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(words)) == 0
        )
        for start in range(0, len(cache_misses), NEW_WORD_BATCH_SIZE):
            new_words = words.take(cache_misses[start : start + NEW_WORD_BATCH_SIZE])
            word_strings = (
                new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            ids.append(
                to_binary_array(*self._encode_words(word_strings)).cast(pa.binary())
            )
            self._remember(pa.table({"word": new_words, "ids": ids[-1]}))
        input_order = np.argsort(np.concatenate([cache_hits, cache_misses]))
        return (
            pa.chunked_array(ids, pa.binary())
            .combine_chunks()
            .take(input_order)
            .cast(pa.large_binary())
        )

    def _remember(self, entries: pa.Table) -> None:
        """Cache `entries`. When full, evict the newest quarter: frequent words appear early, so late ones rarely recur."""
        cache = pa.concat_tables([self._known, entries])
        while cache.nbytes > CACHE_BYTES and len(cache):
            cache = cache[: 3 * len(cache) // 4]
        self._known = (
            cache.combine_chunks() if cache["word"].num_chunks > CACHE_PIECES else cache
        )


@functools.lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> WordwiseEncoder:
    """Return this worker's cached encoder for a Hugging Face `tokenizers` file.

    No special tokens are added, and any that appear in the input are encoded as plain text. Falls back to
    encoding whole texts if splitting into words changes the token ids of a probe text.
    """
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    word_encoder = WordwiseEncoder(
        functools.partial(_encode_concatenated, tokenizer), _word_boundary_table()
    )
    text_encoder = WordwiseEncoder(
        functools.partial(_encode_separately, tokenizer), np.zeros((256, 256), bool)
    )
    separators = string.punctuation + " \n"
    probe = pa.array(
        ["".join(f"It{sep}s 10{sep} e{sep}{sep}g\n\n  Né{sep}\t" for sep in separators)]
    )
    return (
        word_encoder
        if np.array_equal(word_encoder.encode(probe)[0], text_encoder.encode(probe)[0])
        else text_encoder
    )


def _encode_separately(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    batches = (
        texts[start : start + ENCODE_BATCH_SIZE]
        for start in range(0, len(texts), ENCODE_BATCH_SIZE)
    )
    ids = [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID), lengths_to_offsets(
        list(map(len, ids))
    )


def _encode_concatenated(
    tokenizer: Tokenizer, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_encode_separately`, but concatenate words that start with a space or newline and end in an alphanumeric.

    The words join at boundaries from `_word_boundary_table`, so their token ids are unchanged. Token offsets
    map each token back to its word.
    """
    can_join = np.array([word[0] in " \n" and word[-1].isalnum() for word in words])
    concat_indices = np.flatnonzero(can_join)
    separate_indices = np.flatnonzero(~can_join)
    separate_ids, separate_offsets = _encode_separately(
        tokenizer, [words[index] for index in separate_indices]
    )
    ids = [separate_ids]
    sizes = [np.diff(separate_offsets)]
    for start in range(0, len(concat_indices), ENCODE_BATCH_SIZE):
        batch = [
            words[index]
            for index in concat_indices[start : start + ENCODE_BATCH_SIZE].tolist()
        ]
        encoding = tokenizer.encode("".join(batch), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        ids.append(np.array(encoding.ids, TOKEN_ID))
        sizes.append(
            np.diff(
                token_starts.searchsorted(lengths_to_offsets(list(map(len, batch))))
            )
        )

    sizes = np.concatenate(sizes)
    input_order = np.argsort(np.concatenate([separate_indices, concat_indices]))
    return np.concatenate(ids)[
        concat_ranges(lengths_to_offsets(sizes)[input_order], sizes[input_order])
    ], lengths_to_offsets(sizes[input_order])


def _word_boundary_table() -> np.ndarray:
    """Flag byte pairs to split: non-whitespace then a space or newline, or an ASCII letter then punctuation."""

    def byte_mask(values: Iterable[int]) -> np.ndarray:
        return np.isin(np.arange(256), list(values))

    ends_whitespace = byte_mask(
        char.encode()[-1]
        for char in filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    is_letter = byte_mask(string.ascii_letters.encode())
    is_punctuation = byte_mask(string.punctuation.encode())
    return np.outer(~ends_whitespace, byte_mask(b" \n")) | np.outer(
        is_letter, is_punctuation
    )
