"""SentencePiece encoding and decoding for unigram and BPE models, using a batched Viterbi search.

The `sentencepiece` library is only used to load the model and normalise text. Texts are split at boundaries that no
piece can span, and distinct words of the same length are segmented as a batch.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dunwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    code_points,
    flatten_binary,
    concat_ranges,
)
from dunwright.llm.piece_model import (
    NO_PIECE,
    MergeScores,
    PieceTable,
    UnigramScores,
    viterbi,
)
from dunwright.llm.tasks import Columns, chunks, map_rows, map_partitions, sanitize_text
from dunwright.llm.tokenizing import (
    ENCODING_CHUNK_BYTES,
    TOKEN_ID,
    Vocabulary,
    WordwiseEncoder,
)

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Protobuf field numbers of the trainer spec and its model type, followed by the model type enum values.
TRAINER_FIELD, KIND_FIELD = 2, 3
UNIGRAM, BPE = 1, 2

WORD_BATCH_SIZE = 4096
ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(text: Column | str, model: Vocabulary) -> Column:
    """Encode each full text as little-endian uint32 token ids. A null or empty text produces no ids."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> Columns:
        return {"ids": to_binary_array(*codec_for(broadcast_model.value).encode(texts))}

    return map_rows(
        encode_batch, "ids binary", sanitize_text(text), budget=ENCODING_CHUNK_BYTES
    )["ids"]


def decode_pieces(ids: Column | str, model: Vocabulary) -> Column:
    """Decode token ids from `encode_pieces` to text. Null decodes to an empty string.

    Control pieces produce no text, and out-of-range ids decode as the unknown piece. The output reflects the
    model's normalisation, so U+2581 becomes a space.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def decode_batch(values: pa.Array) -> Columns:
        data, offsets = flatten_binary(values)
        return {
            "text": codec_for(broadcast_model.value).decode(
                data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize
            )
        }

    return map_rows(
        decode_batch,
        "text string",
        F.coalesce(ids, F.lit(b"")),
        budget=ENCODING_CHUNK_BYTES,
    )["text"]


def encode_and_verify(
    docs: DataFrame,
    model: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `ids` (as in `encode_pieces`) and whether they decode to its text (`round_trip`).

    Encoding and decoding run chunk by chunk in one worker, which uses far less memory than chaining the two UDFs.
    Rows are processed independently, regardless of their ids.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            codec = codec_for(broadcast_model.value)
            for chunk in chunks(batch["text"], ENCODING_CHUNK_BYTES):
                ids, offsets = codec.encode(batch["text"][chunk])
                matches_input = list(
                    map(
                        str.__eq__,
                        codec.decode(ids, offsets),
                        batch["text"][chunk].to_pylist(),
                    )
                )
                yield {
                    "doc_id": batch["doc_id"][chunk],
                    "ids": to_binary_array(ids, offsets),
                    "round_trip": matches_input,
                }

    input_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return map_partitions(
        input_df, verify_partition, "doc_id long, ids binary, round_trip boolean"
    )


@functools.lru_cache(maxsize=1)
def codec_for(model: Vocabulary) -> PieceCodec:
    """Return the codec for `model`, cached per worker."""
    return PieceCodec(model.content)


class PieceCodec:
    """Encodes and decodes batches of texts. Uses plain spaces internally instead of `SPACE_MARK`."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        model_type = dict(_fields(dict(_fields(content)).get(TRAINER_FIELD, b""))).get(
            KIND_FIELD, UNIGRAM
        )
        if model_type not in (UNIGRAM, BPE):
            raise ValueError("Only unigram and BPE models are supported.")

        texts, self._byte_ids, surfaces = {}, {}, []
        for token_id in range(len(model)):
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                if not model.is_unused(token_id):
                    texts[token_id] = piece.replace(SPACE_MARK, " ")
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._adds_space = model.normalize("a").startswith(SPACE_MARK)
        self._table = PieceTable(
            list(texts),
            list(texts.values()),
            [model.get_score(token_id) for token_id in texts],
        )
        self._kind = model_type
        self._words = WordwiseEncoder(
            self._encode_words, _splittable_byte_pairs(self._table.texts)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        normalised = [
            self._model.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        ids, offsets = self._words.encode(pa.array(normalised, pa.large_string()))
        if self._byte_ids:
            return ids, offsets
        # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._model.unk_id()) | (
            ids[:-1] != self._model.unk_id()
        )
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode a flat array of token ids and per-text offsets into texts."""
        ids = np.where(ids < len(self._surfaces), ids, self._model.unk_id())
        data, byte_offsets = flatten_binary(self._surfaces.take(ids))
        # Control pieces have no bytes. Split on them so that the bytes on either side cannot form one character.
        run_offsets = np.union1d(offsets, np.flatnonzero(np.diff(byte_offsets) == 0))
        runs = list(
            map(
                _decode_utf8,
                to_binary_array(data, byte_offsets[run_offsets]).to_pylist(),
            )
        )
        texts = [
            "".join(runs[start:end])
            for start, end in pairwise(run_offsets.searchsorted(offsets))
        ]
        first_token_indices = (
            byte_offsets.searchsorted(byte_offsets[offsets[:-1]], "right") - 1
        )
        return [
            text[1:] if text and self._has_added_space(int(ids[index])) else text
            for text, index in zip(texts, first_token_indices, strict=True)
        ]

    def _has_added_space(self, first_id: int) -> bool:
        return self._adds_space and self._model.id_to_piece(first_id).startswith(
            SPACE_MARK
        )

    @functools.cached_property
    def _step_scores(self) -> UnigramScores | MergeScores:
        return (
            MergeScores(self._table)
            if self._kind == BPE
            else UnigramScores(self._table)
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        characters = code_points("".join(words))
        lengths = np.array([len(word) for word in words])
        offsets = lengths_to_offsets(lengths)
        is_end = np.zeros(len(characters), bool)
        pieces = np.zeros(len(characters), np.int32)
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            for batch_starts in np.array_split(
                starts, -(-len(starts) // WORD_BATCH_SIZE)
            ):
                positions = batch_starts + np.arange(length)[:, None]
                is_end[positions], pieces[positions] = viterbi(
                    characters[positions], self._table, self._step_scores
                )
        ids, piece_offsets = self._ids_of(pieces[is_end], characters[is_end])
        return ids, piece_offsets[lengths_to_offsets(is_end)[offsets]]

    def _ids_of(
        self, pieces: np.ndarray, last_characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map pieces to token ids and offsets. Unknown characters use byte fallback if the model supports it."""
        is_unknown = pieces == NO_PIECE
        fallbacks = [
            (
                [self._byte_ids[byte] for byte in chr(character).encode()]
                if self._byte_ids
                else [self._model.unk_id()]
            )
            for character in last_characters[is_unknown]
        ]
        token_counts = np.ones(len(pieces), np.int64)
        token_counts[is_unknown] = [len(fallback) for fallback in fallbacks]
        ids = np.repeat(self._table.ids[pieces].astype(TOKEN_ID), token_counts)
        offsets = lengths_to_offsets(token_counts)
        ids[concat_ranges(offsets[:-1][is_unknown], token_counts[is_unknown])] = [
            token_id for fallback in fallbacks for token_id in fallback
        ]
        return ids, offsets


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))


def _splittable_byte_pairs(pieces: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and are never adjacent within a piece."""
    data, offsets = flatten_binary(pa.array(pieces))
    inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
    can_split = np.ones((256, 256), bool)
    can_split[data[inner_positions - 1], data[inner_positions]] = False
    can_split[:, 0x80:0xC0] = False
    return can_split


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
