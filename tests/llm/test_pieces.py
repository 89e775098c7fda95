"""Test encoding and decoding against the SentencePiece library for BPE and unigram models."""

import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from dunwright.llm import queries
from dunwright.llm.arrays import lengths_to_offsets
from dunwright.llm.pieces import (
    BPE,
    UNIGRAM,
    PieceCodec,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
)
from dunwright.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_tiny_model(model_type: int, seed: int) -> bytes:
    """Serialize a synthetic model with random pieces over a two-letter alphabet, tied scores and no byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(seed)
    texts = {
        rng.choice(["", "▁"]) + "".join(rng.choices("ab", k=rng.randint(1, 5)))
        for _ in range(60)
    } | set("▁ab")
    pieces = [
        serialize_piece("<unk>", 0, piece_type=2),
        *(serialize_piece(text, -rng.randint(1, 12)) for text in sorted(texts)),
    ]
    return (
        b"".join(pieces)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


def assert_same_as_library(model_proto: bytes, texts: list[str]) -> None:
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids, offsets = codec.encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == reference.encode(texts)
    assert codec.decode(ids, offsets) == [
        reference.decode(reference.encode(text)) for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark) -> Vocabulary:
    return Vocabulary.read(spark, queries.PIECE_MODEL)


def test_bpe_matches_library_on_edge_case_and_random_texts(model):
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_proto=model.content)
    random_texts = [
        reference.decode([rng.randrange(259, 32_000) for _ in range(30)])
        for _ in range(500)
    ]
    char_runs = [
        character * length + "x" for character in " a-=." for length in range(1, 70)
    ]
    assert_same_as_library(
        model.content,
        [
            *EDGE_CASE_TEXTS[1:],
            *random_texts,
            *char_runs,
            "a▁b",
            generate_text(0, 1500).replace(" ", ""),
        ],
    )


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_matches_library_with_tied_scores_and_unknown_characters(kind, seed):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("ab ?", [9, 9, 2, 2], k=length % 40))
        for length in range(400)
    ]
    assert_same_as_library(make_tiny_model(kind, seed), texts)


def test_decoding_arbitrary_ids_matches_library(model):
    rng = random.Random(0)
    reference = SentencePieceProcessor(model_proto=model.content)
    sequences = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(length % 9)]
        for length in range(2000)
    ]
    ids = np.array(
        [token_id for sequence in sequences for token_id in sequence] + [32_000],
        np.uint32,
    )
    actual = PieceCodec(model.content).decode(
        ids, lengths_to_offsets([*map(len, sequences), 1])
    )
    assert actual == [
        reference.decode(sequence) for sequence in [*sequences, [reference.unk_id()]]
    ]


def test_edge_case_and_long_texts_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, "word", generate_text(0, 1_000_000)]
    docs_df = with_conflicting_columns(documents(spark, texts)).withColumn(
        "ids", encode_pieces("text", model)
    )
    actual = docs_df.select("ids", decode_pieces("ids", model)).collect()
    assert [text for _, text in actual] == [
        text or "" for text in texts
    ] and unpack_token_ids(actual[0].ids) == []
    assert docs_df.limit(0).collect() == []


def test_lossy_encoding_fails_round_trip_check(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "a b", "a b", "a▁b"], [None, 1, 1, 2])
    )
    actual = encode_and_verify(docs_df, model).collect()
    assert [(row.doc_id, row.round_trip) for row in actual] == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
    ]
    assert (
        actual[1].ids == actual[3].ids
        and encode_and_verify(docs_df.limit(0), model).collect() == []
    )


def test_sentence_pieces_matches_library_ids(spark, sample, model):
    reference = SentencePieceProcessor(model_proto=model.content)
    expected = []
    for row in queries.read_corpus_table(spark, sample).collect():
        ids = np.array(reference.encode(row.text), "<u4")
        expected.append((row.doc_id, len(ids), zlib.crc32(ids), True))
    assert sorted(queries.sentence_pieces(spark, sample).collect()) == sorted(expected)
