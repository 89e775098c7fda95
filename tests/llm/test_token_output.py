"""Test word-level tokenization, Simple-8b files and sequence packing against the library's full-text encoding."""

import itertools
import json
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dunwright.llm import queries, simple8b, tokenizing
from dunwright.llm.packing import (
    HarmonicBins,
    assemble_sequences,
    pack_documents,
    piece_lengths,
)
from dunwright.llm.token_files import Shard, read_token_files, write_token_files
from dunwright.llm.tokenizing import Vocabulary, encoder_for
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    documents,
    generate_text,
    with_conflicting_columns,
)


def encode_with_library(
    vocabulary: Vocabulary, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def encode_with_project_tokenizer(
    vocabulary: Vocabulary, texts: list[str]
) -> list[list[int]]:
    ids, offsets = encoder_for(vocabulary).encode(pa.array(texts), end_id=7)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", [queries.PACKING_VOCABULARY, queries.FILE_VOCABULARY])
def test_word_level_encoding_matches_library(spark, monkeypatch, name):
    rng = random.Random(0)
    vocabulary = Vocabulary.read(spark, name)
    alphabet = [*"ab SΣ \n\t'.,1à́  　᠎\x1c", "'s", "'ll", "the"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(alphabet, k=20)) for _ in range(3000)),
    ]
    assert encode_with_project_tokenizer(vocabulary, texts) == encode_with_library(
        vocabulary, texts, 7
    )
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 0)
    assert encode_with_project_tokenizer(vocabulary, texts[:50]) == encode_with_library(
        vocabulary, texts[:50], 7
    )


def test_unsplittable_tokenizer_falls_back_to_full_text_encoding(spark):
    definition = json.loads(Vocabulary.read(spark, queries.PACKING_VOCABULARY).content)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary("prefixing", json.dumps(definition).encode())
    assert encode_with_project_tokenizer(
        vocabulary, ["one, two\nthree"]
    ) == encode_with_library(vocabulary, ["one, two\nthree"], 7)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 1500)), max_size=6),
    st.randoms(),
)
def test_simple8b_round_trips_any_range(runs, rng):
    np_rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(np_rng.integers(0, 1 << bits, length) for bits, length in runs)]
    ).astype(np.uint32)
    encoded, (start, end) = simple8b.encode(ids), sorted(
        rng.randint(0, len(ids)) for _ in range(2)
    )
    assert encoded.decode(0, len(ids)).tolist() == ids.tolist()
    assert encoded.decode(start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("selector", range(15))
def test_each_selector_fills_one_word(selector):
    ids = np.full(
        simple8b.SELECTOR_COUNTS[selector],
        (1 << simple8b.SELECTOR_WIDTHS[selector]) // 2,
        np.uint32,
    )
    assert (simple8b.encode(ids).words >> 60).tolist() == [selector]


def test_rare_large_ids_are_escaped_without_increasing_bit_width():
    ids = np.tile(np.array([200] * 31 + [50_256], np.uint32), 40_000)
    encoded = simple8b.encode(ids)
    assert (
        encoded.marker == 255
        and len(encoded.escapes) == 40_000
        and len(encoded.words) < len(ids) / 6.9
    )
    assert np.array_equal(encoded.decode(0, len(ids)), ids)


def test_token_files_store_edge_case_documents_in_id_order(spark, output):
    vocabulary = Vocabulary.read(spark, queries.FILE_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 9 + " " * 5_000_000,
        generate_text(0, 5000),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(-3, len(texts) - 6), 500, 500, None]
    docs = with_conflicting_columns(documents(spark, texts[::-1], doc_ids[::-1]))
    write_token_files(
        docs, f"{output} with space", vocabulary, end_id=1, shard_tokens=2
    )
    shards = sorted(Path(f"{output} with space/shards").glob("*.s8b"))
    # Simulate a partially written shard left behind by a lost executor.
    shards[0].with_name("0000000-00000-lost.s8b").write_bytes(
        shards[0].read_bytes()[:70]
    )

    rows = sorted(
        read_token_files(spark, f"{output} with space").collect(),
        key=lambda row: row.start,
    )
    expected = encode_with_library(vocabulary, texts, 1)
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == list(
        zip(doc_ids, expected, strict=True)
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        itertools.accumulate(map(len, expected))
    )
    assert len(shards) > 1
    with pytest.raises(ValueError):
        Shard.parse(shards[0].read_bytes()[:70])


def test_empty_input_produces_no_tokens_or_pieces(spark, output):
    vocabulary = Vocabulary.read(spark, queries.FILE_VOCABULARY)
    write_token_files(documents(spark, []), output, vocabulary, end_id=1)
    assert read_token_files(spark, output).collect() == []
    assert pack_documents(documents(spark, []), vocabulary, 0).collect() == []


def test_stored_tokens_match_library_encoding(spark, sample, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = sorted(queries.read_corpus_table(spark, sample).collect())
    encodings = encode_with_library(
        Vocabulary.read(spark, queries.FILE_VOCABULARY), [row.text for row in docs], 1
    )
    starts = itertools.accumulate(map(len, encodings), initial=0)
    expected = [
        (row.doc_id, next(starts), len(ids), checksum(ids))
        for row, ids in zip(docs, encodings, strict=True)
    ]
    assert sorted(queries.stored_tokens(spark, sample).collect()) == expected


def test_document_remainder_is_split_only_below_min_fill():
    assert list(piece_lengths(2 * 1024 + 600, 1024, min_fill=0.9)) == [
        1024,
        1024,
        512,
        88,
    ]
    assert list(piece_lengths(2 * 1024 + 600, 1024, min_fill=0)) == [1024, 1024, 600]
    assert [list(piece_lengths(length, 1024, 0.9)) for length in (1, 500, 1000)] == [
        [1],
        [500],
        [1000],
    ]


def test_full_bin_piece_count_matches_size_class():
    bins = HarmonicBins(1024, 0.9)
    lengths = list(range(1, 2100))
    full_bins = [
        pieces
        for length in lengths
        for pieces in bins.add(length, np.zeros(length, np.uint32))
    ]
    assert all(
        {1024 // piece.length for piece in pieces} == {len(pieces)}
        for pieces in full_bins
    )
    sizes = [
        sum(piece.length for piece in pieces) for pieces in full_bins + bins.remainder()
    ]
    assert (
        sum(sizes) == sum(lengths)
        and max(sizes) == 1024
        and min(sizes[: len(full_bins)]) >= 0.9 * 1024
    )


def test_packing_preserves_all_tokens_of_edge_case_documents(spark):
    vocabulary = Vocabulary.read(spark, queries.PACKING_VOCABULARY)
    texts = [*EDGE_CASE_TEXTS, "word", generate_text(0, 30_000)]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *[3] * len(EDGE_CASE_TEXTS), 4])
    ).repartition(3, "text")
    pieces = pack_documents(docs, vocabulary, 0, capacity=24)
    sequences = assemble_sequences(pieces, pad_id=99_999, capacity=24).collect()
    token_counts = Counter(
        token_id
        for row in sequences
        for token_id in unpack_token_ids(row.ids)[: row.n_tokens]
    )
    assert token_counts == Counter(
        itertools.chain(*encode_with_library(vocabulary, texts, 0))
    )
    for row in sequences:
        assert unpack_token_ids(row.ids)[row.n_tokens :] == [99_999] * (
            0 if row.n_tokens.bit_count() == 1 else 24 - row.n_tokens
        )


def test_packed_sequences_have_contiguous_pieces_and_little_padding(spark, sample):
    texts = dict(
        queries.read_corpus_table(spark, sample).select("doc_id", "text").collect()
    )
    vocabulary = Vocabulary.read(spark, queries.PACKING_VOCABULARY)
    tokens_by_doc = dict(
        zip(
            texts, encode_with_library(vocabulary, list(texts.values()), 0), strict=True
        )
    )
    pieces = queries.packed_sequences(spark, sample).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.98 * 1024 * len(sequence_lengths)
