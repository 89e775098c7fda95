"""Pack tokenized documents into training sequences using Harmonic bin packing (Lee and Lee, 1985).

A piece belongs to size class k if it is longer than 1/(k+1) and at most 1/k of the capacity. A sequence of that
class holds exactly k pieces. No sorting or searching is needed, so each task packs its own partition in a streaming
pass without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.llm.frames import ROW_BITS
from dunwright.llm.tasks import Columns, chunks, map_partitions, sanitize_text
from dunwright.llm.tokenizing import (
    ENCODING_CHUNK_BYTES,
    TOKEN_ID,
    Vocabulary,
    encoder_for,
)

PLACED_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


class Piece(NamedTuple):
    """A slice of `length` token ids at offset `start` in a document with `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def piece_lengths(n_tokens: int, capacity: int, min_fill: float) -> Iterator[int]:
    """Yield a document's piece lengths: full sequences first, then pieces filling at least `min_fill` of a slot.

    A remainder below that threshold is split: one piece fills a slot of the next class and the rest is reclassified.
    """
    while n_tokens:
        length = min(n_tokens, capacity)
        size_class = capacity // length
        if length * size_class < min_fill * capacity:
            length = capacity // (size_class + 1)
        yield length
        n_tokens -= length


class HarmonicBins:
    """An online bin packer that keeps one open sequence per size class."""

    def __init__(self, capacity: int, min_fill: float):
        self._capacity = capacity
        self._min_fill = min_fill
        self._open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> Iterator[list[Piece]]:
        """Add a document's pieces to the bins and yield any completed sequences."""
        start = 0
        for length in piece_lengths(len(token_ids), self._capacity, self._min_fill):
            size_class = self._capacity // length
            self._open[size_class].append(
                Piece(
                    doc_id,
                    start,
                    length,
                    len(token_ids),
                    token_ids[start : start + length].tobytes(),
                )
            )
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)
            start += length

    def remainder(self) -> list[list[Piece]]:
        """Repack the pieces of the incomplete sequences using first-fit decreasing."""
        sequences, remaining_capacity = [], []
        for piece in sorted(
            (piece for pieces in self._open.values() for piece in pieces),
            key=lambda piece: -piece.length,
        ):
            bin_index = next(
                (
                    i
                    for i, available in enumerate(remaining_capacity)
                    if available >= piece.length
                ),
                len(remaining_capacity),
            )
            if bin_index == len(remaining_capacity):
                sequences.append([])
                remaining_capacity.append(self._capacity)
            sequences[bin_index].append(piece)
            remaining_capacity[bin_index] -= piece.length
        return sequences


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 1024,
    min_fill: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece with its position in the document, `ids`, `sequence_id` and `offset` in the sequence.

    Each token is in exactly one piece. Every row is a separate document regardless of its id, and a null or empty text
    encodes to `end_id`. Single-class sequences are at least `min_fill` full; 0 only splits documents over `capacity`.

    Sequence ids are not consecutive and depend on how `docs` is partitioned. No sequence spans two tasks, so a
    retried task replaces only its own sequences. Persist the result if it will be read more than once.
    """
    if capacity < 1 or not 0 <= min_fill <= 1:
        raise ValueError("The capacity must be positive, and min_fill between 0 and 1.")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bins = HarmonicBins(capacity, min_fill)
        sequence_ids = None
        for batch in batches:
            sequence_ids = sequence_ids or count(
                batch["partition"][0].as_py() << ROW_BITS
            )
            for chunk in chunks(batch["text"], ENCODING_CHUNK_BYTES):
                ids, offsets = encoder_for(broadcast_vocab.value).encode(
                    batch["text"][chunk], end_id
                )
                doc_spans = zip(
                    batch["doc_id"][chunk].to_pylist(), pairwise(offsets), strict=True
                )
                completed_sequences = (
                    pieces
                    for doc_id, (start, end) in doc_spans
                    for pieces in bins.add(doc_id, ids[start:end])
                )
                yield _to_placement_columns(completed_sequences, sequence_ids)
        yield _to_placement_columns(bins.remainder(), sequence_ids)

    input_df = docs.select(
        F.col(id_column).cast("long"),
        sanitize_text(text_column),
        F.spark_partition_id(),
    )
    return map_partitions(
        input_df.toDF("doc_id", "text", "partition"),
        pack_partition,
        PLACED_PIECE_SCHEMA,
    )


def _to_placement_columns(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> Columns:
    rows = []
    for pieces in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    column_names = (*Piece._fields, "sequence_id", "offset")
    return {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per sequence with its `ids`, token count before padding, and piece `offsets`.

    A sequence is padded to `capacity` unless its length is a power of two, which can be batched without padding.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.lit(np.full(capacity, pad_id, TOKEN_ID).tobytes()).substr(
        F.lit(1), pad_length * TOKEN_ID.itemsize
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )
