"""Read and write a tokenized corpus as Simple-8b shard files, sorted by document id.

    <folder>/shards/<partition>-<number>-<attempt>.s8b     written by the tasks
    <folder>/manifest/                                     Parquet, one row per committed shard

Each task attempt writes to unique file names, and Spark commits the manifest rows of only one attempt.
At worst, a lost executor leaves an orphan file that is not in the manifest.

Shards are little-endian. The `HEADER` is followed by, in order: the document ids and token counts
(64 bits each), each block's word and escape offsets plus a row of totals (64 bits each), the packed words (64 bits),
the escaped token ids (32 bits), and a null mask with one byte per document (1 if its id is null).
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwright.llm import simple8b
from dunwright.llm.arrays import to_binary_array, lengths_to_offsets, chunk_slices
from dunwright.llm.frames import with_partition_start
from dunwright.llm.tasks import (
    Columns,
    chunks,
    map_partitions,
    get_task_filesystem,
    sanitize_text,
)
from dunwright.llm.tokenizing import ENCODING_CHUNK_BYTES, Vocabulary, encoder_for
from dunwright.session import get_shuffle_partitions
from dunwright.sources.files import Folder

MAGIC = b"S8BIDS01"
# The magic bytes, the escape marker, and the element count of each section in `SECTION_DTYPES`.
HEADER = struct.Struct("<8s7Q")
SECTION_DTYPES = ("<i8", "<i8", "<i8", "<u8", "<u4", "?")

MANIFEST_SCHEMA = "partition long, shard string, start_in_partition long, n_tokens long, n_documents long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
DECODE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Shard:
    """The documents in one shard file. Does not require Spark, so training jobs can also read it."""

    doc_ids: pa.Array
    lengths: np.ndarray
    coded: simple8b.EncodedIds

    def write(self, stream: pa.NativeFile) -> None:
        """Serialize the shard to `stream`."""
        doc_ids = self.doc_ids.fill_null(0).to_numpy()
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        sections = (
            doc_ids,
            self.lengths,
            self.coded.offsets.ravel(),
            self.coded.words,
            self.coded.escapes,
            null_mask,
        )
        stream.write(HEADER.pack(MAGIC, self.coded.marker, *map(len, sections)))
        for section, dtype in zip(sections, SECTION_DTYPES, strict=True):
            stream.write(np.ascontiguousarray(section, dtype))

    @classmethod
    def parse(cls, content: bytes) -> Shard:
        """Parse a shard as a view over `content`. Raise `ValueError` if the file is truncated or is not a shard."""
        if len(content) < HEADER.size or content[: len(MAGIC)] != MAGIC:
            raise ValueError("This is not a token shard.")
        _, marker, *sizes = HEADER.unpack_from(content)
        sections, byte_offset = [], HEADER.size
        for dtype, size in zip(SECTION_DTYPES, sizes, strict=True):
            sections.append(np.frombuffer(content, dtype, size, byte_offset))
            byte_offset += sections[-1].nbytes
        doc_ids, lengths, offsets, words, escapes, null_mask = sections
        encoded = simple8b.EncodedIds(marker, offsets.reshape(-1, 2), words, escapes)
        return cls(pa.array(doc_ids, mask=null_mask), lengths, encoded)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int = 1 << 24,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize `docs` and write them to `folder`, which must be shared by all executors and not contain a corpus.

    Null or empty text is encoded as just `end_id`. Rows with the same id are ordered by text hash, and null ids
    sort last. A shard rolls over at a document boundary shortly after reaching `shard_tokens`.
    """
    spark = docs.sparkSession
    root = Folder(spark, folder).uri()
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in chunks(batch["text"], ENCODING_CHUNK_BYTES):
                token_ids, offsets = encoder_for(broadcast_vocab.value).encode(
                    batch["text"][chunk], end_id
                )
                yield batch["partition"][0].as_py(), batch["doc_id"][
                    chunk
                ].to_pylist(), np.diff(offsets), token_ids

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem = get_task_filesystem(root)
        attempt_id = uuid.uuid4().hex[:12]
        token_offset = 0
        filesystem.create_dir("shards")
        for shard_index, (partition, shard) in enumerate(
            _build_shards(tokenize_batches(batches), shard_tokens)
        ):
            name = f"{partition:07d}-{shard_index:05d}-{attempt_id}.s8b"
            n_tokens = int(shard.lengths.sum())
            with filesystem.open_output_stream(f"shards/{name}") as stream:
                shard.write(stream)
            yield {
                "partition": [partition],
                "shard": [name],
                "start_in_partition": [token_offset],
                "n_tokens": [n_tokens],
                "n_documents": [len(shard.lengths)],
            }
            token_offset += n_tokens

    # Sort before tokenizing, because range partitioning evaluates its input an extra time to sample the bounds.
    texts_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    sorted_df = texts_df.withColumn("version", F.xxhash64("text")).orderBy(
        F.asc_nulls_last("doc_id"), "version"
    )
    partitioned_df = sorted_df.select(
        "doc_id", "text", F.spark_partition_id().alias("partition")
    )
    map_partitions(partitioned_df, write_shards, MANIFEST_SCHEMA).write.parquet(
        f"{root}/manifest"
    )


def _build_shards(
    token_chunks: Iterable[tuple], shard_tokens: int
) -> Iterator[tuple[int, Shard]]:
    """Buffer (partition, document ids, lengths, token ids) chunks, flushing a shard on reaching `shard_tokens`."""

    def encode_shard(shard_chunks: list[tuple]) -> tuple[int, Shard]:
        partitions, doc_ids, lengths, token_ids = zip(*shard_chunks, strict=True)
        flat_doc_ids = pa.array(
            [doc_id for chunk_doc_ids in doc_ids for doc_id in chunk_doc_ids],
            pa.int64(),
        )
        return partitions[0], Shard(
            flat_doc_ids,
            np.concatenate(lengths),
            simple8b.encode(np.concatenate(token_ids)),
        )

    buffer = []
    for chunk in token_chunks:
        buffer.append(chunk)
        if sum(len(token_ids) for *_, token_ids in buffer) >= shard_tokens:
            yield encode_shard(buffer)
            buffer = []
    if buffer:
        yield encode_shard(buffer)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document, with its token `ids`, token count and global token offset `start`."""
    root = Folder(spark, folder).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem = get_task_filesystem(root)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"shards/{entry['shard']}") as stream:
                shard = Shard.parse(stream.read())
            offsets = lengths_to_offsets(shard.lengths)
            for chunk in chunk_slices(shard.lengths, DECODE_BATCH_SIZE):
                token_ids = shard.coded.decode(
                    offsets[chunk.start], offsets[chunk.stop]
                )
                yield {
                    "doc_id": shard.doc_ids[chunk],
                    "start": entry["start"] + offsets[chunk],
                    "n_tokens": shard.lengths[chunk],
                    "ids": to_binary_array(
                        token_ids, lengths_to_offsets(shard.lengths[chunk])
                    ),
                }

    manifest_df, _ = with_partition_start(
        spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest"),
        F.sum("n_tokens"),
    )
    shards_df = manifest_df.selectExpr(
        "shard", "partition_start + start_in_partition AS start"
    )
    return map_partitions(
        shards_df.repartitionByRange(get_shuffle_partitions(spark), "start"),
        read_shards,
        DOCUMENT_SCHEMA,
    )
