"""Near-duplicate document clustering with SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dunwright.llm.frames import NULL_ID_SENTINEL, document_key, materialize_with_rank
from dunwright.llm.pigeonhole import FINGERPRINT_BITS, link_fingerprints
from dunwright.llm.tasks import Columns, map_rows, sanitize_text
from dunwright.operators.components import label_clusters
from dunwright.operators.keyed import lookup
from dunwright.session import materialize

SEED = 42
# Limit the shingles per batch so the 16-bit counters cannot overflow.
SHINGLE_BATCH_SIZE = 65_535


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in over half
    of the shingles' XXH64 hashes, including duplicates. A text shorter than `shingle_words` words is treated as a
    single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a column with the `simhash` of each full text. Null texts are treated as empty."""

    def hash_batch(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                simhash(value, shingle_words)
                for value in texts.cast(pa.large_binary()).to_pylist()
            ]
        }

    return map_rows(hash_batch, "fingerprint long", sanitize_text(text))["fingerprint"]


class NearDuplicates:
    """Connected components of documents, linked by fingerprints within Hamming distance `max_distance`.

    Clusters are computed eagerly and materialized in the shared directory. Documents with identical fingerprints
    are collapsed into a single graph node. Texts with no words, including nulls, all have fingerprint 0.
    Every row is treated as a document, even if its id is null or duplicated.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 3,
        max_distance: int = 3,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._docs = docs
        self._id_column = id_column
        self._key = document_key(id_column, text_column)
        simhash_col = fingerprint(text_column, shingle_words).alias("fingerprint")
        self._prints = materialize(
            docs.select(F.col(id_column).alias("id"), *self._key, simhash_col),
            "fingerprints",
        )

        # Rank nodes by their minimum document key, so a cluster's lowest node holds its first document.
        min_keys = self._prints.groupBy("fingerprint").agg(
            F.min(F.struct("doc", "version")).alias("first")
        )
        self._nodes = materialize_with_rank(
            min_keys.select("fingerprint", "first.*"), ["doc", "version"], "node"
        )
        edges = link_fingerprints(
            self._nodes.select("node", "fingerprint"), max_distance
        )
        self._grouped = label_clusters(self._nodes, "node", edges)

    def components(self) -> DataFrame:
        """Return each row's id, `fingerprint` and `component_id` (its cluster's minimum id, null if all are null)."""
        component_ids = self._nodes.selectExpr(
            "node AS cluster_key", f"nullif(doc, {NULL_ID_SENTINEL}) AS component_id"
        )
        labelled = lookup(
            self._grouped, component_ids, ["cluster_key"], "inner"
        ).select("fingerprint", "component_id")
        members = lookup(self._prints, labelled, ["fingerprint"], "inner")
        return members.select(
            F.col("id").alias(self._id_column), "fingerprint", "component_id"
        )

    def first_of_each(self) -> DataFrame:
        """Deduplicate the documents, keeping the full row with the smallest id (nulls last) in each cluster.

        Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
        """
        join_keys = ["doc", "version"]
        representatives = self._grouped.filter("node = cluster_key").select(*join_keys)
        key_counts = materialize(
            self._prints.groupBy(*join_keys).count().join(representatives, join_keys),
            "chosen-documents",
        )
        rows = self._docs.select(*self._key, F.struct("*").alias("row"))
        # Use a shuffle hash join to avoid sorting the document texts.
        unique_rows = lookup(
            rows,
            key_counts.filter("count = 1").hint("shuffle_hash"),
            join_keys,
            "left_semi",
        )
        duplicate_keys = key_counts.filter("count > 1")
        if duplicate_keys.isEmpty():
            return unique_rows.select("row.*")
        return unique_rows.union(
            lookup(rows, duplicate_keys, join_keys, "left_semi").dropDuplicates(
                join_keys
            )
        ).select("row.*")
