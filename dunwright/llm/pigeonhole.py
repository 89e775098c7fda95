"""Hamming-distance similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

If the bits are divided into m partitions whose thresholds sum to `distance - m + 1`, two fingerprints within
the distance are within the threshold on at least one partition. A threshold of -1 skips a partition (Qin et
al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are allocated per fingerprint to avoid probing
skewed buckets. Any valid allocation finds every match; the selectivity estimates only affect performance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.llm.arrays import (
    flatten_lists,
    parent_indices,
    concat_ranges,
    chunk_slices,
)
from dunwright.llm.forests import SpanningForest
from dunwright.llm.tasks import Columns, map_partitions, aggregate_counts
from dunwright.operators.keyed import lookup
from dunwright.session import materialize

FINGERPRINT_BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
# A bucket key holds the partition's value in the low bits and the partition index in the high bits.
VALUE_BITS = 32
ROW_BATCH_SIZE = 1 << 19


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    band_size: int = 256,
) -> DataFrame:
    """Return (`node`, `lower`) edges with the same connected components as all pairs within `max_distance`.

    `nodes` is a materialized table of `node` and distinct `fingerprint`. `n_partitions` is the number of bit
    partitions and defaults to the cheapest for the table's size. Skewed buckets are split into blocks of about
    `band_size` by `band_size` entries and verified across multiple tasks.
    """
    if (
        not 0 <= max_distance < FINGERPRINT_BITS
        or not 2 <= (n_partitions or 2) <= FINGERPRINT_BITS
    ):
        raise ValueError(
            "The distance must be from 0 to 63, and the partitions from 2 to 64."
        )
    plan = ProbePlan.fit(nodes, max_distance, n_partitions)
    entries = map_partitions(
        nodes,
        plan.entries,
        "bucket long, node long, fingerprint long, stored boolean, probes boolean",
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        forest = SpanningForest()
        for blocks in batches:
            _verify_candidates(blocks, max_distance, forest)
        yield dict(zip(("node", "lower"), forest.edges(), strict=True))

    return map_partitions(
        _build_comparison_blocks(entries, band_size),
        verify_partition,
        "node long, lower long",
    ).distinct()


@dataclass(frozen=True)
class ProbePlan:
    """The bit positions of each partition and the value statistics used to estimate probe costs.

    `shares[p][b, v, d]` is the fraction of fingerprints whose byte b of partition p is at Hamming distance d from v.
    """

    partitions: Sequence[np.ndarray]
    shares: Sequence[np.ndarray]
    n_fingerprints: int
    max_distance: int

    @classmethod
    def fit(
        cls, nodes: DataFrame, max_distance: int, n_partitions: int | None
    ) -> ProbePlan:
        """Build a plan from fixed-size statistics aggregated over all fingerprints."""
        fingerprints = nodes.select("fingerprint")

        def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
            bits = np.column_stack([_unpack_bits(batch), np.ones(len(batch))])
            return (bits.T @ bits).astype(np.int64)

        cooccurrence = aggregate_counts(
            fingerprints, count_bit_pairs, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
        )
        total = max(int(cooccurrence[FINGERPRINT_BITS, FINGERPRINT_BITS]), 1)
        n_partitions = n_partitions or choose_partition_count(total, max_distance)
        partitions = group_bits(
            cooccurrence[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / total, n_partitions
        )

        def count_byte_values(batch: pa.RecordBatch) -> np.ndarray:
            columns = np.hstack(
                [_pack_bits(_unpack_bits(batch), positions) for positions in partitions]
            ).T
            return np.array([np.bincount(column, minlength=256) for column in columns])

        byte_widths = [math.ceil(len(positions) / 8) for positions in partitions]
        histograms = (
            aggregate_counts(fingerprints, count_byte_values, (sum(byte_widths), 256))
            / total
        )
        distances = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256))
        shares = np.stack(
            [
                histograms @ (distances == distance)
                for distance in range(max_distance + 1)
            ],
            axis=2,
        )
        return cls(
            partitions,
            np.split(shares, np.cumsum(byte_widths)[:-1]),
            total,
            max_distance,
        )

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds for each fingerprint, one column per partition."""
        return allocate_thresholds(
            [
                self._costs(partition_idx, bits)
                for partition_idx in range(len(self.partitions))
            ]
        )

    def _costs(self, partition_idx: int, bits: np.ndarray) -> np.ndarray:
        """Estimate the cost of thresholds 0 to `max_distance` in one partition, assuming its bytes are independent."""
        positions = self.partitions[partition_idx]
        radii = range(self.max_distance + 1)
        values = _pack_bits(bits, positions).T
        joint, *others = (
            table[column]
            for table, column in zip(self.shares[partition_idx], values, strict=True)
        )
        for other in others:
            joint = np.column_stack(
                [
                    (joint[:, : radius + 1] * other[:, radius::-1]).sum(axis=1)
                    for radius in radii
                ]
            )
        n_probes = np.array(
            [_hamming_ball_size(len(positions), radius) for radius in radii], float
        )
        return self.n_fingerprints * joint.cumsum(axis=1) + PROBE_COST * n_probes

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the bucket entries for each fingerprint and bit partition.

        `stored` flags the fingerprint's own bucket, and `probes` flags every bucket within its threshold.
        """
        for batch in batches:
            bits = _unpack_bits(batch)
            for partition_idx, (positions, threshold) in enumerate(
                zip(self.partitions, self.thresholds(bits).T, strict=True)
            ):
                buckets = partition_idx << VALUE_BITS | bits[:, positions] @ (
                    1 << np.arange(len(positions))
                )
                yield _build_bucket_entries(
                    batch,
                    buckets,
                    stored=np.ones(len(batch), bool),
                    probes=threshold >= 0,
                )
                for radius in range(1, threshold.max(initial=0) + 1):
                    masks = _bit_flip_masks(len(positions), radius)
                    rows = np.flatnonzero(threshold >= radius)
                    for chunk in np.array_split(
                        rows, 1 + len(rows) * len(masks) // ROW_BATCH_SIZE
                    ):
                        probed = (buckets[chunk, None] ^ masks).ravel()
                        is_probe = np.ones(len(probed), bool)
                        yield _build_bucket_entries(
                            batch.take(np.repeat(chunk, len(masks))),
                            probed,
                            stored=~is_probe,
                            probes=is_probe,
                        )


def _build_bucket_entries(
    batch: pa.RecordBatch, buckets: np.ndarray, **role_flags: np.ndarray
) -> Columns:
    return {
        "bucket": buckets,
        "node": batch["node"],
        "fingerprint": batch["fingerprint"],
        **role_flags,
    }


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    return np.unpackbits(
        batch["fingerprint"].to_numpy().view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.packbits(bits[:, positions], axis=1, bitorder="little")


def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    return np.array(
        [
            sum(1 << bit for bit in positions)
            for positions in combinations(range(width), radius)
        ],
        np.int64,
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest bit partition count for uniform values. Larger inputs favour fewer, wider partitions."""

    def estimate_cost(count: int) -> float:
        width = FINGERPRINT_BITS // count
        n_probes = sum(
            _hamming_ball_size(width, (max_distance - i) // count) for i in range(count)
        )
        return count * PROBE_COST + n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def group_bits(cooccurrence: np.ndarray, n_partitions: int) -> list[np.ndarray]:
    """Split the bits into `n_partitions` partitions of near-equal size, grouping correlated bits together.

    `cooccurrence[i, j]` is the fraction of fingerprints with both bits set. Grouping confines the skew caused by
    correlation to a few partitions, which threshold allocation can then skip.
    """
    means = cooccurrence.diagonal()
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for partition_idx in range(n_partitions):
        members: list[int] = []
        for _ in range((FINGERPRINT_BITS + partition_idx) // n_partitions):
            scores = correlation[np.ix_(unassigned, members or unassigned)].sum(axis=1)
            members.append(unassigned.pop(scores.argmax()))
        partitions.append(np.array(members))
    return partitions


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find each row's minimum-cost thresholds that satisfy the pigeonhole principle, by dynamic programming.

    `costs[p][row, t]` is the cost of threshold t in partition p, for t from 0 to the distance. Threshold t uses
    t + 1 units of a total budget of `distance + 1`.
    """
    n_rows, budget = costs[0].shape
    min_cost = np.full((n_rows, budget + 1), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        cost_by_units = np.column_stack([np.zeros(n_rows), cost])
        options = [
            cost_by_units[:, : units + 1] + min_cost[:, units::-1]
            for units in range(budget + 1)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_cost = np.column_stack([option.min(axis=1) for option in options])

    remaining = np.full(n_rows, budget)
    thresholds = []
    for choice in reversed(choices):
        allocated = choice[np.arange(n_rows), remaining]
        thresholds.append(allocated - 1)
        remaining -= allocated
    return np.column_stack(thresholds[::-1])


def _build_comparison_blocks(entries: DataFrame, band_size: int) -> DataFrame:
    """Group entries into `stored` and `probes` lists so each candidate pair in a bucket is in exactly one row."""
    roles = ("stored", "probes")
    band_aggs = [
        F.greatest(F.ceil(F.count_if(role) / band_size), F.lit(1)).alias(
            f"{role}_bands"
        )
        for role in roles
    ]
    band_counts = entries.groupBy("bucket").agg(*band_aggs)
    skewed_buckets = materialize(
        band_counts.filter("stored_bands > 1 OR probes_bands > 1"), "crowded-buckets"
    )

    def hash_to_band(role: str) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), F.col(f"{role}_bands"))

    def get_block_ids(role: str, other_role: str) -> Column:
        """Return the ids of the blocks that pair the entry's band for `role` with every band of `other_role`."""

        def to_block_id(band: Column) -> Column:
            band_by_role = {role: hash_to_band(role), other_role: band}
            return (
                band_by_role["stored"] * F.col("probes_bands") + band_by_role["probes"]
            )

        other_bands = F.sequence(F.lit(0), F.col(f"{other_role}_bands") - 1)
        return F.when(F.col(role), F.transform(other_bands, to_block_id)).otherwise(
            F.array()
        )

    salted_block_ids = F.array_union(
        get_block_ids("stored", "probes"), get_block_ids("probes", "stored")
    )
    block_ids = F.when(F.isnull("stored_bands"), F.array(F.lit(0))).otherwise(
        salted_block_ids
    )
    salted = (
        lookup(entries, skewed_buckets, ["bucket"])
        .withColumn("square", F.explode(block_ids))
        .fillna(1)
    )
    block_band = {
        "stored": F.expr("square div probes_bands"),
        "probes": F.expr("square % probes_bands"),
    }
    entry = F.array("node", "fingerprint")
    list_aggs = [
        F.flatten(
            F.collect_list(
                F.when(F.col(role) & (hash_to_band(role) == block_band[role]), entry)
            )
        ).alias(role)
        for role in roles
    ]
    # Most blocks have a single entry, so map-side aggregation before the shuffle would not help.
    by_block = salted.repartition("bucket", "square").groupBy("bucket", "square")
    blocks = by_block.agg(F.count("*").alias("size"), *list_aggs)
    return blocks.filter("size > 1").select(*roles)


def _verify_candidates(
    blocks: pa.RecordBatch, max_distance: int, forest: SpanningForest
) -> None:
    """Compare each probe with its block's stored entries, linking matches where the probe has the higher node id."""
    (stored, stored_offsets), (probes, probe_offsets) = flatten_lists(
        blocks["stored"]
    ), flatten_lists(blocks["probes"])
    (stored_nodes, stored_hashes), (probe_nodes, probe_hashes) = (
        stored.reshape(-1, 2).T,
        probes.reshape(-1, 2).T,
    )
    block_indices = parent_indices(probe_offsets // 2)
    starts = stored_offsets[block_indices] // 2
    counts = np.diff(stored_offsets)[block_indices] // 2
    for chunk in chunk_slices(counts, ROW_BATCH_SIZE):
        probe = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        candidate = concat_ranges(starts[chunk], counts[chunk])
        is_match = (
            np.bitwise_count(
                (probe_hashes[probe] ^ stored_hashes[candidate]).view(np.uint64)
            )
            <= max_distance
        )
        src = probe_nodes[probe[is_match]]
        dst = stored_nodes[candidate[is_match]]
        forest.link(src[src > dst], dst[src > dst])
