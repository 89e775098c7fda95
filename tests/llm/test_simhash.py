"""Test SimHash fingerprints, threshold allocation and duplicate groups against reference implementations."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from dunwright.llm import pigeonhole, queries
from dunwright.llm.forests import SpanningForest
from dunwright.llm.simhash import NearDuplicates, simhash
from dunwright.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (src, dst)
        for src, dst in pairs
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def make_clustered_fingerprints() -> list[int]:
    """Build fingerprint chains that flip one to five bits per step. Half start with the low 24 bits set to zero."""
    rng, fingerprints = random.Random(0), set()
    for chain in range(150):
        value = rng.getrandbits(64) if chain % 2 else rng.getrandbits(40) << 24
        for _ in range(6):
            fingerprints.add(value)
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(24 if chain % 4 == 0 else 0, 64), rng.randint(1, 5)
                )
            )
    return sorted(fingerprints)


def make_fingerprints_df(spark, fingerprints: list[int]):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return create_small_dataframe(
        spark, enumerate(signed), "node long, fingerprint long"
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "a b c d", generate_text(0, 70_000)],
    ids=lambda text: ascii(text[:12]),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 4)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row, actual in enumerate(pigeonhole.allocate_thresholds(costs)):
        total_costs = {
            allocation: sum(
                costs[partition, row, t]
                for partition, t in enumerate(allocation)
                if t >= 0
            )
            for allocation in valid_allocations
        }
        assert tuple(actual) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1]
    partitions = pigeonhole.group_bits(bits.T @ bits / len(bits), 4)
    assert sorted(partitions[0]) == list(range(0, 64, 4)) and sorted(
        np.concatenate(partitions)
    ) == list(range(64))


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [
        pigeonhole.choose_partition_count(count, 3)
        for count in (10**5, 3 * 10**7, 10**10)
    ] == [4, 3, 2]


def test_probe_plan_skips_partition_where_fingerprint_has_hot_key(spark):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(48) << 16 for _ in range(3000)] + [
        rng.getrandbits(64) for _ in range(3000)
    ]
    plan = pigeonhole.ProbePlan.fit(make_fingerprints_df(spark, fingerprints), 3, 4)
    thresholds = plan.thresholds(
        np.array(
            [[value >> bit & 1 for bit in range(64)] for value in fingerprints],
            np.uint8,
        )
    )
    assert (thresholds[:3000, 0] == -1).all() and (thresholds[3000:] == 0).mean() > 0.99


@pytest.mark.parametrize(
    ("distance", "partitions", "band_size"),
    [(3, 4, 8), (3, 2, 256), (4, 3, 8), (1, 4, 256)],
)
def test_connected_components_match_brute_force(spark, distance, partitions, band_size):
    fingerprints = make_clustered_fingerprints()
    edges = pigeonhole.link_fingerprints(
        make_fingerprints_df(spark, fingerprints), distance, partitions, band_size
    ).collect()
    assert reference_connected_components(
        range(len(fingerprints)), edges
    ) == reference_duplicate_groups(dict(enumerate(fingerprints)), distance)


def test_spanning_forest_reduces_clique_to_one_edge_per_non_root_node():
    forest, (rows, columns) = SpanningForest(), np.triu_indices(1600, 1)
    forest.link(rows + 5, columns + 5)
    nodes, roots = forest.edges()
    assert nodes.tolist() == list(range(6, 1605)) and set(roots) == {5}


def test_simhash_groups_matches_brute_force(spark, sample):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in queries.read_corpus_table(spark, sample).collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_duplicate_groups(fingerprints, 3).items()
    ]
    assert sorted(queries.simhash_groups(spark, sample).collect()) == sorted(expected)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 3000) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.upper()),
        (None, text_a + " ba"),
        (None, text_b),
        (5, text_c),
        (8, None),
        (9, " "),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, *reversed(list(zip(*rows, strict=True))))
    )
    groups = NearDuplicates(docs_df)
    components = [
        (row.doc_id, row.component_id) for row in groups.components().collect()
    ]
    assert sorted(components, key=str) == [
        (5, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (8, 8),
        (9, 8),
        (None, 5),
        (None, None),
    ]
    deduplicated_df = groups.first_of_each()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        [rows[0], *rows[4:7]], key=str
    )


def test_empty_input_returns_no_groups(spark):
    groups = NearDuplicates(documents(spark, []))
    assert groups.components().collect() == groups.first_of_each().collect() == []
