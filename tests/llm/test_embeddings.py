"""Test embedding near-duplicate detection against a brute-force, double-precision reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from dunwright.llm import embeddings, expected_sql, queries
from dunwright.session import create_small_dataframe
from tests.comparing import assert_matches_sql
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def make_near_threshold_vectors(count: int, dims: int = 16) -> np.ndarray:
    """Build vector chains with consecutive cosine similarities just above or below 0.9, plus near and exact duplicates."""
    rng, vectors = np.random.default_rng(0), []
    for i in range(count):
        vector = rng.normal(size=dims)
        if i % 8:
            prev_unit = vectors[-1] / np.linalg.norm(vectors[-1])
            vector -= vector @ prev_unit * prev_unit
            cosine = 0.9 + rng.choice([-1, 1, 1]) * 10 ** rng.uniform(-9, -2)
            vector = cosine * prev_unit + math.sqrt(
                1 - cosine**2
            ) * vector / np.linalg.norm(vector)
        vectors.append(vector * 10 ** rng.uniform(-3, 3))
    return np.array(
        [*vectors, *(vectors[0] * rng.normal(1, 0.2, (60, dims))), *[vectors[1]] * 60]
    )


def pairwise_cosine_similarity(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dims", [2, 16, 1500])
def test_similarity_bounds_cause_no_false_negatives_or_positives(dims):
    matrix = make_near_threshold_vectors(1100, dims)
    records = embeddings.quantise(np.arange(len(matrix)), matrix)
    is_match = np.triu(pairwise_cosine_similarity(matrix) >= 0.9, 1)
    is_candidate, is_certain = np.zeros((2, *is_match.shape), bool)
    for rows, columns, certain_mask in embeddings.find_candidate_pairs(
        records, records, 0.9
    ):
        is_candidate[rows, columns], is_certain[rows, columns] = True, certain_mask
    assert (is_certain <= is_match).all() and (is_match <= is_candidate).all()
    assert pairwise_cosine_similarity(matrix)[is_candidate].min() > 0.85


def test_link_counts_and_components_match_brute_force(spark):
    matrix = make_near_threshold_vectors(240)
    ids = np.random.default_rng(1).permutation(len(matrix)).tolist()
    adjacency = (pairwise_cosine_similarity(matrix) >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    component_ids = reference_connected_components(
        ids, ((ids[i], ids[j]) for i, j in np.argwhere(adjacency))
    )
    expected = [
        (
            vec_id,
            int(links.sum()),
            component_ids[vec_id],
            vec_id == component_ids[vec_id],
        )
        for vec_id, links in zip(ids, adjacency, strict=True)
    ]
    vectors_df = create_small_dataframe(
        spark, zip(ids, matrix.tolist(), strict=True), SCHEMA
    )
    assert sorted(
        embeddings.link_embeddings(vectors_df, tile_bytes=1500).collect()
    ) == sorted(expected)


def test_handles_edge_case_vectors_ids_and_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e298]),
        (None, [1e-300, 0.0]),
        (None, [0.0, 1.0]),
    ]
    rows += [(3, [1.0, 0.0, 0.0, 0.0]), (4, [9.0, 3.0, 3.0, 1.0])]
    actual = embeddings.link_embeddings(
        with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    ).collect()
    expected = [(100 + i, 0, 100 + i, True) for i in range(12)]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
        (None, 0, None, False),
    ]
    expected += [(3, 1, 3, True), (4, 1, 3, False)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert (
        embeddings.link_embeddings(create_small_dataframe(spark, [], SCHEMA)).collect()
        == []
    )


def test_embedding_duplicates_matches_reference_sql(spark, tmp_path):
    rows = enumerate([*make_near_threshold_vectors(40).tolist(), None, [0.0] * 16])
    vectors_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    pq.write_table(vectors_df.toArrow(), tmp_path / "embeddings.parquet")
    actual_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(actual_df, str(tmp_path), expected_sql.EMBEDDING_COMPONENTS)
