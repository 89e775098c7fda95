"""Exact near-duplicate detection for embeddings, using int8 quantisation for nearly all of the arithmetic.

A unit vector u is stored as int8 codes q, a scale s, and the norm e of the quantisation error `u - s q`.
By the Cauchy-Schwarz inequality, the cosine similarity of two vectors is within `e + e' + e e'` of `s s' (q . q')`.
Tiles of codes are multiplied to find candidate vectors that may have a neighbour. Only candidates are fetched at
full precision, and only pairs for which the bound is inconclusive are computed in double precision.

Every pair of distinct vectors is screened, so compute is quadratic in the number of vectors. Storage is not:
each tile is written once to the shared scratch directory, and only the tile file names are paired.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.llm.forests import SpanningForest
from dunwright.llm.frames import NULL_ID_SENTINEL, materialize_with_rank
from dunwright.llm.tasks import Columns, map_groups, get_task_filesystem
from dunwright.operators.components import label_clusters
from dunwright.operators.keyed import lookup
from dunwright.session import (
    collect_small,
    materialize,
    create_scratch_dir,
    create_small_dataframe,
)
from dunwright.sources.files import Folder

# Side length of the square blocks used to multiply a pair of tiles.
MATMUL_BLOCK_SIZE = 1024
# Covers floating-point rounding error in the estimate and its bound, which stays below 1e-6.
ROUNDING_TOLERANCE = 1e-5
# Dot products of codes are integers, and are exact in single precision up to this many dimensions.
MAX_SINGLE_PRECISION_DIMS = (1 << 24) // 127**2

TILE_PAIR_KEY = ["dims", "low_tile", "high_tile"]
MAX_TASKS = 100_000


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_bytes: int = 4 << 20,
) -> DataFrame:
    """Link rows with cosine similarity >= `threshold`, and return each row's link count and connected component.

    `component_id` is the smallest id in the component, and the row with that id is marked `kept`. Vectors that are
    null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors of different
    dimensions. Each row counts as a separate vector, so duplicate rows link to each other. A row with a null id
    is linked like any other, but never supplies a component id and is never kept.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine, between -1 and 1.")
    df = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        _valid_vector_or_null(F.col(vector_column)).alias("vector"),
    )
    valid = df.dropna(subset="vector").withColumn(
        "digest", F.unhex(F.md5(F.col("vector").cast("string")))
    )

    # Deduplicate identical vectors into one node. Ranking by id gives a component's minimum node its smallest id.
    deduped = valid.groupBy("digest", "vector").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize_with_rank(
        deduped.withColumn("order", F.coalesce("first_id", F.lit(NULL_ID_SENTINEL))),
        ["order", "digest"],
        "node",
    )
    links = materialize(_find_links(nodes, threshold, tile_bytes), "embedding-links")

    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    edges = links.filter("lower < node").select("node", "lower")
    clustered = label_clusters(
        nodes.select("node", "digest", "copies"), "node", edges
    ).join(link_counts, "node", "left")
    component_ids = nodes.selectExpr("node AS cluster_key", "first_id AS component_id")
    node_results = lookup(
        clustered, component_ids, ["cluster_key"], "inner"
    ).selectExpr(
        "digest", "copies - 1 + coalesce(partners, 0) AS n_links", "component_id"
    )
    valid_results = lookup(valid, node_results, ["digest"], "inner").select(
        "id", "n_links", "component_id"
    )
    invalid_results = df.filter("vector IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    is_canonical = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return valid_results.union(invalid_results).select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        is_canonical.alias("kept"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _find_links(nodes: DataFrame, threshold: float, tile_bytes: int) -> DataFrame:
    """Return each linked `node` per tile pair, with its count of linked rows and its minimum connected node."""
    tiled, n_pairs = _assign_tiles(nodes, tile_bytes)
    tile_dir = Folder(
        nodes.sparkSession, create_scratch_dir(nodes.sparkSession, "tiles")
    ).uri()
    tiles = map_groups(
        tiled.groupBy("dims", "tile"),
        lambda batch: _write_tile(batch, tile_dir),
        "dims int, tiles int, tile int, file string",
    )
    tile_pairs = tiles.selectExpr(
        "*", "explode(sequence(0, tiles - 1)) AS other"
    ).selectExpr(
        "dims",
        "least(tile, other) AS low_tile",
        "greatest(tile, other) AS high_tile",
        "file",
    )
    # Tile pairs are small in bytes but expensive to process, so their partitions must not be coalesced by size.
    n_partitions = min(max(2 * n_pairs, 1), MAX_TASKS)
    candidates = map_groups(
        tile_pairs.repartition(n_partitions, *TILE_PAIR_KEY).groupBy(*TILE_PAIR_KEY),
        lambda tile_pair: _find_candidate_nodes(tile_pair, tile_dir, threshold),
        "dims int, low_tile int, high_tile int, node long",
    )
    candidate_vectors = candidates.join(
        tiled.select("node", "tile", "copies", "vector"), "node"
    )
    return map_groups(
        candidate_vectors.repartition(n_partitions, *TILE_PAIR_KEY).groupBy(
            *TILE_PAIR_KEY
        ),
        lambda batch: _verify_candidates(batch, threshold),
        "node long, partners long, lower long",
    )


def _assign_tiles(nodes: DataFrame, tile_bytes: int) -> tuple[DataFrame, int]:
    """Hash same-dimension vectors into tiles, with enough tile pairs for all cores. Also return the pair count."""
    spark = nodes.sparkSession
    with_dims = nodes.withColumn("dims", F.size("vector"))
    min_tiles = math.isqrt(2 * spark.sparkContext.defaultParallelism)
    tile_counts = [
        (
            dims,
            max(
                min_tiles, math.ceil(count * _record_dtype(dims).itemsize / tile_bytes)
            ),
        )
        for dims, count in collect_small(
            with_dims.groupBy("dims").count(), "lengths of vectors"
        )
    ]
    with_counts = with_dims.join(
        F.broadcast(create_small_dataframe(spark, tile_counts, "dims int, tiles int")),
        "dims",
    )
    tile = F.pmod(F.xxhash64("digest"), F.col("tiles")).cast("int")
    return with_counts.withColumn("tile", tile), sum(
        math.comb(n_tiles + 1, 2) for _, n_tiles in tile_counts
    )


def _record_dtype(dims: int) -> np.dtype:
    return np.dtype(
        [("node", "<i8"), ("scale", "<f4"), ("error", "<f4"), ("codes", "i1", (dims,))]
    )


def quantise(nodes: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Normalise and quantise each row into a record of int8 `codes`, their `scale`, and the residual norm `error`."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    records = np.empty(len(matrix), _record_dtype(matrix.shape[1]))
    records["node"] = nodes
    records["scale"] = np.abs(unit_vectors).max(axis=1) / 127
    scales = records["scale"].astype(np.float64)[:, None]
    records["codes"] = np.rint(unit_vectors / scales)
    records["error"] = np.linalg.norm(unit_vectors - scales * records["codes"], axis=1)
    return records


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the left and right indices of all pairs that may reach `threshold`, and a mask of guaranteed matches.

    If `left` and `right` are the same tile object, each pair is yielded only once.
    """
    dtype = (
        np.float32
        if left["codes"].shape[1] <= MAX_SINGLE_PRECISION_DIMS
        else np.float64
    )
    for row_start in range(0, len(left), MATMUL_BLOCK_SIZE):
        left_block = left[row_start : row_start + MATMUL_BLOCK_SIZE]
        left_codes = left_block["codes"].astype(dtype)
        for column_start in range(
            row_start if left is right else 0, len(right), MATMUL_BLOCK_SIZE
        ):
            right_block = right[column_start : column_start + MATMUL_BLOCK_SIZE]
            products = left_codes @ right_block["codes"].astype(dtype).T
            products *= right_block["scale"].copy()
            # Prune early: most rows miss the threshold even with their largest product and the block's largest error.
            upper_bounds = products.max(axis=1) * left_block["scale"] + _error_bound(
                left_block["error"], right_block["error"].max()
            )
            candidate_rows = np.flatnonzero(upper_bounds >= threshold)
            estimates = (
                products[candidate_rows] * left_block["scale"][candidate_rows, None]
            )
            margins = _error_bound(
                left_block["error"][candidate_rows, None], right_block["error"].copy()
            )
            pair_idx = np.nonzero(estimates + margins >= threshold)
            rows = row_start + candidate_rows[pair_idx[0]]
            columns = column_start + pair_idx[1]
            is_unique = (rows < columns) | (left is not right)
            yield rows[is_unique], columns[is_unique], (
                estimates[pair_idx] - margins[pair_idx] >= threshold
            )[is_unique]


def _error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    return (left_error + ROUNDING_TOLERANCE) + (1 + left_error) * right_error


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two to avoid overflow or underflow when squared."""
    matrix = (
        batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _write_tile(batch: pa.RecordBatch, tile_dir: str) -> Columns:
    """Write a quantised tile under a unique file name, so a task retry cannot corrupt an earlier attempt's file."""
    file_name = uuid.uuid4().hex
    with get_task_filesystem(tile_dir).open_output_stream(file_name) as stream:
        stream.write(
            quantise(batch["node"].to_numpy(), _to_scaled_matrix(batch)).tobytes()
        )
    return {name: batch[name][:1] for name in ("dims", "tiles", "tile")} | {
        "file": [file_name]
    }


def _read_tile(tile_dir: str, file_name: str, dims: int) -> np.ndarray:
    with get_task_filesystem(tile_dir).open_input_file(file_name) as stream:
        return np.frombuffer(stream.read(), _record_dtype(dims))


def _find_candidate_nodes(
    tile_pair: pa.RecordBatch, tile_dir: str, threshold: float
) -> Columns:
    """Return the nodes that appear in a candidate pair across two tiles, or within a tile paired with itself."""
    tiles = [
        _read_tile(tile_dir, tile["file"], tile["dims"])
        for tile in tile_pair.to_pylist()
    ]
    candidate_masks = [np.zeros(len(tile), bool) for tile in tiles]
    for rows, columns, _ in find_candidate_pairs(tiles[0], tiles[-1], threshold):
        candidate_masks[0][rows] = candidate_masks[-1][columns] = True
    nodes = np.concatenate(
        [tile["node"][mask] for tile, mask in zip(tiles, candidate_masks, strict=True)]
    )
    return {
        name: pa.repeat(tile_pair[name][0], len(nodes)) for name in TILE_PAIR_KEY
    } | {"node": nodes}


def _verify_candidates(batch: pa.RecordBatch, threshold: float) -> Columns:
    """Verify a tile pair's candidates. Matches are aggregated within the task, so raw pairs are never emitted."""
    batch = batch.sort_by("node")
    nodes = batch["node"].to_numpy()
    row_counts = batch["copies"].to_numpy()
    matrix = _to_scaled_matrix(batch)
    records = quantise(nodes, matrix)
    norms = np.linalg.norm(matrix, axis=1)
    left_idx, right_idx = (
        np.flatnonzero(batch["tile"].to_numpy() == batch[name][0].as_py())
        for name in TILE_PAIR_KEY[1:]
    )
    left, right = (
        (records, records)
        if len(left_idx) == len(nodes)
        else (records[left_idx], records[right_idx])
    )

    link_counts = np.zeros(len(nodes), np.int64)
    forest = SpanningForest()
    for rows, columns, is_match in find_candidate_pairs(left, right, threshold):
        src, dst = left_idx[rows], right_idx[columns]
        unverified = np.flatnonzero(~is_match)
        for chunk in np.array_split(
            unverified, 1 + len(unverified) * matrix.shape[1] // MATMUL_BLOCK_SIZE**2
        ):
            dot_products = np.einsum("ij,ij->i", matrix[src[chunk]], matrix[dst[chunk]])
            is_match[chunk] = (
                dot_products / (norms[src[chunk]] * norms[dst[chunk]]) >= threshold
            )
        src, dst = src[is_match], dst[is_match]
        np.add.at(link_counts, src, row_counts[dst])
        np.add.at(link_counts, dst, row_counts[src])
        forest.link(src, dst)

    root_nodes = nodes.copy()
    child_idx, root_idx = forest.edges()
    root_nodes[child_idx] = nodes[root_idx]
    return {
        "node": nodes[link_counts > 0],
        "partners": link_counts[link_counts > 0],
        "lower": root_nodes[link_counts > 0],
    }
