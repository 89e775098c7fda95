"""Connected components for grouping records that are transitively linked by shared values."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.operators.keyed import lookup, lookup_salted
from dunwright.session import materialize, materialize_with_count

# After one pass a star's hub is its lowest-ranked node, so a second pass with the same ordering fully contracts it.
PASSES_PER_ORDER = 2

# Maximum number of edges a task processes per chunk, which bounds its memory use.
EDGES_AT_ONCE = 1 << 19


def build_shared_value_edges(df: DataFrame, node: str, value_col: str) -> DataFrame:
    """Build (`node`, `lower`) edges that connect all nodes sharing a value in `value_col`.

    Each node is linked to the group's minimum node, so a value shared by n nodes gives n - 1 edges, not all pairs.
    """
    node_bounds = df.groupBy(value_col).agg(
        F.min(node).alias("lower"), F.max(node).alias("upper")
    )
    shared_values = node_bounds.filter("lower < upper").drop("upper")
    edges = lookup(df, shared_values, [value_col], "inner").select(
        F.col(node).alias("node"), "lower"
    )
    return edges.filter("node <> lower").distinct()


@dataclass(frozen=True)
class _PassResult:
    """Materialized `node`, `label` and `degree` of one pass. Degrees identify skewed join keys that need salting."""

    merges: DataFrame
    n_nodes: int
    n_edges: int

    def labels(self) -> DataFrame:
        return self.merges.select("node", "label")

    def join(self, df: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
        return lookup_salted(
            df, table, key, self.merges.select("node", "degree"), 2 * self.n_edges, how
        )


def find_connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return every `node` in `edges` with the `label` of its connected component, and the number of nodes.

    Each pass merges every node into the lowest-ranked of its neighbours and itself, and keeps only the edges
    between different merged nodes. Stars of any size contract immediately. The ordering is then re-randomized,
    so a path of n nodes takes about log n passes regardless of its node ids (Bögeholz, Brand and Todor,
    "In-database Connected Component Analysis", 2020). Before a pass, each task converts its partition's edges
    into stars, which avoids a long tail of passes over few edges. Each pass is materialized to shared storage,
    which truncates the lineage and survives executor loss.
    """
    edges, n_edges = materialize_with_count(
        _build_local_star_edges(edges, EDGES_AT_ONCE), "components"
    )
    if not n_edges:
        return edges.select("node", F.col("lower").alias("label")).limit(0), 0

    passes: list[_PassResult] = []
    while n_edges:
        merges, n_nodes = materialize_with_count(
            _merges(edges, order=len(passes) // PASSES_PER_ORDER), "merges"
        )
        passes.append(_PassResult(merges, n_nodes, n_edges))
        edges, n_edges = materialize_with_count(
            _build_local_star_edges(_contract_edges(edges, passes[-1]), EDGES_AT_ONCE),
            "components",
        )

    *earlier_passes, last_pass = passes
    labels = last_pass.labels()
    for earlier_pass in reversed(earlier_passes):
        propagated = earlier_pass.join(
            earlier_pass.labels(), labels.toDF("label", "final_label"), "label", "left"
        )
        labels = propagated.select(
            "node", F.coalesce("final_label", "label").alias("label")
        )
    return materialize(labels, "components") if earlier_passes else labels, passes[
        0
    ].n_nodes


def _build_local_star_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Link each node to its minimum reachable node within each chunk of a partition, preserving connectivity.

    This needs no shuffle and never increases the edge count (Lattanzi et al., "Filtering", 2011). The helpers
    are nested so that they are serialized with the task, and executors do not need this library installed.
    """

    def build_stars(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(chunk["node"].chunks + chunk["lower"].chunks)
        nodes = endpoints.unique().sort()
        pairs = pc.index_in(endpoints, nodes).to_numpy().astype(np.int64).reshape(2, -1)
        parent = np.arange(len(nodes))
        while pairs.size:
            np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            pairs = parent[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        leaves = np.flatnonzero(parent != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(leaves), "lower": nodes.take(parent[leaves])},
            schema=chunk.schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffer, batch])
            while len(table) >= chunk_size:
                yield build_stars(table[:chunk_size])
                table = table[chunk_size:]
            buffer = table.to_batches() if len(table) else []
        if buffer:
            yield build_stars(pa.Table.from_batches(buffer))

    edge_pairs = edges.select("node", "lower")
    return edge_pairs.mapInArrow(process_partition, edge_pairs.schema)


def _merges(edges: DataFrame, order: int) -> DataFrame:
    """Label each node with the lowest-ranked of its neighbours and itself. `order` 0 ranks by id, others by hash."""

    def sort_key(node: Column) -> Column:
        return F.xxhash64(node, F.lit(order)) if order else node

    node, lower = F.col("node"), F.col("lower")
    min_endpoint = F.when(sort_key(node) < sort_key(lower), node).otherwise(lower)
    candidates = edges.select(
        min_endpoint.alias("label"), F.explode(F.array(node, lower)).alias("end")
    )
    min_label = F.min_by("label", sort_key(F.col("label")))
    return candidates.groupBy(F.col("end").alias("node")).agg(
        min_label.alias("label"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, result: _PassResult) -> DataFrame:
    """Replace both endpoints of each edge with their labels, then drop self-loops and duplicates."""
    half_relabelled = result.join(edges, result.labels(), "node", "inner").selectExpr(
        "label AS other", "lower AS node"
    )
    return (
        result.join(half_relabelled, result.labels(), "node", "inner")
        .filter("label <> other")
        .selectExpr("greatest(label, other) AS node", "least(label, other) AS lower")
        .distinct()
    )


def label_clusters(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add `cluster_key` (the component's minimum node) and `cluster_size` to `nodes`, which must be distinct."""
    labels, n_nodes = find_connected_components(edges)
    clusters = labels.groupBy("label").agg(
        F.min("node").alias("cluster_key"), F.count("*").alias("cluster_size")
    )
    linked = lookup_salted(
        labels,
        clusters,
        "label",
        clusters.select("label", "cluster_size"),
        n_nodes,
        "inner",
    )
    return nodes.join(
        linked.drop("label").withColumnRenamed("node", node), node, "left"
    ).withColumns(
        {
            "cluster_key": F.coalesce("cluster_key", node),
            "cluster_size": F.coalesce("cluster_size", F.lit(1)),
        }
    )
