"""DataFrame helpers for sampling, ordering and identifying the rows of a corpus."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.llm.tasks import sanitize_text
from dunwright.session import collect_small, materialize, create_small_dataframe

NULL_ID_SENTINEL = 2**63 - 1

# `monotonically_increasing_id` stores the row number in this many low bits and the partition id in the upper bits.
ROW_BITS = 33

MAX_PARTITIONS = 2_000_000


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Return the key columns `doc` and `version`, which identify and order documents even with null or duplicate ids.

    Null ids sort last. Rows that share an id are distinguished by a hash of their text.
    """
    doc_id = F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID_SENTINEL))
    return [
        doc_id.alias("doc"),
        F.xxhash64(sanitize_text(text_column)).alias("version"),
    ]


def hash_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / (1 << 52)


def bounded_sample(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Sample at most `limit` training rows by a hash of `keys`. Return all rows if `df` is within the limit."""
    total = df.count()
    if total <= limit:
        return df
    return (
        df.filter(hash_uniform(*keys) < 2 * limit / total)
        .orderBy(hash_uniform(*keys), *df.columns)
        .limit(limit)
    )


def get_consistent_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return one `id` and 0/1 `label` per document, dropping null ids, null labels and ids with conflicting labels."""
    non_null = labels.select(
        F.col(id_column).alias("id"),
        (F.col(label_column).cast("int") != 0).alias("label"),
    ).dropna()
    label_ranges = non_null.groupBy("id").agg(
        F.min("label").alias("least"), F.max("label").alias("greatest")
    )
    return label_ranges.filter("least = greatest").select(
        "id", F.col("least").cast("int").alias("label")
    )


def materialize_with_rank(
    df: DataFrame, order_by: Sequence[str], rank_column: str
) -> DataFrame:
    """Add a unique `rank_column` that increases with `order_by` but has gaps, and materialize to keep it stable."""
    return materialize(
        df.orderBy(*order_by).withColumn(rank_column, F.monotonically_increasing_id()),
        "ranked",
    )


def materialize_with_index(
    df: DataFrame, order_by: Sequence[str], index_column: str
) -> tuple[DataFrame, int]:
    """Materialize `df` with a consecutive, zero-based `index_column` in `order_by` order. Also return the row count."""
    ranked = materialize_with_rank(df, order_by, index_column).withColumn(
        "partition", F.shiftright(index_column, ROW_BITS)
    )
    with_offsets, total = with_partition_start(ranked, F.count("*"))
    local_index = F.col(index_column) % (1 << ROW_BITS)
    return (
        with_offsets.select(
            *df.columns, (F.col("partition_start") + local_index).alias(index_column)
        ),
        total,
    )


def with_partition_start(
    materialized_df: DataFrame, size_agg: Column
) -> tuple[DataFrame, int]:
    """Add `partition_start`, the sum of `size_agg` over all lower `partition` values. Also return the grand total.

    Only one value per partition is collected and broadcast.
    """
    sizes = sorted(
        collect_small(
            materialized_df.groupBy("partition").agg(size_agg),
            "partitions",
            MAX_PARTITIONS,
        )
    )
    *offsets, total = accumulate((row[1] for row in sizes), initial=0)
    offset_rows = [(row[0], offset) for row, offset in zip(sizes, offsets, strict=True)]
    offsets_df = create_small_dataframe(
        materialized_df.sparkSession,
        offset_rows,
        "partition long, partition_start long",
    )
    return materialized_df.join(F.broadcast(offsets_df), "partition"), total
