"""Assign global row numbers without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwright.session import (
    collect_small,
    materialize,
    get_shuffle_partitions,
    create_small_dataframe,
)

# Several shards per task balance the load. The upper bound keeps the offsets table small.
SHARDS_PER_TASK = 8
MAX_SHARDS = 50_000


def number_by_class(
    df: DataFrame, class_column: str, key: str, position: str
) -> DataFrame:
    """Assign consecutive row numbers starting at 1, in ascending order of `class_column`.

    `class_column` must be non-null with low cardinality, and `key` must be unique. Rows are sharded by a hash
    of the key, numbered within their shard, and offset by the row count of all preceding shards. The
    numbering is deterministic, so a retried task produces the same numbers.
    """
    spark = df.sparkSession
    num_shards = min(SHARDS_PER_TASK * get_shuffle_partitions(spark), MAX_SHARDS)
    partition_columns = [class_column, "_shard"]
    sharded = materialize(
        df.withColumn("_shard", F.pmod(F.xxhash64(key), F.lit(num_shards))), "numbering"
    )
    shard_sizes = sharded.groupBy(*partition_columns).count()

    offset_rows, offset = [], 0
    for class_value, shard, size in sorted(
        collect_small(shard_sizes, "shards", limit=1_000_000)
    ):
        offset_rows.append((class_value, shard, offset))
        offset += size
    offsets = create_small_dataframe(
        spark,
        offset_rows,
        shard_sizes.withColumnRenamed("count", "_rows_before").schema,
    )

    shard_row_number = F.row_number().over(
        Window.partitionBy(*partition_columns).orderBy(key)
    )
    with_offsets = sharded.join(F.broadcast(offsets), partition_columns)
    return with_offsets.select(
        *df.columns, (F.col("_rows_before") + shard_row_number).alias(position)
    )
