"""Idempotent upserts and appends to stored tables, for batches that may be redelivered."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dunwright.functions.ordering import SortTerm
from dunwright.operators.keyed import join_null_safe
from dunwright.sources.store import Partitions, StoredTable

# Batch folders are compacted when more than this many are at the same compaction level.
MAX_FOLDERS = 7


class KeyedTable(StoredTable):
    """A merge-on-read table that exposes one row per key.

    By default, the row from the latest batch is kept. With an `order`, the first row in that order is kept across
    all batches. Batches are appended, so the cost of a write does not depend on the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[SortTerm] = (),
    ):
        super().__init__(spark, path, keys=keys, order=order)
        self.create(schema)

    def upsert(self, rows: DataFrame, progress: Any = None) -> None:
        """Upsert a batch. This operation is idempotent."""
        append_batch(self, rows, progress)


def append_batch(table: StoredTable, rows: DataFrame, progress: Any = None) -> None:
    """Append a batch, then compact to keep the folder count logarithmic in the number of batches."""
    table.append(rows, progress)
    table.compact(MAX_FOLDERS)


def append_once(table: StoredTable, rows: DataFrame, batch_no: int) -> None:
    """Append a streaming micro-batch, unless it is a replay of the last committed batch after a restart."""
    if table.progress() == batch_no:
        # The batch must still be computed to update the streaming state.
        rows.write.format("noop").mode("append").save()
    else:
        append_batch(table, rows, batch_no)


def append_new(
    table: StoredTable,
    rows: DataFrame,
    keys: Sequence[str],
    partitions: Partitions | None = None,
    progress: Any = None,
) -> None:
    """Append the distinct `rows` whose key is not already in the table, using null-safe key comparison.

    `partitions`, if given, must cover all `rows`. Only those partitions are then read, regardless of the
    size of the table.
    """
    new_rows = rows.distinct()
    if table.folders(partitions):
        new_rows = join_null_safe(
            new_rows, table.read(partitions).select(*keys), keys, "left_anti"
        )
    append_batch(table, new_rows, progress)
