"""Helpers for running NumPy code in Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

import io
import re
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dunwright.llm.arrays import chunk_slices
from dunwright.session import collect_small, create_scratch_dir
from dunwright.sources.files import Folder

# Columnar results: maps each column name to an array or list of values.
Columns = Mapping[str, Any]

# Intermediate arrays are tens of times larger than the input text, so text is processed in small chunks.
CHUNK_BYTES = 1 << 19

# Spark's default Arrow batch limit is 64 MB, and an executor holds several copies of a batch per task.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 5 << 20

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def sanitize_text(text: Column | str) -> Column:
    """Sanitize operator input: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunks(values: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about `budget` bytes over a string or binary array, without splitting any value."""
    return chunk_slices(pc.binary_length(values).fill_null(0).to_numpy(), budget)


def map_rows(
    func: Callable[..., Columns],
    schema_ddl: str,
    *inputs: Column,
    budget: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF returning a `schema_ddl` struct. Inputs are chunked by the size of the first."""
    schema, to_batch = _prepare_arrow_tasks(schema_ddl)

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[chunk] for array in arrays))
            for chunk in chunks(arrays[0], budget)
        )
        return pa.concat_arrays(
            [to_batch(result).to_struct_array() for result in results]
        )

    return F.arrow_udf(apply_in_chunks, schema)(*inputs)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's record batches through `func`."""
    schema, to_batch = _prepare_arrow_tasks(schema_ddl)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.RecordBatch], Columns], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each group as a single record batch. The caller must ensure that group sizes are bounded."""
    schema, to_batch = _prepare_arrow_tasks(schema_ddl)

    def apply_to_group(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_batches([to_batch(func(batch))])

    return groups.applyInArrow(apply_to_group, schema)


def aggregate_counts(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape count arrays that `count_fn` returns for each batch of `df`."""

    def sum_partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(map(count_fn, batches), np.zeros(shape, np.int64)).ravel()
        yield {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}

    totals = np.zeros(shape, np.int64)
    totals_df = (
        map_partitions(df, sum_partition_counts, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    for cell, total in collect_small(totals_df, "counters", limit=totals.size):
        totals.flat[cell] = total
    return totals


def get_task_filesystem(uri: str) -> fs.FileSystem:
    """Return a PyArrow filesystem for use in tasks, rooted at a shared directory's fully qualified Hadoop URI."""
    filesystem, path = fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@")
    )
    return fs.SubTreeFileSystem(path, filesystem)


def _prepare_arrow_tasks(
    schema_ddl: str,
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    """Configure the session for Python tasks, and return the output schema and a record batch builder for it."""
    spark = SparkSession.active()
    _distribute_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return schema, lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so it does not need to be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # If the library was imported from an archive, it has already been distributed.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, create_scratch_dir(spark, "library"))
        name = f"{folder.path.rpartition('/')[2]}.zip"
        folder.publish_bytes(name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri()}/{name}")
    _contexts_with_library.add(spark.sparkContext)
