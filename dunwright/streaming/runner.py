"""Read a landing folder as a stream and write micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dunwright.sources.schemas import SCHEMAS

# Spark fills a column that is missing from a file with null, or with the column's default. These per-type sentinel
# defaults never occur in real data, so a missing column can be distinguished from a null value.
MISSING_COLUMN_SENTINELS = {
    "string": "'<no such column in this file>'",
    "integer": "-2147480011",
    "long": "-9223372036854770011L",
    "decimal": "-99999999990011.01BD",
    "date": "DATE '9876-05-04'",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01Z'",
}


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files that arrive in `folder` as a stream with the table's declared schema.

    A file that is missing a declared column fails the query before its batch changes anything. The check runs in
    the tasks that read the file, so earlier files are not rescanned. To recover, fix the file and restart the job.
    """
    sentinels = {
        field.name: MISSING_COLUMN_SENTINELS[field.dataType.typeName()]
        for field in SCHEMAS[table]
    }
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
        for field in SCHEMAS[table]
    ]
    df = (
        spark.readStream.schema(StructType(fields))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
    missing_col = F.coalesce(
        *(
            F.when(F.col(name) == F.expr(value), name)
            for name, value in sentinels.items()
        )
    )
    # `input_file_name` also prevents the optimizer from pushing downstream filters below this check.
    error = F.raise_error(
        F.format_string(
            f"Table {table}: %s is missing in %s.", missing_col, F.input_file_name()
        )
    )
    valid_df = df.filter(F.when(missing_col.isNull(), True).otherwise(error))
    return valid_df.select(
        *(
            F.col(name).alias(name, metadata={"comment": f"{table}.{name}"})
            for name in sentinels
        )
    )


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
    output_mode: str = "update",
) -> None:
    """Pass each micro-batch's new or updated rows to `process_batch`, which must be idempotent to handle replays.

    By default, the call returns once all available data has been processed, which suits scheduled runs.
    With a trigger interval such as `"5 minutes"`, it blocks until the query is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer.trigger(**trigger).foreachBatch(process_batch).start().awaitTermination()
