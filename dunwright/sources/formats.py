"""File formats for exchanging data with external systems."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with the read and write options needed for a lossless round trip."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        """Return a reader that applies the given schema instead of inferring one."""
        return spark.read.format(self.name).schema(schema).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that fails if the output directory already exists."""
        return df.write.format(self.name).options(**self.write_options)


PARQUET = FileFormat("parquet")


def delimited_text(
    separator: str = ";", line_end: str = "\n", header: bool = True
) -> FileFormat:
    """Build a CSV format that preserves surrounding whitespace, quotes, line breaks, nulls and empty strings.

    Nulls are written as empty fields and empty strings as `""`. `line_end` applies only to writes; readers detect
    it from each file's first line. Multiline CSV is not splittable, so large feeds should arrive as many files.
    """
    dialect = {
        "sep": separator,
        "header": str(header),
        "quote": '"',
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
    }
    # Spark parses strings equal to nullValue as null, so use a random sentinel that will not occur in the data.
    read_options = {"multiLine": "true", "nullValue": uuid.uuid4().hex}
    write_options = {
        "lineSep": line_end,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return FileFormat("csv", {**dialect, **read_options}, {**dialect, **write_options})
