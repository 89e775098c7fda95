"""Load input tables by name."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunwright.session import run_in_parallel
from dunwright.sources.files import Folder
from dunwright.sources.schemas import SCHEMAS, InputError, enforce_schema
from dunwright.sources.store import StoredTable


class Tables:
    """Lazily loaded input tables, each validated against its declared schema on first access.

    A table is read from `<folder>/<name>.parquet` unless `locations` overrides it with a Parquet
    path, `catalog:<database>.<table>`, `stored:<path>` for the output of a load job, or a DataFrame. If a source
    column has a different name or type, `columns` maps the declared column to the SQL expression that derives it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        locations: Mapping[str, str | DataFrame] | None = None,
        columns: Mapping[str, Mapping[str, str]] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._locations = dict(locations or {})
        self._columns = dict(columns or {})
        self._opened: dict[str, DataFrame] = {}
        if unknown_tables := sorted({*self._locations, *self._columns} - set(SCHEMAS)):
            raise InputError(f"Unknown tables: {', '.join(unknown_tables)}.")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            derived_columns = {
                column: F.expr(sql)
                for column, sql in self._columns.get(name, {}).items()
            }
            try:
                df = self._read(name)
                self._opened[name] = enforce_schema(
                    df.withColumns(derived_columns) if derived_columns else df, name
                )
            except (AnalysisException, FileNotFoundError) as exc:
                raise InputError(
                    f"Table {name} cannot be read: {str(exc).splitlines()[0]}"
                ) from exc
        return self._opened[name]

    def open(self, names: Collection[str]) -> list[DataFrame]:
        """Load several tables concurrently to parallelize file listing."""
        run_in_parallel(
            self.spark,
            self.__getitem__,
            set(names) - set(self._opened),
            at_once=len(SCHEMAS),
        )
        return [self[name] for name in names]

    def _read(self, name: str) -> DataFrame:
        location = self._locations.get(name)
        if isinstance(location, DataFrame):
            return location
        if location is None:
            if self._folder is None:
                raise InputError(f"No location was given for table {name}.")
            location = f"{self._folder}/{name}.parquet"
        scheme, _, identifier = location.partition(":")
        if scheme == "catalog":
            return self.spark.table(identifier)
        if scheme == "stored":
            return StoredTable(self.spark, identifier).read()
        return _read_parquet(self.spark, location, SCHEMAS[name])


def _read_parquet(
    spark: SparkSession, path: str, declared_schema: StructType
) -> DataFrame:
    """Read Parquet files, using the declared type for the partition column because folder names are untyped."""
    df = spark.read.parquet(path)
    for field in df.schema:
        type_mismatch = (
            field.name in declared_schema.names
            and field.dataType != declared_schema[field.name].dataType
        )
        if type_mismatch and Folder(spark, path).last_name(f"{field.name}=*"):
            fields = [
                declared_schema[field.name] if inferred is field else inferred
                for inferred in df.schema
            ]
            return spark.read.schema(StructType(fields)).parquet(path)
    return df


Source = str | Tables


def resolve_tables(spark: SparkSession, source: Source) -> Tables:
    """Return `source` if it is already a `Tables` instance; otherwise treat it as a folder of Parquet tables."""
    return source if isinstance(source, Tables) else Tables(spark, str(source))


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one input table."""
    return resolve_tables(spark, source)[name]


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the requested order."""
    return resolve_tables(spark, source).open(names)
