"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a
new folder and becomes visible only once a small commit file references it:

    <table>/commit=000001-3fa2c41b/...        data, written by Spark
    <table>/_commits/000000000001.json        the folders that make up the table

Readers use the latest commit file, so they see either the old version or the new one. Nothing is deleted;
`unused_folders` lists what a retention job may remove. Concurrent writers are not supported.

The commit file also records the table's key columns, if any. Reads then return one row per key, regardless of
how the rows are distributed across folders.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunwright.functions.ordering import SortTerm, descending
from dunwright.operators.keyed import first_per_key
from dunwright.session import create_small_dataframe
from dunwright.sources.files import Folder
from dunwright.sources.formats import PARQUET, FileFormat

log = logging.getLogger(__name__)

# Values of the partition column: integers or strings without special characters.
Partitions = Collection[int | str | None]

# The folder name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Internal column of keyed tables that holds the number of the commit that added each row.
VERSION = "_version"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    progress: Any = None
    keys: Sequence[str] = ()
    order: Sequence[Sequence[str]] = ()
    # Compaction level per folder: how many times its rows have been merged. Level 0 is omitted.
    merges: dict[str, int] = field(default_factory=dict)

    def current(self, df: DataFrame) -> DataFrame:
        """Keep the first row per key in the table's sort order, breaking ties by latest version. No-op without keys."""
        order = [*(SortTerm(*term) for term in self.order), descending(VERSION)]
        return (
            first_per_key(df, self.keys, order).select(*df.columns) if self.keys else df
        )


def _get_commit_path(commit_number: int) -> str:
    return f"_commits/{commit_number:012d}.json"


class StoredTable:
    """A file-based table with atomic commits, optionally partitioned by one column.

    `keys` and `order` are recorded in the table's first commit. `order` determines which row is kept for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
        keys: Sequence[str] = (),
        order: Sequence[SortTerm] = (),
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._partition_by = partition_by
        self._format = file_format
        self._known = _Commit(keys=keys, order=order)

    def create(self, schema: StructType | str) -> StoredTable:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(
                replace(self._known, number=1, schema=struct_type.jsonValue())
            )
        return self

    def exists(self) -> bool:
        """Return whether the table has been created or has a committed write."""
        return self._last_commit().number > 0

    def progress(self) -> Any:
        """Return the JSON progress marker committed with the last write, used to resume after a restart."""
        return self._last_commit().progress

    def folders(self, partitions: Partitions | None = None) -> list[str]:
        """Return the active data folders for the given partitions, or for the whole table."""
        return [
            f"{self._root.path}/{name}"
            for name in self._folder_names(self._last_commit(), partitions)
        ]

    def folder_sizes(self) -> list[int]:
        """Return the size in bytes of each active folder, oldest first."""
        return [
            sum(self._root.file_sizes(f"{name}/*").values())
            for name in self._last_commit().folders
        ]

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and uncommitted writes. They are safe to delete when no job is running."""
        referenced = {name.split("/")[0] for name in self._last_commit().folders}
        return [
            f"{self._root.path}/{name}"
            for name in self._root.names("commit=*")
            if name not in referenced
        ]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the latest version. A partition filter prunes other folders; `partitions` also avoids listing them."""
        commit = self._last_commit()
        if not commit.number:
            raise FileNotFoundError(
                f"No write to {self._root.path} has been completed."
            )
        folder_names = self._folder_names(commit, partitions)
        df = self._scan(commit, folder_names)
        # Keys are already unique within a folder, so a single folder needs no deduplication.
        return (commit.current(df) if len(folder_names) > 1 else df).drop(VERSION)

    def replace(self, df: DataFrame, progress: Any = None) -> None:
        """Atomically overwrite the table with `df`."""
        latest = self._last_commit()
        self._commit(latest, latest.folders, df, progress)

    def append(
        self, df: DataFrame, progress: Any = None, replacing: Partitions = ()
    ) -> None:
        """Append `df` and, in the same commit, drop the existing data of the partitions in `replacing`."""
        latest = self._last_commit()
        self._commit(latest, self._folder_names(latest, replacing), df, progress)

    def compact(self, max_folders: int) -> None:
        """Compact a partition's folders whenever more than `max_folders` are at the same compaction level.

        Each row is therefore rewritten a logarithmic number of times. A partition's first folder, usually its large
        initial load, is never rewritten. Query results are unaffected.
        """
        level = 0
        while to_compact := self._due_for_merging(
            latest := self._last_commit(), level, max_folders
        ):
            level += 1
            self._commit(
                latest,
                to_compact,
                self._scan(latest, to_compact),
                latest.progress,
                level,
            )

    @staticmethod
    def _due_for_merging(commit: _Commit, level: int, max_folders: int) -> list[str]:
        by_partition = defaultdict(list)
        for name in commit.folders:
            by_partition[name.partition("/")[2]].append(name)
        groups = (
            [name for name in dirs[1:] if commit.merges.get(name, 0) == level]
            for dirs in by_partition.values()
        )
        return [name for names in groups if len(names) > max_folders for name in names]

    def _scan(self, commit: _Commit, folder_names: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folder_names:
            return create_small_dataframe(self._spark, [], schema)
        reader = self._format.reader(self._spark, schema).option(
            "basePath", self._root.path
        )
        return reader.load(
            [f"{self._root.path}/{name}" for name in folder_names]
        ).select(*schema.names)

    def _folder_names(
        self, commit: _Commit, partitions: Partitions | None
    ) -> list[str]:
        if partitions is None:
            return commit.folders
        requested = {
            f"{self._partition_by}={NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [name for name in commit.folders if name.split("/")[-1] in requested]

    def _last_commit(self) -> _Commit:
        may_be_stale = not self._known.number or self._root.has(
            _get_commit_path(self._known.number + 1)
        )
        if may_be_stale and (file_name := self._root.last_name("_commits/*.json")):
            self._known = _Commit(
                **json.loads(self._root.read_text(f"_commits/{file_name}"))
            )
        return self._known

    def _commit(
        self,
        parent: _Commit,
        removed: list[str],
        df: DataFrame,
        progress: Any,
        level: int = 0,
    ) -> None:
        number = parent.number + 1
        removed_set = set(removed)
        if parent.keys:
            df = parent.current(
                df if level else df.withColumn(VERSION, F.lit(number).cast("long"))
            )
        added = self._write(df, f"commit={number:06d}-{uuid.uuid4().hex[:8]}")
        levels = {
            name: parent.merges.get(name, 0)
            for name in parent.folders
            if name not in removed_set
        }
        levels |= dict.fromkeys(added, level)
        layout = {
            "folders": list(levels),
            "merges": {name: count for name, count in levels.items() if count},
        }
        self._publish(
            replace(
                parent,
                number=number,
                schema=df.schema.jsonValue(),
                progress=progress,
                **layout,
            )
        )
        for name in added:
            log.info("Stored %s/%s", self._root.path, name)

    def _publish(self, commit: _Commit) -> None:
        self._root.publish_text(
            _get_commit_path(commit.number), json.dumps(asdict(commit))
        )
        self._known = commit

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        writer = self._format.writer(df)
        if not self._partition_by:
            writer.save(f"{self._root.path}/{folder}")
            return [folder]
        writer.partitionBy(self._partition_by).save(f"{self._root.path}/{folder}")
        return [
            f"{folder}/{partition}"
            for partition in self._root.names(f"{folder}/{self._partition_by}=*")
        ]


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df`, and return a DataFrame that reads the written data."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
