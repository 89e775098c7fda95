"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._resolve("")).toString()

    def has(self, name: str) -> bool:
        """Return whether the given file or directory exists."""
        return self._files.exists(self._resolve(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of entries matching a glob pattern, sorted by path."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._resolve(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last entry matching a glob pattern, or None if nothing matches."""
        statuses = self._files.globStatus(self._resolve(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob pattern, keyed by base name."""
        statuses = self._files.globStatus(self._resolve(pattern)) or ()
        return {
            status.getPath().getName(): status.getLen()
            for status in statuses
            if status.isFile()
        }

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 text file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a file. Raise `FileExistsError` rather than overwrite an existing one."""
        target_path = self._resolve(name)
        temp_path = self._path_class(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another job has written {self.path}/{name}.")

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        dir_path = self._resolve("")
        if self._files.exists(dir_path):
            raise FileExistsError(self.path)
        self._files.mkdirs(dir_path)
        self._files.deleteOnExit(dir_path)
