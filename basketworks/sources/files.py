"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class StoragePath:
    """A file or folder on the cluster's storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the qualified path with special characters percent-encoded."""
        return quote(self.qualified(), safe=":/@")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        """Rename atomically, failing if the target already exists."""
        destination = StoragePath(self.spark, target)
        if destination.exists() or not self._system.rename(
            self._path, destination._path
        ):
            raise FileExistsError(f"cannot move {self._path.toString()} to {target}")

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content, indent=1, default=str).encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. Fails if it already exists."""
        temp_path = f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
        temp_file = StoragePath(self.spark, temp_path)
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self._path.toString())


class OwnedFolder(StoragePath):
    """A uniquely named folder that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{unique_folder_name(label)}"
        super().__init__(spark, self.path)
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def unique_folder_name(label: str) -> str:
    """Return a folder name with a random suffix to avoid collisions between runs."""
    return f"{label}-{uuid.uuid4().hex[:16]}"


def relative_path(spark: SparkSession, file_uri: Column, folder: str) -> Column:
    """Convert a ``_metadata.file_path`` URI to a decoded path relative to ``folder``."""
    decoded = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded, F.lit(len(StoragePath(spark, folder).qualified()) + 2))


def attach_observation(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects metrics during the write, avoiding a second pass over the data.

    After the write, the observation holds the aggregates, plus the row count under the key ``rows``.
    """
    observation = Observation()
    metrics = {"rows": F.count("*"), **aggregates}
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        observation,
    )


@contextmanager
def open_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily allow ``count`` concurrent partition writers per task, unless the session already sets a limit.

    This avoids sorting each task's rows by partition before writing. Spark falls back to sorting above the limit.
    """
    was_unset = spark.conf.get(_MAX_WRITERS_CONFIG_KEY, None) is None
    if was_unset:
        # Add one because Spark starts sorting as soon as the limit is reached.
        spark.conf.set(_MAX_WRITERS_CONFIG_KEY, count + 1)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_MAX_WRITERS_CONFIG_KEY)
