"""Direct file access from tasks, for formats that Spark has no reader or writer for."""

from __future__ import annotations

import io
import math
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from basketworks.sources.files import StoragePath

_BUFFER_BYTES = 1 << 20
_TASK_BYTES = 1 << 26
_TEMP_FILE_PREFIX = ".draft-"


class FileEntry(NamedTuple):
    path: str
    """Path relative to the listed folder."""
    size: int
    modified_ns: int


def distribute_files(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Return a DataFrame of each file's ``path``, partitioned round-robin in descending order of size."""
    partitions_by_size = math.ceil(sum(file.size for file in files) / _TASK_BYTES)
    num_partitions = max(
        min(max(partitions_by_size, spark.sparkContext.defaultParallelism), len(files)),
        1,
    )
    paths = pa.array(
        [file.path for file in sorted(files, key=lambda file: -file.size)], pa.string()
    )
    indexed_df = spark.createDataFrame(
        pa.table({"path": paths, "turn": pa.array(range(len(files)), pa.int32())})
    )
    return indexed_df.repartitionById(num_partitions, "turn").drop("turn")


@dataclass(frozen=True)
class SharedFolder:
    """A serializable handle to a folder on the cluster's storage, for use in tasks."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> SharedFolder:
        return cls(StoragePath(spark, path).uri().replace("s3a://", "s3://", 1))

    @classmethod
    def new(cls, spark: SparkSession, path: str) -> SharedFolder:
        """Create an output folder. Raises ``FileExistsError`` if it exists and is not empty."""
        folder = StoragePath(spark, path)
        if folder.children():
            raise FileExistsError(f"{path} is not empty")
        folder.make_folder()
        return cls.at(spark, path)

    @cached_property
    def _storage(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri)

    def _locate(self, name: str) -> tuple[FileSystem, str]:
        fs, root = self._storage
        path = posixpath.normpath(f"{root}/{name}")
        if not path.startswith(f"{root}/"):
            raise ValueError(f"the path {name!r} leads out of the folder")
        return fs, path

    def files(self, recursive: bool = False) -> list[FileEntry]:
        """List all files, including hidden and empty ones, except temporary files created by ``writing``."""
        fs, root = self._storage
        entries = fs.get_file_info(FileSelector(root, recursive=recursive))
        files = (
            entry
            for entry in entries
            if entry.is_file and not entry.base_name.startswith(_TEMP_FILE_PREFIX)
        )
        return sorted(
            FileEntry(entry.path[len(root) + 1 :], entry.size, entry.mtime_ns)
            for entry in files
        )

    def reading(
        self, name: str, buffer_bytes: int = _BUFFER_BYTES
    ) -> io.BufferedReader:
        fs, path = self._locate(name)
        return io.BufferedReader(fs.open_input_file(path), buffer_bytes)

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so that task retries are safe."""
        fs, path = self._locate(name)
        parent = posixpath.dirname(path)
        temp_path = f"{parent}/{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
        fs.create_dir(parent)
        with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
            yield stream
        fs.move(temp_path, path)

    @contextmanager
    def workspace(self) -> Iterator[SharedFolder]:
        """Create a uniquely named temporary subfolder and delete it when the block exits."""
        name = f"work-{uuid.uuid4().hex}"
        fs, path = self._locate(name)
        fs.create_dir(path)
        try:
            yield SharedFolder(f"{self.uri}/{name}")
        finally:
            fs.delete_dir(path)
