"""Utilities for running this library's Python code inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketworks.sources.files import StoragePath, unique_folder_name
from basketworks.sources.scratch import application_folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]
"""The columns of a batch, each a list, a NumPy array or an Arrow array."""

_shipped_application_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on every executor, including those that start later."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that Spark already distributes.
        if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        archive_path = StoragePath(
            spark, f"{application_folder(spark)}/{unique_folder_name('library')}.zip"
        )
        archive_path.create(buffer.getvalue())
        sc.addPyFile(archive_path.uri())
        _shipped_application_ids.add(sc.applicationId)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def iter_rows(batches: Batches, at_once: int = 256) -> Iterator[tuple]:
    """Yield rows as tuples, converting at most ``at_once`` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, at_once).columns),
                strict=True,
            )


def release_freed_memory() -> None:
    """Release unused memory from Arrow's pool to the operating system.

    Spark reuses Python workers, and memory retained by the pool is unavailable to Python and NumPy.
    """
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply a function from this library with ``mapInArrow``. It must yield each batch's columns in schema order."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, output_schema) for columns in func(batches)
        )
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)
