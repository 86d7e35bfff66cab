"""Extract archived files from a DataFrame with one row per file into a directory."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from basketworks.sources.files import StoragePath
from basketworks.sources.folders import SharedFolder
from basketworks.sources.scratch import scratch_path
from basketworks.tasks import Batches, Columns, map_batches


def unpack_files(files: DataFrame, path: Column, content: Column) -> str:
    """Write each row's content to its relative path in a new scratch directory.

    Writes run on the executors, and text is encoded as UTF-8. Returns the directory path.
    """
    spark = files.sparkSession
    output_dir = StoragePath(spark, scratch_path(spark, "files")).qualified()
    folder = SharedFolder.new(spark, output_dir)

    def write_files(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for relative_path, data in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                with folder.writing(relative_path) as stream:
                    stream.write(data.as_buffer())
            yield [batch["path"]]

    entries = files.select(path.alias("path"), content.cast("binary").alias("content"))
    map_batches(entries, write_files, "path string").write.format("noop").mode(
        "append"
    ).save()
    return output_dir
