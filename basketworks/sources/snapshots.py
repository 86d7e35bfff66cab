"""Atomic multi-table commits using versioned snapshots.

Spark commits one table at a time, but a warehouse layer must be updated atomically. Each table is
therefore written to a new folder, and a single small manifest then lists the current folders::

    <root>/_versions/00000007.json
    <root>/dim_order/data-3f9c.../part-*.parquet

Readers use the latest manifest and never see uncommitted output. Data is never modified in place or
deleted, so a query that started before a load keeps reading the same version (snapshot isolation).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketworks.sources.files import (
    StoragePath,
    attach_observation,
    unique_folder_name,
)


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the row count of each of its data folders, oldest first."""

    schema: str
    folders: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def empty_like(cls, df: DataFrame) -> StoredTable:
        return cls(", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes))

    @property
    def rows(self) -> int:
        return sum(self.folders.values())

    def part(self, folders: Collection[str]) -> StoredTable:
        return replace(
            self,
            folders={
                folder: count
                for folder, count in self.folders.items()
                if folder in folders
            },
        )

    def __add__(self, other: StoredTable) -> StoredTable:
        return replace(self, folders={**self.folders, **other.folders})


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame, built so that the optimizer can eliminate joins against it."""
    fields = StructType.fromDDL(schema).fields
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in fields
    ]
    return spark.range(0).select(*columns).filter(F.lit(False))


def _manifest_path(spark: SparkSession, root: str, version: int) -> StoragePath:
    return StoragePath(spark, f"{root}/_versions/{version:08d}.json")


@dataclass(frozen=True)
class Snapshot:
    """One published version of the tables under ``root``. Version 0 has no tables yet.

    ``notes`` holds metadata committed atomically with the tables, such as the last batch applied.
    """

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    on_publish: Callable[[], None] | None = field(default=None, compare=False)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Snapshot:
        """Load the latest snapshot under ``root``, or an empty one if nothing has been published."""
        names = StoragePath(spark, f"{root}/_versions").children()
        versions = [
            int(name.removesuffix(".json"))
            for name in names
            if re.fullmatch(r"\d+\.json", name)
        ]
        return cls.at(spark, root, max(versions)) if versions else cls(spark, root)

    @classmethod
    def at(cls, spark: SparkSession, root: str, version: int) -> Snapshot:
        """Load the snapshot as of the given version (time travel)."""
        manifest = _manifest_path(spark, root, version).read_json()
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return cls(spark, root, version, tables, manifest["notes"])

    def paths(self, table: StoredTable) -> list[str]:
        return [f"{self.root}/{folder}" for folder in table.folders]

    def read(self, name: str) -> DataFrame:
        """Read a published table by name."""
        return self.scan(self.tables[name])

    def scan(self, table: StoredTable) -> DataFrame:
        """Read a published or staged table."""
        if not table.rows:
            return empty_table(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*self.paths(table))

    def stage(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> StoredTable:
        """Write table data to a new folder that is not visible to readers until published.

        Each value of the integer column ``partition_by`` gets a folder, and the column is dropped from the schema.
        """
        folder = f"{name}/{unique_folder_name('data')}"
        path = f"{self.root}/{folder}"
        bounds = (
            {"lowest": F.min(partition_by), "highest": F.max(partition_by)}
            if partition_by
            else {}
        )
        observed_df, observation = attach_observation(df, **bounds)
        observed_df.write.parquet(path, partitionBy=partition_by)
        metrics = observation.get
        if not partition_by:
            return replace(
                StoredTable.empty_like(df), folders={folder: metrics["rows"]}
            )

        row_counts = [(metrics["lowest"], metrics["rows"])]
        if metrics["lowest"] != metrics["highest"]:
            row_counts = (
                self.spark.read.schema(df.schema)
                .parquet(path)
                .groupBy(partition_by)
                .count()
                .collect()
            )
        folders = {
            f"{folder}/{partition_by}={value}": count
            for value, count in sorted(row_counts)
            if count
        }
        return replace(StoredTable.empty_like(df.drop(partition_by)), folders=folders)

    def publish(
        self, changes: Mapping[str, StoredTable | None], **notes: Any
    ) -> Snapshot:
        """Atomically commit staged tables as a new version. ``None`` drops a table; unlisted ones are unchanged.

        Raises ``FileExistsError`` if another writer has published since this snapshot was read.
        """
        tables = {
            name: asdict(table)
            for name, table in {**self.tables, **changes}.items()
            if table
        }
        manifest_path = _manifest_path(self.spark, self.root, self.version + 1)
        manifest_path.create_json({"tables": tables, "notes": {**self.notes, **notes}})
        if self.on_publish:
            self.on_publish()
        return replace(
            Snapshot.at(self.spark, self.root, self.version + 1),
            on_publish=self.on_publish,
        )

    def unused_folders(self) -> list[str]:
        """List the data folders that this version doesn't reference, for a retention job to expire.

        The result includes folders staged by in-progress loads, so only old ones should be deleted.
        """
        referenced = {
            "/".join(folder.split("/")[:2])
            for table in self.tables.values()
            for folder in table.folders
        }
        return [
            f"{self.root}/{name}/{child}"
            for name in StoragePath(self.spark, self.root).children()
            for child in StoragePath(self.spark, f"{self.root}/{name}").children()
            if child.startswith("data-") and f"{name}/{child}" not in referenced
        ]
