"""Merge-on-read tables for small, frequent upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketworks.sources.snapshots import Snapshot, StoredTable

# Pending changes are compacted into the base once they reach this fraction of its row count.
MAX_PENDING_SHARE = 0.5
# Until then, they are compacted into one folder whenever they span this many folders.
MAX_PENDING_FOLDERS = 16


@dataclass(frozen=True)
class UpsertTable:
    """An upsert target whose cost per batch scales with batch size rather than table size.

    ``merge`` must reduce any mix of stored rows and changes to one row per key, and be associative
    and commutative. Changes are written alongside the base and merged on read until they reach a
    compaction threshold.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def unmerged(self, snapshot: Snapshot) -> DataFrame:
        """Return the base rows and pending changes, so that callers can filter before merging."""
        return snapshot.scan(self._stored(snapshot))

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows, merging any pending changes."""
        df = self.unmerged(snapshot)
        return self.merge(df) if len(self._stored(snapshot).folders) > 1 else df

    def stage(self, snapshot: Snapshot, changes_df: DataFrame) -> StoredTable:
        """Stage the changes, compacting if needed, and return the table ready to publish."""
        table = self._stored(snapshot)
        folders = list(table.folders.items())
        base_row_count = folders[0][1] if folders else 0
        if table.rows - base_row_count >= base_row_count * MAX_PENDING_SHARE:
            num_retained = 0
        else:
            num_retained = 1 if len(folders) > MAX_PENDING_FOLDERS else len(folders)
        to_compact_df = snapshot.scan(
            StoredTable(table.schema, dict(folders[num_retained:]))
        )
        staged = snapshot.stage(
            self.name, self.merge(to_compact_df.unionByName(changes_df))
        )
        return StoredTable(
            table.schema, {**dict(folders[:num_retained]), **staged.folders}
        )

    def _stored(self, snapshot: Snapshot) -> StoredTable:
        return snapshot.tables.get(self.name, StoredTable(self.schema))


def running_totals_table(name: str, schema: str, keys: Sequence[str]) -> UpsertTable:
    """Build a table that sums changes into running totals per key, dropping keys whose first measure is 0."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        measures = [
            field
            for field in StructType.fromDDL(schema).fields
            if field.name not in keys
        ]
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ]
        return df.groupBy(*keys).agg(*sums).filter(F.col(measures[0].name) != 0)

    return UpsertTable(name, schema, sum_by_key)
