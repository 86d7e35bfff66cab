"""Tables range-partitioned by order_id, so that a load rewrites only the affected partitions.

Order IDs increase over time, so a day's new orders fall in the last few partitions. Each late-arriving
or corrected order affects at most one more.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.sources.snapshots import Snapshot, StoredTable

# IDs in the same range differ only in this many low-order bits. If IDs are so sparse that a load would
# create too many partitions for its row count, the ranges are widened and the table is rewritten once.
RANGE_BITS = 20
_SPARE_RANGES = 16
_MIN_ROWS_PER_RANGE = 50_000
_MAX_RANGES = 100_000
_RANGE_FOLDER = re.compile(r"/range_(\d+)=(-?\d+)$")


@dataclass(frozen=True)
class OrderRanges:
    """A stored table, split into the range partitions affected by a set of orders and the rest."""

    snapshot: Snapshot
    name: str
    bits: int
    several: bool
    touched: StoredTable
    untouched: StoredTable

    @classmethod
    def around(
        cls, orders_df: DataFrame, snapshot: Snapshot, name: str, schema: str
    ) -> OrderRanges:
        """Split a table by the order IDs in ``orders_df``. Folders that aren't range partitions count as touched."""
        table = snapshot.tables.get(name, StoredTable(schema))
        matches = {folder: _RANGE_FOLDER.search(folder) for folder in table.folders}
        stored_ranges = {
            folder: (int(match[1]), int(match[2]))
            for folder, match in matches.items()
            if match
        }
        for bits in [
            *range(
                max((bits for bits, _ in stored_ranges.values()), default=RANGE_BITS),
                63,
                8,
            ),
            63,
        ]:
            row_counts = dict(
                orders_df.groupBy(F.shiftright("order_id", bits))
                .count()
                .limit(_MAX_RANGES)
                .collect()
            )
            incoming = {(bits, range_id) for range_id in row_counts}
            max_new_ranges = (
                _SPARE_RANGES + sum(row_counts.values()) / _MIN_ROWS_PER_RANGE
            )
            if (
                len(row_counts) < _MAX_RANGES
                and len(incoming - set(stored_ranges.values())) <= max_new_ranges
            ):
                break
        untouched = {
            folder
            for folder, key in stored_ranges.items()
            if key[0] == bits and key not in incoming
        }
        touched = table.part(table.folders.keys() - untouched)
        return cls(
            snapshot,
            name,
            bits,
            max(len(incoming), len(touched.folders)) > 1,
            touched,
            table.part(untouched),
        )

    def read(self) -> DataFrame:
        """Read the existing rows in the touched partitions."""
        return self.snapshot.scan(self.touched)

    def stage(self, df: DataFrame) -> StoredTable:
        """Stage ``df`` to replace the touched partitions. Add ``untouched`` to get the next table version."""
        partition_col = f"range_{self.bits}"
        with_range_df = df.withColumn(
            partition_col, F.shiftright("order_id", self.bits)
        )
        # Rebalance to avoid every task writing a file to every partition.
        output_df = (
            with_range_df.hint("rebalance", partition_col)
            if self.several
            else with_range_df
        )
        return self.snapshot.stage(self.name, output_df, partition_by=partition_col)
