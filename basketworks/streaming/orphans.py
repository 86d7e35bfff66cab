"""Track orphan gifts and shipping charges, whose order has no sale line yet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketworks.operators.joins import union_with_label
from basketworks.sources.ranges import OrderRanges
from basketworks.sources.scratch import materialize
from basketworks.sources.snapshots import Snapshot, StoredTable
from basketworks.streaming.runner import maintain_tables

OPEN_ORDERS = "open_orders"
_EMPTY_OPEN_ORDERS = StoredTable(
    "order_id bigint, gift_rows bigint, shipping_rows bigint, first_load date"
)


def open_orders(snapshot: Snapshot) -> DataFrame:
    """Return orders that have no sale line yet, with their gift and shipping row counts and first load date."""
    return snapshot.scan(snapshot.tables.get(OPEN_ORDERS, _EMPTY_OPEN_ORDERS))


def _stage_open_orders(current: Snapshot, batch: DataFrame) -> dict[str, StoredTable]:
    updated_df = materialize(batch)
    ranges = OrderRanges.around(
        updated_df, current, OPEN_ORDERS, _EMPTY_OPEN_ORDERS.schema
    )
    unchanged_df = ranges.read().join(updated_df, "order_id", "left_anti")
    still_open_df = updated_df.filter("NOT sold").drop("sold")
    return {
        OPEN_ORDERS: ranges.stage(unchanged_df.unionByName(still_open_df))
        + ranges.untouched
    }


def track_orphan_orders(
    bronze: Mapping[str, DataFrame], folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``open_orders`` from the three Bronze streams, regardless of arrival order.

    The state holds four small values per order. Sold orders stay in state because a sale line
    closes its order permanently, even if gifts for it arrive much later.
    """
    feed = F.col("feed")
    orders_df = (
        union_with_label(
            {name: df.select("order_id", "load_date") for name, df in bronze.items()},
            "feed",
        )
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count_if(feed == "gifts").alias("gift_rows"),
            F.count_if(feed == "shipping").alias("shipping_rows"),
            F.min("load_date").alias("first_load"),
            F.some(feed == "transactions").alias("sold"),
        )
    )
    return maintain_tables(orders_df, folder, _stage_open_orders, interval)
