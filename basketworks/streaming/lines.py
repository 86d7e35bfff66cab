"""Tables maintained incrementally from a stream of raw sale lines.

Lines may arrive in any order and in any batch. Late data is always accepted, so there are no
watermarks. Each job's result depends only on the lines received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketworks.functions.orders import is_active
from basketworks.functions.text import basket_item, has_words
from basketworks.model import MONEY_TOTAL, PRODUCT_KEY, SILVER
from basketworks.operators.silver import best_lines, clean_lines
from basketworks.plans.pair_ledger import stage_added_items
from basketworks.sources.running import UpsertTable, running_totals_table
from basketworks.sources.scratch import materialize
from basketworks.sources.snapshots import Snapshot, StoredTable
from basketworks.streaming.runner import maintain_tables

SILVER_LINES = UpsertTable("transactions", SILVER["transactions"].schema, best_lines)
DAILY_REVENUE = running_totals_table(
    "daily_revenue",
    f"order_date date, traffic_source string, line_count bigint, "
    f"revenue {MONEY_TOTAL}, amount_received {MONEY_TOTAL}",
    ["order_date", "traffic_source"],
)

# Deduplication key: cleaned lines that match on these columns are resends of the same line.
RESENT_LINE_KEY = (
    "order_id",
    "order_date",
    "traffic_source",
    *PRODUCT_KEY,
    "revenue",
    "discount_amount",
)


def _start_upsert_stream(
    changes: DataFrame, table: UpsertTable, folder: str, interval: str | None
) -> StreamingQuery:
    return maintain_tables(
        changes,
        folder,
        lambda current, batch: {table.name: table.stage(current, batch)},
        interval,
    )


def upsert_silver(
    bronze: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert into ``SILVER_LINES``, replacing a stored line when the cleaning rules rank a new one higher."""

    def stage_upsert(current: Snapshot, batch: DataFrame) -> dict[str, StoredTable]:
        # Materialize because the merge reads its input several times and a batch may be evaluated only once.
        return {SILVER_LINES.name: SILVER_LINES.stage(current, materialize(batch))}

    return maintain_tables(clean_lines(bronze), folder, stage_upsert, interval)


def total_daily_revenue(
    bronze: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_REVENUE``, counting each active line once on its order date, however late it arrives."""
    deduplicated_df = (
        clean_lines(bronze)
        .filter(F.col("order_date").isNotNull() & is_active(F.col("order_status")))
        .select(*RESENT_LINE_KEY, "amount_received")
        .dropDuplicates(list(RESENT_LINE_KEY))
        .selectExpr(
            "order_date",
            "traffic_source",
            "1 AS line_count",
            "revenue",
            "amount_received",
        )
    )
    return _start_upsert_stream(deduplicated_df, DAILY_REVENUE, folder, interval)


def count_pairs(
    bronze: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a pair ledger by pairing each new item with the items already in its order.

    Each line is filtered on its own status. A later cancellation does not retract earlier counts.
    """
    name = F.col("product_name")
    valid_df = bronze.filter(
        F.col("order_id").isNotNull()
        & is_active(F.col("order_status"))
        & has_words(name)
    )
    items_df = valid_df.select("order_id", basket_item(name).alias("item"))
    return maintain_tables(items_df, folder, stage_added_items, interval)
