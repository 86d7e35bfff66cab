"""Queries that replay the input tables through a streaming job and return its final state.

Each job is stopped and restarted during the replay to simulate scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketworks.functions.numbers import total
from basketworks.operators.prepare import DEFAULT_CATEGORY, DEFAULT_SOURCE
from basketworks.plans.pair_ledger import PAIR_COUNTS
from basketworks.queries.context import (
    create_scratch_warehouse,
    read_bronze_transactions,
    read_rules,
)
from basketworks.queries.preparation import read_delivery_records
from basketworks.queries.tables import NAMED_ORDER_COLUMNS
from basketworks.sources.deliveries import (
    find_dated_deliveries,
    find_delivery,
    write_feeds,
)
from basketworks.sources.inputs import read_bronze_history, read_input
from basketworks.sources.scratch import scratch_path
from basketworks.sources.snapshots import Snapshot
from basketworks.streaming import lines, orphans
from basketworks.streaming.deliveries import refresh_on_arrival
from basketworks.streaming.feeds import route_export
from basketworks.streaming.replay import replay
from basketworks.streaming.runner import await_queries


def _replay_lines(
    bronze: DataFrame, start_query: Callable[[DataFrame, str], StreamingQuery]
) -> Snapshot:
    spark = bronze.sparkSession
    output_dir = scratch_path(spark, "stream")
    for streams in replay(spark, {"transactions": bronze}):
        start_query(streams["transactions"], output_dir).awaitTermination()
    return Snapshot.latest(spark, output_dir)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streamed sale lines, upsert them into Silver and return the final table."""
    return lines.SILVER_LINES.read(
        _replay_lines(read_bronze_transactions(spark, data_dir), lines.upsert_silver)
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily sales per traffic source, deduplicating redelivered lines."""
    return lines.DAILY_REVENUE.read(
        _replay_lines(
            read_bronze_transactions(spark, data_dir), lines.total_daily_revenue
        )
    )


def stream_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders containing each item pair, even when an order's lines span micro-batches."""
    bronze = read_bronze_transactions(spark, data_dir).select(
        "order_id", "product_name", "order_status"
    )
    return PAIR_COUNTS.read(_replay_lines(bronze, lines.count_pairs))


def stream_orphan_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have gifts or shipping charges but no sale line yet."""
    output_dir = scratch_path(spark, "stream")
    history = read_bronze_history(spark, data_dir)
    for streams in replay(
        spark,
        {feed: df.select("order_id", "load_date") for feed, df in history.items()},
    ):
        orphans.track_orphan_orders(streams, output_dir).awaitTermination()
    return orphans.open_orders(Snapshot.latest(spark, output_dir))


def stream_prepare_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed export rows into the three feeds, then aggregate the written rows by order."""
    output_dir = scratch_path(spark, "feeds")
    rules = read_rules(spark, data_dir)
    taxonomy = read_input(spark, data_dir, "product_taxonomy")
    for streams in replay(
        spark, {"export": read_input(spark, data_dir, "order_export")}
    ):
        await_queries(route_export(streams["export"], rules, taxonomy, output_dir))
    feed = F.col("feed")
    return (
        read_delivery_records(spark, find_delivery(spark, output_dir))
        .groupBy("order_id")
        .agg(
            F.count_if(feed == "transactions").alias("sale_rows"),
            F.count_if(feed == "gifts").alias("gift_rows"),
            F.count_if(feed == "shipping").alias("shipping_rows"),
            F.count_if(F.col("traffic_source") == DEFAULT_SOURCE).alias(
                "affiliate_rows"
            ),
            F.count_if(F.col("product_category") == DEFAULT_CATEGORY).alias(
                "other_category_rows"
            ),
            total("revenue").alias("revenue"),
            total(F.when(feed == "shipping", F.col("shipping_fee"))).alias(
                "shipping_fee"
            ),
        )
    )


def stream_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse as each delivery arrives and return its orders with their fact row counts."""
    warehouse = create_scratch_warehouse(spark)
    landing_dir = scratch_path(spark, "landing")
    write_feeds(spark, read_bronze_history(spark, data_dir), landing_dir)
    for delivery in find_dated_deliveries(spark, landing_dir):
        delivery.mark_ready(spark)
        refresh_on_arrival(spark, landing_dir, warehouse.location).awaitTermination()

    orders = warehouse.sales().with_names("dim_order").select(*NAMED_ORDER_COLUMNS)
    for fact_table, count_column in (
        ("fact_order_line", "line_count"),
        ("fact_gift", "gift_count"),
    ):
        counts = (
            warehouse.layer("gold")
            .read(fact_table)
            .groupBy("order_id")
            .agg(F.count("*").alias(count_column))
        )
        orders = orders.join(counts.hint("merge"), "order_id", "left").fillna(
            0, count_column
        )
    return orders
