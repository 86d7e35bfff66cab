"""Queries that run the warehouse jobs in a scratch directory and return the persisted results."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.functions.numbers import total
from basketworks.model import BRONZE, GOLD, LAYERS
from basketworks.operators.checks import reconcile_layers
from basketworks.operators.constraints import audit_constraints
from basketworks.operators.joins import union_with_label
from basketworks.plans.audits import audit_staging_constraints
from basketworks.plans.intake import ingest_deliveries
from basketworks.plans.loads import load_bronze, load_gold, load_silver
from basketworks.plans.preparation import run_export_pipeline
from basketworks.plans.refresh import daily_refresh, refresh, run_step
from basketworks.plans.warehouse import PAIR_VIEW, Warehouse, initialize_warehouse
from basketworks.queries.context import (
    create_scratch_warehouse,
    read_bronze,
    read_rules,
    create_warehouse_with_silver,
)
from basketworks.sources.archives import unpack_files
from basketworks.sources.deliveries import (
    Delivery,
    find_dated_deliveries,
    find_delivery,
    write_feeds,
)
from basketworks.sources.feeds import CONSTRAINT_VIOLATION_REASONS
from basketworks.sources.inputs import read_bronze_history, read_input
from basketworks.sources.scratch import scratch_path


def _unpack_archived_delivery(
    spark: SparkSession, data_dir: str, keep_folders: bool = False
) -> Delivery:
    """Unpack the archived files of known feeds to ``<feed>/file-<URL-encoded path>.csv``.

    Archived paths are arbitrary strings and may not be valid file names. A flat directory is also fast
    to list. With ``keep_folders``, each archived folder is unpacked to its own subfolder instead.
    """
    files = read_input(spark, data_dir, "feed_files").filter(
        F.col("feed").isin(*BRONZE)
    )
    path = F.format_string("%s/file-%s.csv", "feed", F.url_encode("file_path"))
    if keep_folders:
        folder, file_name = (
            F.url_encode(F.regexp_extract("file_path", r"(?s)\A(?:(.*)/)?(.*)", group))
            for group in (1, 2)
        )
        # "a.csv" and "/a.csv" map to the same folder and name, so add the path length to avoid a collision.
        path = F.format_string(
            "%s/folder-%s/%d-%s.csv", "feed", folder, F.length("file_path"), file_name
        )
    return find_delivery(spark, unpack_files(files, path, F.col("file_text")))


def _decode_archived_path(file_name_col: str) -> Column:
    return F.url_decode(F.regexp_extract(file_name_col, r"^file-(.*)\.csv$", 1))


def _load_archived_feeds(
    spark: SparkSession, data_dir: str, tolerated: Collection[str] = ()
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    load_bronze(
        warehouse, _unpack_archived_delivery(spark, data_dir), tolerated=tolerated
    )
    return warehouse


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse, populate Bronze, rerun initialization and list the resulting 18 tables."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace("bronze", read_bronze(spark, data_dir))
    return initialize_warehouse(spark, warehouse.location).inventory()


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV files into Bronze and return all loaded records, labelled by feed."""
    return union_with_label(
        _load_archived_feeds(spark, data_dir).tables("bronze"), "feed"
    )


def bronze_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV files into Bronze and count the quarantined records by file and reason."""
    warehouse = _load_archived_feeds(spark, data_dir)
    rejects = union_with_label(
        {feed: warehouse.quarantine("bronze", feed) for feed in BRONZE}, "feed"
    )
    counts = rejects.groupBy("file_path", "reason", "feed").agg(
        F.count("*").alias("rejected_records")
    )
    return counts.withColumn("file_path", _decode_archived_path("file_path"))


def bronze_strict_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each archived folder as one atomic delivery and return the outcome per delivery."""
    result = ingest_deliveries(
        create_scratch_warehouse(spark),
        _unpack_archived_delivery(spark, data_dir, keep_folders=True),
    )
    return result.outcomes.withColumn(
        "delivery", F.url_decode(F.regexp_replace("delivery", "^folder-", ""))
    )


def staging_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean all archived records with valid types, then audit Bronze and Silver constraints per column."""
    warehouse = _load_archived_feeds(
        spark, data_dir, tolerated=CONSTRAINT_VIOLATION_REASONS
    )
    load_silver(warehouse)
    return audit_staging_constraints(warehouse)


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver from Bronze and reconcile row counts to show how many rows cleaning removed per table."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace("bronze", read_bronze(spark, data_dir))
    load_silver(warehouse)
    return reconcile_layers(warehouse.tables("bronze"), warehouse.tables("silver"))


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial Gold load from Silver and return published and quarantined row counts per table."""
    warehouse = create_warehouse_with_silver(spark, data_dir, "transactions", "gifts")
    report = load_gold(warehouse)
    quarantine_counts = [
        F.when(F.col("table_name") == name, count)
        for name, count in report.set_aside.items()
    ]
    return warehouse.inventory("gold").select(
        "table_name",
        "row_count",
        F.coalesce(*quarantine_counts, F.lit(0)).cast("bigint").alias("set_aside"),
    )


def gold_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Gold and audit all declared constraints, including string length limits."""
    warehouse = create_warehouse_with_silver(spark, data_dir, "transactions", "gifts")
    load_gold(warehouse)
    return audit_constraints(
        GOLD.values(), warehouse.layer("gold").read, warehouse.rows("gold")
    )


def warehouse_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict refresh on each delivery's CSV feeds and return the Gold row counts after each run."""
    feed_folder = scratch_path(spark, "feeds")
    location = scratch_path(spark, "warehouse")
    write_feeds(spark, read_bronze_history(spark, data_dir), feed_folder)
    daily_refresh(spark, feed_folder, location)
    runs = Warehouse(spark, location).runs()
    table_counts = runs.select(
        "load_date", "status", F.explode("gold_rows").alias("table_name", "row_count")
    )
    return table_counts.select("load_date", "table_name", "status", "row_count")


def warehouse_stepwise_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery one layer at a time and return the table and pair view counts visible after each step."""
    warehouse = create_scratch_warehouse(spark)
    feed_folder = scratch_path(spark, "feeds")
    warehouse.expose_views("gold")
    write_feeds(spark, read_bronze_history(spark, data_dir), feed_folder)
    step_metrics = []
    for delivery in find_dated_deliveries(spark, feed_folder):
        for layer in LAYERS:
            run_step(
                warehouse,
                layer,
                delivery if layer == "bronze" else None,
                strict=layer != "gold",
            )
            bronze, silver, gold = map(warehouse.rows, LAYERS)
            row_counts = (
                sum(bronze.values()),
                sum(silver.values()),
                gold["dim_order"],
                gold["fact_order_line"],
            )
            pair_counts = (
                spark.table(PAIR_VIEW)
                .agg(F.count("*"), total("pair_order_count"))
                .first()
            )
            step_metrics.append((delivery.load_date, layer, *row_counts, *pair_counts))
    count_cols = (
        "bronze_rows",
        "silver_rows",
        "order_rows",
        "line_rows",
        "pair_rows",
        "pair_orders",
    )
    return spark.createDataFrame(
        step_metrics,
        "load_date date, step string"
        + "".join(f", {name} long" for name in count_cols),
    )


def refresh_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV files through all three layers and return per-table row counts from the run log."""
    warehouse = create_scratch_warehouse(spark)
    refresh(warehouse, _unpack_archived_delivery(spark, data_dir), strict=False)
    return (
        warehouse.runs()
        .select(F.inline("steps"))
        .select(
            "layer", F.explode("rows").alias("table_name", "row_count"), "set_aside"
        )
        .withColumn(
            "set_aside",
            F.coalesce(F.try_element_at("set_aside", "table_name"), F.lit(0)),
        )
    )


def export_to_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw export through feed preparation and all three layers, returning co-purchased item pairs."""
    return run_export_pipeline(
        read_input(spark, data_dir, "order_export"),
        read_rules(spark, data_dir),
        read_input(spark, data_dir, "product_taxonomy"),
        scratch_path(spark, "warehouse"),
    )
