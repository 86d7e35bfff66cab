"""Jobs that process the shop's raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators.prepare import AttributionRules, split_feeds
from basketworks.plans.gold_load import ConstraintError
from basketworks.plans.refresh import COMMITTED, refresh
from basketworks.plans.warehouse import PAIR_VIEW, initialize_warehouse
from basketworks.sources.deliveries import Delivery, write_feeds
from basketworks.sources.scratch import scratch_scope
from basketworks.sources.workbooks import read_workbooks


def prepare_feeds(
    spark: SparkSession,
    workbook_folder: str,
    rules: AttributionRules,
    taxonomy: DataFrame,
    feed_folder: str,
) -> Delivery:
    """Convert a folder of order workbooks into the three CSV feeds, overwriting existing feeds."""
    with scratch_scope(spark):
        export_df = read_workbooks(spark, workbook_folder).rows
        return write_feeds(spark, split_feeds(export_df, rules, taxonomy), feed_folder)


def run_export_pipeline(
    export_df: DataFrame, rules: AttributionRules, taxonomy: DataFrame, location: str
) -> DataFrame:
    """Split a raw export into feeds, load Bronze, Silver and Gold, and return the item pair view.

    Rows that fail Bronze or Gold validation are quarantined in that layer.
    """
    spark = export_df.sparkSession
    warehouse = initialize_warehouse(spark, location)
    delivery = write_feeds(
        spark, split_feeds(export_df, rules, taxonomy), f"{location}/feeds"
    )
    run = refresh(warehouse, delivery, strict=False)
    if run.status != COMMITTED:
        raise ConstraintError(run.error)
    warehouse.expose_views("gold")
    return spark.table(PAIR_VIEW)
