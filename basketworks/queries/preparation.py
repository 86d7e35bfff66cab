"""Queries on the raw order export and the CSV feeds derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.functions.numbers import total
from basketworks.model import BRONZE
from basketworks.operators import prepare, profiles, similarity
from basketworks.operators.joins import union_with_label
from basketworks.plans.preparation import prepare_feeds
from basketworks.queries.context import read_rules
from basketworks.sources.archives import unpack_files
from basketworks.sources.deliveries import Delivery, write_feeds
from basketworks.sources.feeds import read_feed
from basketworks.sources.inputs import read_bronze_history, read_input
from basketworks.sources.scratch import scratch_path
from basketworks.sources.workbooks import read_workbooks


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "order_export")


def _read_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "product_taxonomy")


def _unpack_workbooks(spark: SparkSession, data_dir: str) -> str:
    return unpack_files(
        read_input(spark, data_dir, "export_workbooks"),
        F.col("file_path"),
        F.col("file_bytes"),
    )


def read_delivery_records(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Read and union all feeds in a delivery, labelling each record with its feed name."""
    return union_with_label(
        {
            feed: read_feed(spark, path, BRONZE[feed])
            for feed, path in delivery.folders.items()
        },
        "feed",
    )


def read_export_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived order workbooks into one typed DataFrame with English column names."""
    return read_workbooks(spark, _unpack_workbooks(spark, data_dir)).rows


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived workbooks that must be re-exported, with the failure reason for each."""
    return read_workbooks(spark, _unpack_workbooks(spark, data_dir)).unreadable


def prepare_export_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three CSV feeds from the workbooks, then read them back and aggregate counts and amounts."""
    delivery = prepare_feeds(
        spark,
        _unpack_workbooks(spark, data_dir),
        read_rules(spark, data_dir),
        _read_taxonomy(spark, data_dir),
        scratch_path(spark, "feeds"),
    )
    amount = F.when(F.col("feed") == "shipping", F.col("shipping_fee")).otherwise(
        F.col("revenue")
    )
    return (
        read_delivery_records(spark, delivery)
        .groupBy("feed", "traffic_source", "product_category")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            total(amount).alias("amount"),
        )
    )


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each export column."""
    return profiles.profile_completeness(_read_export(spark, data_dir))


def referral_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten distinct referrals with their origins, to spot-check origin extraction."""
    return prepare.preview_referrals(_read_export(spark, data_dir))


def referral_origin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale rows and distinct referrals per referral origin."""
    return prepare.count_by_origin(_read_export(spark, data_dir))


def traffic_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the declared sources and referral channels of sale rows map to traffic sources."""
    return prepare.summarize_attribution(
        _read_export(spark, data_dir), read_rules(spark, data_dir)
    )


def traffic_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sale rows per channel, per declared source and per final source to show the effect of attribution."""
    attributed = prepare.attribute_traffic(
        prepare.sale_rows(_read_export(spark, data_dir)), read_rules(spark, data_dir)
    )
    return profiles.value_counts(
        attributed, ["channel", "declared_source", "traffic_source"]
    ).dropna()


def taxonomy_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each sold product's taxonomy category and count the rows whose exported category it corrects."""
    return prepare.summarize_classification(
        _read_export(spark, data_dir), _read_taxonomy(spark, data_dir)
    )


def approx_taxonomy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy taxonomy matches for sold product names that have no exact match."""
    return similarity.suggest_taxonomy_entries(
        _read_export(spark, data_dir), _read_taxonomy(spark, data_dir)
    )


def prepare_sale_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's non-test sale lines with order date, traffic source and corrected category."""
    return prepare.build_sale_feed(
        _read_export(spark, data_dir),
        read_rules(spark, data_dir),
        _read_taxonomy(spark, data_dir),
    )


def prepare_gift_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's gift lines with the gift tags stripped."""
    return prepare.build_gift_feed(_read_export(spark, data_dir))


def prepare_shipping_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's shipping charges."""
    return prepare.build_shipping_feed(_read_export(spark, data_dir))


def feed_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sale lines as CSV partitioned by load date, and read them back unchanged."""
    history = read_bronze_history(spark, data_dir, "transactions")
    delivery = write_feeds(spark, history, scratch_path(spark, "feeds"))
    return read_feed(
        spark, delivery.folders["transactions"], BRONZE["transactions"], dated=True
    )
