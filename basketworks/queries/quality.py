"""Queries that audit and profile the Bronze and Silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworks.model import LINE_KEY
from basketworks.operators import checks, profiles, sketches
from basketworks.operators.joins import union_with_label
from basketworks.operators.reconciliation import reconcile_revenue
from basketworks.operators.silver import clean_lines
from basketworks.plans.audits import audit_bronze, audit_silver, get_finding_counts
from basketworks.queries.context import (
    derive_sales,
    read_bronze_transactions,
    read_bronze,
    create_warehouse_with_silver,
)
from basketworks.queries.tables import (
    silver_gifts,
    silver_shipping,
    silver_transactions,
)
from basketworks.sources.scratch import materialize, scratch_path


def _read_transactions_by_layer(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {
        "bronze": read_bronze_transactions(spark, data_dir),
        "silver": silver_transactions(spark, data_dir),
    }


def _read_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's order IDs and product names, skipping deduplication as it would not change the set of keys."""
    return clean_lines(read_bronze_transactions(spark, data_dir)).select(*LINE_KEY)


def bronze_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Bronze audit report and return its finding counts."""
    return get_finding_counts(
        audit_bronze(read_bronze(spark, data_dir), scratch_path(spark, "audit"))
    )


def silver_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver tables and their audit report, and return the finding counts."""
    silver = create_warehouse_with_silver(spark, data_dir).tables("silver")
    return get_finding_counts(
        audit_silver(read_bronze(spark, data_dir), silver, scratch_path(spark, "audit"))
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, untrimmed and distinct values in each Bronze transaction column."""
    return profiles.column_profile(read_bronze_transactions(spark, data_dir))


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the Bronze identifier columns without a large shuffle."""
    return sketches.estimate_cardinalities(read_bronze_transactions(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per layer and column, whether duplicate lines have identical or conflicting values."""
    layers = _read_transactions_by_layer(spark, data_dir)
    return union_with_label(
        {layer: profiles.duplicate_conflicts(lines) for layer, lines in layers.items()},
        "layer",
    )


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of the sale lines in each layer."""
    layers = _read_transactions_by_layer(spark, data_dir)
    return union_with_label(
        {layer: profiles.date_profile(lines) for layer, lines in layers.items()},
        "layer",
    )


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories, statuses and traffic sources in Bronze and Silver by share."""
    return profiles.compute_value_distributions(
        _read_transactions_by_layer(spark, data_dir)
    )


def manufacturer_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Bronze lines with a placeholder manufacturer and the valid manufacturers that remain."""
    return profiles.manufacturer_placeholders(read_bronze_transactions(spark, data_dir))


def invoice_formula_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the raw invoice total can be derived from revenue and discount, so that Gold can omit it."""
    return profiles.invoice_formula(read_bronze_transactions(spark, data_dir))


def quantity_violation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver lines with a non-positive quantity by order status."""
    return profiles.count_invalid_quantities_by_status(
        silver_transactions(spark, data_dir)
    )


def gift_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gift name and whether it matches the name of a sold product."""
    return profiles.match_gifts_to_products(
        silver_gifts(spark, data_dir), _read_line_keys(spark, data_dir)
    )


def gift_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the overlap between gifts and products to assess whether they can share a dimension."""
    return profiles.gift_match_summary(gift_name_matches(spark, data_dir))


def order_attribute_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have inconsistent traffic sources, statuses or payment methods."""
    return profiles.find_inconsistent_orders(silver_transactions(spark, data_dir))


def shipping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders with a shipping charge and those with more than one."""
    return profiles.compute_shipping_coverage(
        _read_line_keys(spark, data_dir), silver_shipping(spark, data_dir)
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass/fail results for the six Silver data quality expectations."""
    return checks.build_scorecard(
        materialize(silver_transactions(spark, data_dir)),
        silver_shipping(spark, data_dir),
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly line counts and revenue from Bronze to Gold."""
    sales = derive_sales(spark, data_dir)
    return reconcile_revenue(
        read_bronze_transactions(spark, data_dir), sales.transactions, sales
    )
