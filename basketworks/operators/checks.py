"""Data-quality checks based on row counts. Each returns (subject, finding)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.dates import order_date_parts
from basketworks.functions.numbers import total
from basketworks.functions.orders import CANCELLED_STATUS
from basketworks.functions.text import is_blank
from basketworks.model import LINE_KEY
from basketworks.operators.joins import union_with_label
from basketworks.operators.repeats import is_possible_duplicate

# Columns that must be populated for a cleaned sale line to be usable in reports.
CRITICAL_COLUMNS = (
    "order_id",
    "order_date",
    "product_name",
    "customer_email",
    "product_category",
    "order_status",
    "traffic_source",
)


def aggregate_metrics(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Compute named aggregates over the whole table and return one row per metric."""
    metrics = df.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    return metrics.unpivot([], list(aggregates), "subject", "finding")


def count_where(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows that match each named condition, treating null as false."""
    return aggregate_metrics(
        df, {name: F.count_if(condition) for name, condition in conditions.items()}
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    counts = {
        name: df.agg(F.count("*").alias("finding")) for name, df in tables.items()
    }
    return union_with_label(counts, "subject")


def is_missing(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a predicate per column that is true for nulls and blank strings."""
    dtypes = dict(df.dtypes)
    return {
        name: is_blank(F.col(name)) if dtypes[name] == "string" else F.isnull(name)
        for name in columns
    }


def date_part_mismatches() -> dict[str, Column]:
    """Return a predicate per stored date part that is true when it does not match the order date."""
    return {
        name: F.col(name) != expected for name, expected in order_date_parts().items()
    }


def find_duplicate_line_groups(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return duplicate (order, product name) keys with counts of ``rows`` and ``variants``, plus ``aggregates``."""
    variants = (
        lines.filter(is_possible_duplicate(lines, LINE_KEY))
        .groupBy(*lines.columns)
        .agg(F.count("*").alias("copies"))
    )
    groups = variants.groupBy(*LINE_KEY).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("variants"), *aggregates
    )
    return groups.filter(F.col("rows") > 1)


def is_duplicate_key() -> Column:
    """Check whether a ``find_duplicate_line_groups`` row is a duplicate key. A null order_id is not a key."""
    return F.col("order_id").isNotNull() & (F.col("rows") > 1)


def duplicate_metrics() -> dict[str, Column]:
    """Return ``find_duplicate_line_groups`` aggregates: duplicate keys, their extra rows and exact duplicates."""
    return {
        "repeated_keys": F.count_if(is_duplicate_key()),
        "key_surplus": total(F.when(is_duplicate_key(), F.col("rows") - 1)),
        "row_surplus": total(F.col("rows") - F.col("variants")),
    }


def orphan_counts(
    child_tables: Mapping[str, DataFrame], transactions: DataFrame
) -> DataFrame:
    """Count the rows in each child table whose order has no sale line.

    All tables are reduced to one row per order in a single aggregation instead of using anti joins.
    """
    sale_lines = transactions.filter("order_id IS NOT NULL")
    order_ids = {
        name: df.select("order_id")
        for name, df in {**child_tables, "_sold": sale_lines}.items()
    }
    counts = [F.count_if(F.col("source") == name).alias(name) for name in order_ids]
    orphans = (
        union_with_label(order_ids, "source")
        .groupBy("order_id")
        .agg(*counts)
        .filter("_sold = 0")
    )
    return aggregate_metrics(orphans, {name: total(name) for name in child_tables})


def reconcile_layers(
    bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's Bronze and Silver row counts and the difference between them."""
    counts = union_with_label(
        {"bronze": row_counts(bronze), "silver": row_counts(silver)}, "layer"
    )
    layer_totals = [
        F.sum(F.when(F.col("layer") == layer, F.col("finding"))).alias(f"{layer}_rows")
        for layer in ("bronze", "silver")
    ]
    table_counts = counts.groupBy(F.col("subject").alias("table_name")).agg(
        *layer_totals
    )
    return table_counts.withColumn(
        "rows_filtered_out", F.col("bronze_rows") - F.col("silver_rows")
    )


def build_scorecard(transactions: DataFrame, shipping: DataFrame) -> DataFrame:
    """Return the violation count and pass/fail status of each Silver data-quality check."""
    is_cancelled = F.col("order_status").eqNullSafe(CANCELLED_STATUS)
    line_rules = {
        "critical_nulls": reduce(
            operator.or_, is_missing(transactions, CRITICAL_COLUMNS).values()
        ),
        "negative_revenue": F.col("revenue") < 0,
        "quantity_not_cancelled": (F.col("quantity") <= 0) & ~is_cancelled,
    }
    duplicate_rules = {
        "row_surplus": "exact_duplicates",
        "key_surplus": "key_duplicates",
    }
    duplicates = aggregate_metrics(
        find_duplicate_line_groups(transactions), duplicate_metrics()
    ).filter(F.col("subject").isin(*duplicate_rules))
    return (
        count_where(transactions, line_rules)
        .union(duplicates.replace(duplicate_rules, subset="subject"))
        .union(count_where(shipping, {"negative_fee": F.col("shipping_fee") < 0}))
        .selectExpr(
            "subject AS check_name", "finding AS violations", "finding = 0 AS passed"
        )
    )
