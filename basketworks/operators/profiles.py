"""Data profiling and validation of the data model's assumptions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.numbers import percentage, count_if_or_null, total
from basketworks.functions.text import is_blank, is_placeholder
from basketworks.model import LINE_KEY, ORDER_ATTRIBUTES
from basketworks.operators.checks import is_duplicate_key
from basketworks.operators.joins import lookup, union_with_label
from basketworks.operators.ranking import add_row_numbers_per_group
from basketworks.operators.repeats import is_possible_duplicate

# Low-cardinality columns, where a frequency ranking exposes misspellings.
DISTRIBUTION_COLUMNS = ("product_category", "order_status", "traffic_source")
# Columns that may have conflicting values across duplicates of an order line.
CONFLICT_COLUMNS = (
    "product_version",
    "order_status",
    "revenue",
    "quantity",
    "discount_amount",
    "total_invoice",
    "payment_method",
    "traffic_source",
)


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, with the total row count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("non_null"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    profile = df.agg(
        F.array(*column_stats).alias("columns"), F.count("*").alias("row_count")
    )
    return profile.select(F.inline("columns"), "row_count")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and value, including nulls. The columns must share a data type."""
    unpivoted = df.unpivot([], list(columns), "column_name", "column_value")
    return unpivoted.groupBy("column_name", "column_value").agg(
        F.count("*").alias("row_count")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Count missing values, values with leading or trailing spaces, and exact distinct values per column.

    All metrics are derived from value counts. Columns of the same type are counted together, which
    reads each column once and keeps the shuffled rows narrow.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)

    def count_values_as_text(data_type: str, columns: list[str]) -> DataFrame:
        value = F.col("column_value")
        text = value if data_type == "string" else F.when(value.isNotNull(), "filled")
        return value_counts(df, columns).select(
            "column_name", text.alias("text"), "row_count"
        )

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("row_count")))

    # Add a row per column name so that every column is reported even when the table is empty.
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    counts = reduce(
        DataFrame.union,
        (count_values_as_text(*group) for group in columns_by_type.items()),
    )
    text = F.col("text")
    return (
        counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where(is_blank(text)).alias("missing_count"),
            count_rows_where(text.startswith(" ") & ~is_blank(text)).alias(
                "leading_space_count"
            ),
            count_rows_where(text.endswith(" ") & ~is_blank(text)).alias(
                "trailing_space_count"
            ),
            F.count(text).alias("distinct_values"),
        )
    )


def compute_value_distributions(
    layers: Mapping[str, DataFrame], columns: Sequence[str] = DISTRIBUTION_COLUMNS
) -> DataFrame:
    """Return each value's count, percentage and frequency rank per layer and column."""
    group_keys = ["layer", "column_name"]
    counts = union_with_label(
        {layer: value_counts(df, columns) for layer, df in layers.items()}, "layer"
    )
    ranked = add_row_numbers_per_group(
        counts, group_keys, [F.desc("row_count"), "column_value"], "value_rank"
    )
    layer_totals = ranked.groupBy(*group_keys).agg(
        F.sum("row_count").alias("layer_rows")
    )
    return lookup(ranked, layer_totals, group_keys).select(
        *group_keys,
        "column_value",
        "row_count",
        percentage("row_count", "layer_rows", 2).alias("pct"),
        F.col("value_rank").cast("int"),
    )


def count_by_value(df: DataFrame, column: str) -> DataFrame:
    """Return the row count and percentage of total rows for each value of ``column``."""
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return (
        counts.withColumn("all_rows", counts.agg(F.sum("row_count")).scalar())
        .withColumn("pct", percentage("row_count", "all_rows", 2))
        .drop("all_rows")
    )


def count_invalid_quantities_by_status(transactions: DataFrame) -> DataFrame:
    """Count lines with a non-positive quantity by order status. All are expected to be cancelled."""
    return count_by_value(transactions.filter("quantity <= 0"), "order_status")


def date_profile_aggs() -> list[Column]:
    return [
        F.min("order_date").alias("earliest_date"),
        F.max("order_date").alias("latest_date"),
        # Dates have low cardinality, so collect_set is safe and avoids a distinct count's extra shuffle.
        F.size(F.collect_set("order_date")).cast("bigint").alias("distinct_dates"),
        count_if_or_null(F.isnull("order_date")).alias("null_dates"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("date_span_days"),
    ]


def date_profile(lines: DataFrame) -> DataFrame:
    """Return a single-row summary of order date coverage."""
    return lines.agg(*date_profile_aggs())


def manufacturer_placeholders(lines: DataFrame) -> DataFrame:
    """Return the line count per manufacturer placeholder and the number of valid manufacturers."""
    counts = lines.groupBy(F.rtrim("manufacturer").alias("manufacturer")).count()
    has_placeholder = is_placeholder(F.col("manufacturer"))
    metrics = {
        "placeholder_rows": counts.filter(has_placeholder).withColumnRenamed(
            "count", "metric_value"
        ),
        "valid_manufacturers": counts.agg(
            F.count_if(~has_placeholder).alias("metric_value")
        ),
    }
    return union_with_label(metrics, "metric")


def _count_within_subset(in_subset: Column, condition: Column) -> Column:
    """Like ``count_if_or_null``, but restricted to a subset of the rows being aggregated."""
    return F.sum(F.when(in_subset, F.when(condition, 1).otherwise(0)))


def invoice_check_aggs(tolerance: float = 1.0) -> list[Column]:
    abs_diff = F.abs(
        F.col("total_invoice") - (F.col("revenue") + F.col("discount_amount"))
    )
    has_amounts = F.isnotnull("revenue") & F.isnotnull("total_invoice")
    return [
        F.count_if(has_amounts).alias("total_rows"),
        _count_within_subset(has_amounts, abs_diff < tolerance).alias("formula_match"),
        _count_within_subset(has_amounts, abs_diff >= tolerance).alias(
            "formula_mismatch"
        ),
        F.max(abs_diff).alias("max_diff"),
    ]


def invoice_formula(bronze: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Return a single-row summary of how often the raw invoice total equals revenue plus the signed discount."""
    return bronze.agg(*invoice_check_aggs(tolerance))


def conflict_flag_aggs(columns: Sequence[str] = CONFLICT_COLUMNS) -> list[Column]:
    """Flag columns with conflicting values within a group. Comparing min and max avoids a distinct count."""
    return [(F.min(name) != F.max(name)).alias(name) for name in columns]


def conflict_summary_aggs(columns: Sequence[str] = CONFLICT_COLUMNS) -> list[Column]:
    """Count duplicate keys and conflicts. Expects a per-key ``rows`` count and the ``conflict_flag_aggs`` columns."""
    conflicts = [
        _count_within_subset(is_duplicate_key(), F.col(name)).alias(
            f"count_diff_{name}"
        )
        for name in columns
    ]
    return [F.count_if(is_duplicate_key()).alias("repeated_keys"), *conflicts]


def duplicate_conflicts(
    lines: DataFrame, columns: Sequence[str] = CONFLICT_COLUMNS
) -> DataFrame:
    """Return a single row with the number of duplicate line keys and how many conflict in each column."""
    grouped = lines.filter(
        F.isnotnull("order_id") & is_possible_duplicate(lines, LINE_KEY)
    ).groupBy(*LINE_KEY)
    return grouped.agg(F.count("*").alias("rows"), *conflict_flag_aggs(columns)).agg(
        *conflict_summary_aggs(columns)
    )


def find_inconsistent_orders(
    transactions: DataFrame, attributes: Sequence[str] = ORDER_ATTRIBUTES
) -> DataFrame:
    """Find orders whose lines conflict on an attribute that Gold takes from the first line only."""
    unpivoted = transactions.unpivot(
        "order_id", list(attributes), "attribute_name", "value"
    )
    return (
        unpivoted.dropna()
        .distinct()
        .groupBy("order_id", "attribute_name")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter("value_count > 1")
    )


def match_gifts_to_products(gifts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each distinct gift_name with a status indicating whether it matches a sold product."""
    sold_products = transactions.selectExpr(
        "product_name AS gift_name", "'MATCHED' AS status"
    ).distinct()
    return (
        gifts.select("gift_name")
        .distinct()
        .join(sold_products, "gift_name", "left")
        .fillna("NO MATCH", "status")
    )


def gift_match_summary(matches: DataFrame, min_match_pct: int = 80) -> DataFrame:
    """Summarize ``match_gifts_to_products`` and recommend whether gifts and products should share a dimension."""
    is_matched = F.col("status") == "MATCHED"
    gift_count = F.col("total_distinct_gifts")
    match_count = F.col("matched")
    return matches.agg(
        F.count("*").alias("total_distinct_gifts"),
        count_if_or_null(is_matched).alias("matched"),
        count_if_or_null(~is_matched).alias("no_match"),
    ).withColumns(
        {
            "match_pct": percentage("matched", "total_distinct_gifts", 1),
            "recommendation": F.when(
                match_count * 100 >= gift_count * min_match_pct, "merge"
            ).otherwise("keep_apart"),
        }
    )


def compute_shipping_coverage(
    transactions: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Return a single row counting orders with at least one shipping charge and with multiple charges."""
    entries = union_with_label(
        {"line": transactions.select("order_id"), "fee": shipping.select("order_id")},
        "kind",
    )
    is_fee = F.col("kind") == "fee"
    orders = entries.groupBy("order_id").agg(
        F.count_if(is_fee).alias("fees"), F.some(~is_fee).alias("sold")
    )
    return (
        orders.filter("sold")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(F.col("fees") > 0).alias("covered_orders"),
            F.count_if(F.col("fees") > 1).alias("multi_fee_orders"),
        )
        .withColumn("coverage_pct", percentage("covered_orders", "total_orders", 1))
    )
