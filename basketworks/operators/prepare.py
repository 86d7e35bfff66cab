"""Split the shop's raw export into sale, gift and shipping feeds.

The three feeds use only filters, projections and lookups against the rule tables, so they support
both batch and streaming input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketworks.functions.orders import (
    is_gift,
    is_shipping,
    is_test_account,
    without_gift_tags,
)
from basketworks.functions.referrals import first_keyword_label, referral_origin
from basketworks.functions.text import normalized_name
from basketworks.model import BRONZE
from basketworks.operators.joins import lookup
from basketworks.operators.ranking import first_per_group

# Fallback channels for lines with no referral and lines with no matching keyword.
NO_CHANNEL = "none"
OTHER_CHANNEL = "other"
# Default traffic source and category for lines that match no rule.
DEFAULT_SOURCE = "Affiliate"
DEFAULT_CATEGORY = "Khác"


@dataclass(frozen=True)
class AttributionRules:
    """Manually maintained lookup tables for traffic source attribution."""

    channel_keywords: DataFrame
    """priority, keyword, channel: if several keywords match an origin, the lowest priority value wins."""
    channel_groups: DataFrame
    """channel, traffic_source: maps each channel to its traffic source."""
    declared_sources: DataFrame
    """declared_source, traffic_source: shop-provided labels that take precedence over the channel."""


def sale_rows(export: DataFrame) -> DataFrame:
    """Filter out shipping charges and gifts. Rows without a product name count as sales."""
    name = F.col("product_name")
    return export.filter(~is_shipping(name) & ~is_gift(name))


def filter_sale_rows(export: DataFrame) -> DataFrame:
    """Return sale rows, excluding test accounts."""
    return sale_rows(export).filter(~is_test_account(F.col("customer_email")))


def build_gift_feed(export: DataFrame) -> DataFrame:
    """Return order_id and gift_name for each gift row."""
    name = F.col("product_name")
    return export.filter(is_gift(name)).select(
        "order_id", without_gift_tags(name).alias("gift_name")
    )


def build_shipping_feed(export: DataFrame) -> DataFrame:
    """Return order_id and shipping_fee for each shipping row."""
    return export.filter(is_shipping(F.col("product_name"))).select(
        "order_id", "shipping_fee"
    )


def build_sale_feed(
    export: DataFrame, rules: AttributionRules, taxonomy: DataFrame
) -> DataFrame:
    """Attribute and classify non-test sale lines, returning the Bronze columns plus sub_category."""
    return (
        filter_sale_rows(export)
        .withColumn("order_date", F.to_date("order_time"))
        .transform(attribute_traffic, rules)
        .transform(classify_products, taxonomy)
        .select(*BRONZE["transactions"].columns, "sub_category")
    )


def split_feeds(
    export: DataFrame, rules: AttributionRules, taxonomy: DataFrame
) -> dict[str, DataFrame]:
    """Split the export into three feeds, each with exactly the columns of its Bronze table."""
    return {
        "transactions": build_sale_feed(export, rules, taxonomy).drop("sub_category"),
        "gifts": build_gift_feed(export),
        "shipping": build_shipping_feed(export),
    }


def with_channel(rows: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add the channel derived from each row's referral. Keywords are collected and inlined in the query plan."""
    origin = F.col("origin")
    keyword_labels = keywords.orderBy("priority").select("keyword", "channel").collect()
    fallback_channel = F.when(origin.isNull(), NO_CHANNEL).otherwise(OTHER_CHANNEL)
    return (
        rows.withColumn("origin", F.lower(referral_origin(F.col("referral"))))
        .withColumn(
            "channel",
            F.coalesce(first_keyword_label(origin, keyword_labels), fallback_channel),
        )
        .drop("origin")
    )


def attribute_traffic(rows: DataFrame, rules: AttributionRules) -> DataFrame:
    """Resolve traffic_source from the rules, adding the declared_source and channel used to derive it."""
    overrides = rules.declared_sources.selectExpr(
        "declared_source", "traffic_source AS by_declaration"
    )
    channel_sources = rules.channel_groups.selectExpr(
        "channel", "traffic_source AS by_channel"
    )
    return (
        rows.withColumnRenamed("traffic_source", "declared_source")
        .transform(with_channel, rules.channel_keywords)
        .transform(lookup, overrides.dropna(), ["declared_source"], "left")
        .transform(lookup, channel_sources, ["channel"], "left")
        .withColumn(
            "traffic_source",
            F.coalesce("by_declaration", "by_channel", F.lit(DEFAULT_SOURCE)),
        )
        .drop("by_declaration", "by_channel")
    )


def deduplicate_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Deduplicate the taxonomy by normalized_name, keeping the last complete entry."""
    entries = taxonomy.select(
        normalized_name(F.col("product_name")).alias("normalized_name"),
        "entry_no",
        F.col("category").alias("product_category"),
        "sub_category",
    )
    return first_per_group(entries.dropna(), ["normalized_name"], [F.desc("entry_no")])


def classify_products(rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Set product_category and sub_category from the taxonomy; add normalized_name and listed."""
    normalized = rows.drop("product_category").withColumn(
        "normalized_name", normalized_name(F.col("product_name"))
    )
    return (
        lookup(normalized, deduplicate_taxonomy(taxonomy), ["normalized_name"], "left")
        .withColumn("listed", F.col("entry_no").isNotNull())
        .fillna(DEFAULT_CATEGORY, ["product_category", "sub_category"])
        .drop("entry_no")
    )


def find_unmatched_names(export: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the distinct normalized names of sold products missing from the taxonomy."""
    sold_products = filter_sale_rows(export).select("product_name").dropna().distinct()
    names = sold_products.select(
        normalized_name(F.col("product_name")).alias("normalized_name")
    ).distinct()
    return names.join(deduplicate_taxonomy(taxonomy), "normalized_name", "left_anti")


def summarize_classification(export: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return each sold product name's classification and the number of rows whose category changed."""
    exported_category = F.col("product_category").alias("exported_category")
    counts = filter_sale_rows(export).groupBy("product_name", exported_category).count()
    has_changed = ~F.col("exported_category").eqNullSafe(F.col("product_category"))
    return (
        classify_products(counts, taxonomy)
        .groupBy(
            "product_name",
            "normalized_name",
            "listed",
            "product_category",
            "sub_category",
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(has_changed, F.col("count")).otherwise(0)).alias(
                "changed_rows"
            ),
        )
    )


def summarize_attribution(export: DataFrame, rules: AttributionRules) -> DataFrame:
    """Count sale rows by declared source, channel and resolved traffic source."""
    attributed = attribute_traffic(sale_rows(export), rules)
    grouped = attributed.groupBy("declared_source", "channel", "traffic_source")
    return grouped.agg(F.count("*").alias("row_count"))


def count_by_origin(export: DataFrame) -> DataFrame:
    """Count sale rows and distinct referrals per origin. Each distinct referral is parsed once."""
    referrals = (
        sale_rows(export).filter("referral IS NOT NULL").groupBy("referral").count()
    )
    return (
        referrals.withColumn("origin", referral_origin(F.col("referral")))
        .groupBy("origin")
        .agg(
            F.sum("count").alias("row_count"), F.count("origin").alias("referral_count")
        )
        .filter("referral_count > 0")
    )


def preview_referrals(export: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest distinct referrals in the sale rows, with their parsed origins."""
    order_by = [F.asc_nulls_last("first_seen"), "referral"]
    referrals = (
        sale_rows(export)
        .groupBy("referral")
        .agg(F.min("order_time").alias("first_seen"))
    )
    return (
        referrals.orderBy(*order_by)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*order_by)).alias("row_no"),
            "referral",
            referral_origin(F.col("referral")).alias("origin"),
            "first_seen",
        )
    )
