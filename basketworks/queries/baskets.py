"""Market basket analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.functions.orders import WITHDRAWN_STATUSES
from basketworks.learning.backtest import backtest_rules
from basketworks.operators import baskets, graph, itemsets
from basketworks.operators.sales import DerivedSales
from basketworks.operators.silver import clean_transactions
from basketworks.plans import pair_ledger
from basketworks.plans.loads import load_gold
from basketworks.plans.warehouse import PAIR_VIEW
from basketworks.queries.context import (
    derive_sales,
    materialize_baskets,
    create_warehouse_with_silver,
)
from basketworks.queries.tables import silver_gifts
from basketworks.sources.inputs import load_dates, read_input
from basketworks.sources.scratch import materialize, scratch_path
from basketworks.sources.snapshots import Snapshot


def basket_pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Gold and return its view of support, confidence and lift for every item pair."""
    warehouse = create_warehouse_with_silver(spark, data_dir, "transactions")
    load_gold(warehouse)
    warehouse.expose_views("gold")
    return spark.table(PAIR_VIEW)


def basket_pairs_without_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair metrics, excluding returned orders and orders with any cancellation status."""
    return baskets.pair_metrics(
        derive_sales(spark, data_dir)
        .without_statuses(WITHDRAWN_STATUSES)
        .basket_items()
    )


def basket_pairs_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair metrics, ignoring case and trailing spaces in item names."""
    return baskets.pair_metrics(
        materialize(baskets.normalize_item_names(materialize_baskets(spark, data_dir)))
    )


def basket_pairs_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pair metrics incrementally per delivery, applying order corrections and cancellations."""
    history_df = read_input(spark, data_dir, "bronze_transactions")
    cleaned_df = clean_transactions(history_df, within=["load_date"])
    transactions_df = materialize(
        cleaned_df.select(*DerivedSales.columns_for(), "load_date"),
        partition_by="load_date",
    )
    ledger = Snapshot(spark, scratch_path(spark, "pairs"))
    for load_date in load_dates(history_df):
        ledger = pair_ledger.apply_delivery(
            ledger,
            DerivedSales(transactions_df.filter(F.col("load_date") == load_date)),
        )
    return pair_ledger.get_current_metrics(ledger)


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct items in each active order. An item is the first three words of a product name."""
    return derive_sales(spark, data_dir).basket_items()


def basket_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's support: the fraction of baskets that contain it."""
    return baskets.item_support(materialize_baskets(spark, data_dir))


def basket_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cross-sell recommendations for each item."""
    return baskets.top_partners(materialize_baskets(spark, data_dir))


def basket_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest cross-sell rules mined from earlier orders on a holdout of the last 90 days."""
    return backtest_rules(derive_sales(spark, data_dir)).predictions


def basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three items not already in each basket, using the mined rules."""
    items_df = materialize_baskets(spark, data_dir)
    return baskets.complete_baskets(
        items_df, materialize(baskets.top_partners(items_df))
    )


def basket_pairs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month trends for item pairs."""
    return baskets.monthly_pairs(materialize_baskets(spark, data_dir, "order_date"))


def basket_sku_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs bought together more than once, as bundle candidates."""
    return baskets.product_pairs(derive_sales(spark, data_dir))


def basket_category_pairs_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category pair metrics for each traffic source."""
    return baskets.category_pairs(derive_sales(spark, data_dir, "traffic_source"))


def gift_item_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence metrics between gifts and purchased items."""
    return baskets.gift_affinity(
        materialize_baskets(spark, data_dir), silver_gifts(spark, data_dir)
    )


def next_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs across customers' consecutive orders, with the average gap in days."""
    return baskets.next_purchases(
        materialize_baskets(spark, data_dir, "customer_email", "order_date")
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with at least 0.3% support without counting every pair."""
    return itemsets.frequent_pairs(materialize_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all itemsets that occur in at least five baskets and have at least 0.05% support."""
    return itemsets.find_frequent_itemsets(materialize_baskets(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate association rules with a single-item consequent and at least 30% confidence."""
    return itemsets.generate_association_rules(frequent_itemsets(spark, data_dir))


def item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into families: connected components over strong co-purchase edges."""
    return graph.item_families(materialize_baskets(spark, data_dir))


def item_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank in the co-purchase graph to identify items that drive cross-sales."""
    return graph.item_centrality(materialize_baskets(spark, data_dir))
