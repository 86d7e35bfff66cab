"""Queries that train a model, log its evaluation metrics and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworks.learning.cancellations import PREDICTORS, score_cancellations
from basketworks.learning.categories import predict_categories
from basketworks.learning.demand import forecast_demand
from basketworks.learning.recommendations import recommend_items
from basketworks.learning.segments import segment_customers
from basketworks.learning.substitutes import find_substitutes
from basketworks.queries.context import derive_sales
from basketworks.sources.inputs import read_input


def learn_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the taxonomy and predict categories for its products and for sold products missing from it."""
    export, taxonomy = (
        read_input(spark, data_dir, name)
        for name in ("order_export", "product_taxonomy")
    )
    return predict_categories(export, taxonomy).predictions


def learn_item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new items per customer, training on baskets with the last 90 days held out."""
    return recommend_items(derive_sales(spark, data_dir, "customer_email")).predictions


def learn_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        derive_sales(spark, data_dir, "customer_email")
    ).predictions


def learn_cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted cancellation probability and actual outcome for each order in the last 90 days."""
    return score_cancellations(derive_sales(spark, data_dir, *PREDICTORS)).predictions


def learn_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily orders per category for the last four weeks."""
    return forecast_demand(derive_sales(spark, data_dir)).predictions


def learn_item_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five substitutes per item: those that appear in similar baskets but are rarely bought with it."""
    return find_substitutes(derive_sales(spark, data_dir)).predictions
