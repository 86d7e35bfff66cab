"""Backtest cross-selling association rules on held-out orders."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketworks.functions.numbers import rounded_ratio
from basketworks.learning.outcome import ModelResult, in_last_days, build_and_log_result
from basketworks.operators.baskets import (
    basket_total,
    item_counts,
    shared_baskets,
    top_partners,
)
from basketworks.operators.joins import lookup
from basketworks.operators.sales import Sales
from basketworks.sources.scratch import materialize, materialize_observed


def backtest_rules(sales: Sales, holdout_days: int = 90) -> ModelResult:
    """Mine each item's top association rules on earlier orders and evaluate them on the last ``holdout_days``.

    A rule's outcome is ``held`` if its test lift is above 1, and ``faded`` if not. It is ``untested`` if
    either item is missing from the test set. The main metric is the share of tested rules marked ``held``.
    """
    is_holdout = in_last_days(sales.orders(), holdout_days)
    items = materialize(sales.basket_items("order_date"))
    test_df = items.filter(is_holdout)
    rules = materialize(
        top_partners(items.filter(~is_holdout)).select(
            "item", "partner", "confidence", "lift"
        )
    )

    pair_count_col = "test_pair_orders"
    item_count_col = "test_item_orders"
    partner_count_col = "test_partner_orders"
    evaluated_rules = (
        shared_baskets(test_df, rules, pair_count_col)
        .transform(
            lookup, item_counts(test_df).toDF("item", item_count_col), ["item"], "left"
        )
        .transform(
            lookup,
            item_counts(test_df).toDF("partner", partner_count_col),
            ["partner"],
            "left",
        )
        .fillna(0, [item_count_col, partner_count_col])
        .withColumn("test_orders", basket_total(test_df))
        .select(
            *rules.columns,
            item_count_col,
            partner_count_col,
            pair_count_col,
            rounded_ratio([pair_count_col], [item_count_col]).alias("test_confidence"),
            rounded_ratio(
                [pair_count_col, "test_orders"], [item_count_col, partner_count_col]
            ).alias("test_lift"),
        )
    )
    lift_above_one = F.col("test_lift") > 1
    rule_outcomes, metrics = materialize_observed(
        evaluated_rules.withColumn(
            "outcome",
            F.when(lift_above_one, "held")
            .when(~lift_above_one, "faded")
            .otherwise("untested"),
        ),
        tested_rules=F.count("test_lift"),
        share_held=F.avg(lift_above_one.cast("int")),
    )
    return build_and_log_result("rule backtest", rule_outcomes, **metrics)
