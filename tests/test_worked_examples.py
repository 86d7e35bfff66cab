"""Tests that check reports and analyses on a few orders against hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from basketworks.learning.backtest import backtest_rules
from basketworks.operators import baskets, reports
from basketworks.operators.reconciliation import reconcile_revenue
from tests.support import (
    CANCELLED,
    bronze,
    make_df,
    make_basket_items,
    line,
    rows,
    make_sales,
)

JAN_23 = date(2023, 1, 1)
FEB_23 = date(2023, 2, 1)
MAR_23 = date(2023, 3, 1)
JAN_24 = date(2024, 1, 1)
CUSTOMER_BO = {
    "customer_email": "bo@shop.example",
    "branch": "South – Shop",
    "province": "Bay",
    "district": "Two",
}


@pytest.fixture(scope="module")
def sales(spark):
    return make_sales(
        spark,
        [
            line(1, "soap", order_date=date(2023, 1, 10), discount_amount=-10.0),
            line(1, "gel", order_date=date(2023, 1, 10), revenue=50),
            line(2, "soap", order_date=date(2023, 1, 20), **CUSTOMER_BO),
            line(3, "gel", order_date=date(2023, 2, 1), order_status=CANCELLED),
            line(4, "balm", order_date=date(2023, 3, 11), revenue=30, district="Three"),
            line(
                5,
                "balm",
                order_date=date(2024, 1, 20),
                revenue=20,
                order_status="Hoàn hàng",
                **CUSTOMER_BO,
            ),
            line(
                6,
                "soap",
                order_date=date(2024, 1, 21),
                revenue=7,
                customer_email="--",
                district=None,
            ),
        ],
    )


def test_cohorts_track_customers_from_first_purchase_month(sales):
    assert rows(reports.compute_customer_cohorts(sales)) == [
        (JAN_23, 0, 2, 2, 240, 1.0),
        (JAN_23, 2, 2, 1, 30, 0.5),
        (JAN_23, 12, 2, 1, 20, 0.5),
    ]


def test_period_revenue_includes_year_over_year_comparison(sales):
    assert rows(reports.compute_period_revenue(sales)) == [
        ("month", JAN_23, 2, 2, 250, 240, None),
        ("month", MAR_23, 1, 1, 30, 30, None),
        ("month", JAN_24, 2, 1, 27, 27, 240),
        ("quarter", JAN_23, 3, 2, 280, 270, None),
        ("quarter", JAN_24, 2, 1, 27, 27, 270),
        ("year", JAN_23, 3, 2, 280, 270, None),
        ("year", JAN_24, 2, 1, 27, 27, 270),
    ]


def test_geography_revenue_rolls_up_to_regions_and_grand_total(sales):
    assert rows(reports.compute_geography_revenue(sales, sales.transactions)) == [
        ("district", "North", None, None, 1, 1, 7, 7),
        ("district", "North", "Hill", "One", 1, 2, 150, 140),
        ("district", "North", "Hill", "Three", 1, 1, 30, 30),
        ("district", "South", "Bay", "Two", 2, 2, 120, 120),
        ("province", "North", None, None, 1, 1, 7, 7),
        ("province", "North", "Hill", None, 2, 3, 180, 170),
        ("province", "South", "Bay", None, 2, 2, 120, 120),
        ("region", "North", None, None, 3, 4, 187, 177),
        ("region", "South", None, None, 2, 2, 120, 120),
        ("total", None, None, None, 5, 6, 307, 297),
    ]


def test_excluded_statuses_are_filtered_from_analyses_but_not_orders(sales):
    filtered_sales = sales.without_statuses(["Hoàn hàng"])
    assert rows(filtered_sales.order_totals(), "order_id") == [(1,), (2,), (4,), (6,)]
    assert rows(filtered_sales.basket_items().filter("item = 'balm'")) == [(4, "balm")]
    assert (filtered_sales.orders().count(), sales.active_orders().count()) == (6, 5)


def test_next_purchases_skips_cancelled_orders(sales):
    transitions_df = baskets.next_purchases(
        sales.basket_items("customer_email", "order_date"), min_steps=1
    )
    assert rows(transitions_df) == [
        ("gel", "balm", 1, 1, 60.0),
        ("soap", "balm", 2, 2, (60 + 365) / 2),
    ]


def test_basket_completion_recommends_missing_items_by_highest_confidence(spark):
    rules = [
        ("a", "b", 0.9),
        ("a", "c", 0.4),
        ("b", "c", 0.6),
        ("b", "d", 0.6),
        ("a", "e", 0.1),
    ]
    recommendations_df = baskets.complete_baskets(
        make_basket_items(spark, ["ab", "e"]),
        make_df(spark, "item string, partner string, confidence double", rules),
        count=2,
    )
    assert rows(recommendations_df) == [(0, 1, "c", "b", 0.6), (0, 2, "d", "b", 0.6)]


def test_revenue_reconciliation_accounts_for_every_bronze_line(spark):
    lines = [
        line(1, "soap", order_date=JAN_23, revenue=64),
        line(1, "soap", order_date=JAN_23, revenue=32),
        line(1, "soap", order_date=JAN_23, revenue=16, product_version="mini"),
        line(None, "soap", order_date=FEB_23, revenue=8),
        line(2, "bag", order_date=FEB_23, revenue=4, manufacturer="--"),
        line(3, "soap", order_date=None, revenue=2),
    ]
    derived_sales = make_sales(spark, lines)
    assert rows(
        reconcile_revenue(
            bronze(spark, lines)["transactions"],
            derived_sales.transactions,
            derived_sales,
        )
    ) == [
        (None, "no_order", 1, 2),
        (JAN_23, "duplicate", 1, 32),
        (JAN_23, "in_fact", 1, 64),
        (JAN_23, "other_version", 1, 16),
        (FEB_23, "no_order_id", 1, 8),
        (FEB_23, "no_product", 1, 4),
    ]


def test_backtest_classifies_rules_as_held_faded_or_untested_on_holdout(spark):
    orders = [(JAN_23, items) for items in ["ab", "cd", "ef"] * 3] + [
        (JAN_24, items) for items in ["ab", *"cde"]
    ]
    lines = [
        line(order_id, item, order_date=day)
        for order_id, (day, items) in enumerate(orders)
        for item in items
    ]
    result = backtest_rules(make_sales(spark, lines))
    assert rows(result.predictions.filter("item < partner")) == [
        ("a", "b", 1, 3, 1, 1, 1, 1, Decimal(4), "held"),
        ("c", "d", 1, 3, 1, 1, 0, 0, 0, "faded"),
        ("e", "f", 1, 3, 1, 0, 0, 0, None, "untested"),
    ]
    assert (result.quality["tested_rules"], result.quality["share_held"]) == (4, 0.5)
