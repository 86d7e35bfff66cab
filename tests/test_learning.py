"""Tests for the ML models, evaluated on held-out data with independently computed metrics."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from basketworks.learning import calendar_model
from basketworks.learning.cancellations import PREDICTORS, score_cancellations
from basketworks.learning.demand import forecast_demand
from basketworks.learning.recommendations import recommend_items
from basketworks.learning.segments import FEATURE_COLUMNS, segment_customers
from basketworks.learning.substitutes import find_substitutes, find_substitute_pairs
from basketworks.queries import learning
from basketworks.queries.context import derive_sales
from basketworks.queries.context_sql import SINGLE_LOAD_CTES
from basketworks.queries.preparation_sql import TAXONOMY_CLASSIFICATION_SQL
from tests.support import (
    ACTIVE,
    CANCELLED,
    make_basket_items,
    line,
    rows,
    run_sql,
    make_sales,
)

MODELS = [query for name, query in vars(learning).items() if name.startswith("learn_")]


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def sales(spark, large_dir):
    return derive_sales(spark, large_dir, "customer_email", *PREDICTORS)


def day(offset: int) -> date:
    return date(2023, 1, 2) + timedelta(offset)


@pytest.mark.parametrize("query", MODELS)
def test_models_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, query):
    edge_case_df = query(spark, odd_dir)
    empty_df = query(spark, empty_dir)
    assert np.isfinite(edge_case_df.toPandas().select_dtypes("number")).all(axis=None)
    assert empty_df.isEmpty()
    assert empty_df.dtypes == edge_case_df.dtypes


def test_category_classifier_is_accurate_on_test_split(spark, sample_dir):
    predictions = learning.learn_product_category(spark, sample_dir).collect()
    splits = {
        split: [row for row in predictions if row.split == split]
        for split in ("train", "test", "unlisted")
    }
    _, unlisted = run_sql(
        sample_dir,
        f"SELECT normalized_name FROM ({TAXONOMY_CLASSIFICATION_SQL}) WHERE NOT listed",
    )
    assert {row[:1] for row in splits["unlisted"]} == set(unlisted) - {(None,)}
    assert len(splits["test"]) == (len(splits["train"]) + len(splits["test"])) // 5
    assert {row[4:6] for row in predictions} <= {row[2:4] for row in splits["train"]}
    assert all(0 <= row.confidence <= 1 for row in predictions)
    assert np.mean([row[2:4] == row[4:6] for row in splits["test"]]) >= 0.9


def test_recommendations_beat_popularity_baseline(sales, large_dir):
    _, purchases = run_sql(
        large_dir,
        f"""WITH {SINGLE_LOAD_CTES}
        SELECT DISTINCT customer_email, item, order_date > (SELECT max(order_date) - 90 FROM dated_orders)
        FROM basket_items WHERE customer_email IS NOT NULL""",
    )
    train = defaultdict(set)
    test = defaultdict(set)
    recommended = defaultdict(list)
    for customer, item, held_out in purchases:
        (test if held_out else train)[customer].add(item)
    result = recommend_items(sales)
    for customer, _, item, _ in rows(result.predictions):
        recommended[customer].append(item)
    assert recommended.keys() == train.keys()
    assert all(
        len(set(recommended[customer]) - bought) == 10
        for customer, bought in train.items()
    )

    buyer_counts = Counter(item for bought in train.values() for item in bought)
    popular = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    relevant = {
        customer: test[customer] - bought
        for customer, bought in train.items()
        if test[customer] - bought
    }
    hits = [
        not items.isdisjoint(recommended[customer])
        for customer, items in relevant.items()
    ]
    baseline_hits = [
        not relevant[c].isdisjoint(
            islice((i for i in popular if i not in train[c]), 10)
        )
        for c in relevant
    ]
    assert np.mean(hits) > 1.3 * np.mean(baseline_hits)
    assert list(result.quality.values()) == pytest.approx(
        [len(relevant), np.mean(hits), np.mean(baseline_hits)]
    )


def test_recommendations_are_not_padded_with_held_out_items(spark):
    purchases = [
        ("all", "a", 0),
        ("all", "b", 0),
        ("some", "a", 0),
        ("some", "c", 200),
        ("late", "a", 200),
    ]
    lines = [
        line(i, item, customer_email=email, order_date=day(n))
        for i, (email, item, n) in enumerate(purchases)
    ]
    assert rows(
        recommend_items(make_sales(spark, lines)).predictions.drop("score")
    ) == [("some", 1, "b")]


def test_segments_explain_most_of_the_variance(sales):
    result = segment_customers(sales)
    customers = result.predictions.toPandas()
    features = np.log1p(customers[list(FEATURE_COLUMNS)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers["segment"]).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.4 * (features**2).to_numpy().sum()
    sizes = {
        segment["segment"]: segment["customers"]
        for segment in result.quality["segments"]
    }
    assert sizes == Counter(customers["segment"])
    assert list(sizes) == [0, 1, 2, 3, 4]


def test_identical_customers_share_a_segment(spark):
    lines = [
        line(order_id, "a", customer_email=f"c{order_id}") for order_id in range(7)
    ]
    assert (
        rows(segment_customers(make_sales(spark, lines)).predictions, "segment")
        == [(0,)] * 7
    )


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(sales):
    result = score_cancellations(sales)
    orders = result.predictions.toPandas()
    num_cancelled = orders["cancelled"].sum()
    num_active = (~orders["cancelled"]).sum()
    auc = (
        orders["risk"].rank()[orders["cancelled"]].mean() - (num_cancelled + 1) / 2
    ) / num_active
    assert auc >= 0.7
    assert result.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert orders["risk"].mean() == pytest.approx(orders["cancelled"].mean(), abs=0.02)


def test_held_out_labels_do_not_leak_into_cancellation_risk(spark):
    def predict_risks(test_status: str) -> list[float]:
        train = [
            line(
                n,
                "a",
                payment_method=str(n % 2),
                order_status=[ACTIVE, CANCELLED][n % 2],
            )
            for n in range(80)
        ]
        methods = enumerate(["0", None, "1"], start=100)
        test = [
            line(
                n,
                "a",
                payment_method=method,
                order_status=test_status,
                order_date=day(0),
            )
            for n, method in methods
        ]
        return [
            risk
            for _, _, risk in rows(
                score_cancellations(make_sales(spark, train + test)).predictions
            )
        ]

    low, unseen, high = predict_risks(ACTIVE)
    assert 0 < low < unseen < high < 1
    assert predict_risks(CANCELLED) == pytest.approx([low, unseen, high])


def test_forecast_beats_recent_mean_baseline(sales, large_dir):
    _, demand = run_sql(
        large_dir,
        f"""WITH {SINGLE_LOAD_CTES}
        SELECT category_name, order_date, count(DISTINCT order_id) FROM order_lines WHERE active GROUP BY ALL""",
    )
    orders = Counter(
        {(category, order_date): count for category, order_date, count in demand}
    )
    max_date = max(order_date for _, order_date in orders)
    result = forecast_demand(sales)
    error = baseline_error = 0
    for category, order_date, actual, forecast in result.predictions.collect():
        assert actual == orders[category, order_date]
        error += abs(forecast - actual)
        baseline_error += abs(
            np.mean(
                [orders[category, max_date - timedelta(lag)] for lag in range(28, 56)]
            )
            - actual
        )
    assert error <= 0.6 * baseline_error
    assert result.quality["absolute_error"] == pytest.approx(error)
    assert result.quality["baseline_error"] == pytest.approx(baseline_error)


def test_held_out_days_do_not_leak_into_forecast(spark):
    steady = [line(n, "a", order_date=day(n // 2)) for n in range(140)]
    spike = [line(1000 + n, "a", order_date=day(97)) for n in range(50)]
    new_category = [line(2000, "b", product_category="New", order_date=day(90))]
    forecasts = forecast_demand(
        make_sales(spark, steady + spike + new_category)
    ).predictions
    assert rows(forecasts, "category_name", "calendar_date") == [
        ("Care", day(n)) for n in range(70, 98)
    ]
    assert [
        orders for (orders,) in rows(forecasts, "forecast_orders")
    ] == pytest.approx([2] * 28)


def test_forecast_trains_on_full_history(monkeypatch):
    fitted_days = []
    monkeypatch.setattr(
        calendar_model,
        "_fit",
        lambda features, *_: fitted_days.append(len(features)) or features[0] * 0,
    )
    demand = pd.DataFrame(
        {"category_name": "Care", "days_ahead": [-9000, -1], "orders": 1}
    )
    calendar_model.forecast_category(demand, np.datetime64("2024-01-01"), 28)
    assert fitted_days == [9000]


def test_substitutes_share_co_purchased_items_and_exclude_complements(spark):
    substitute_baskets = [["foam", "toner", "cream"], ["gel", "toner", "cream"]] * 10
    complement_baskets = [["razor", "blade", "balm", "brush"]] * 10
    unrelated_baskets = [
        [f"other {n}{suffix}" for suffix in "abcd"[: 3 + n % 2]] for n in range(200)
    ]
    pairs_df = find_substitute_pairs(
        make_basket_items(
            spark, substitute_baskets + complement_baskets + unrelated_baskets
        )
    )
    assert rows(pairs_df.drop("expected_baskets")) == [
        ("foam", 1, "gel", 1.0, 2, 0),
        ("gel", 1, "foam", 1.0, 2, 0),
    ]


def test_substitutes_co_occur_less_than_expected_by_chance(sales, large_dir):
    _, item_orders = run_sql(
        large_dir,
        f"WITH {SINGLE_LOAD_CTES} SELECT item, list(order_id) FROM basket_items GROUP BY item",
    )
    baskets = {item: set(order_ids) for item, order_ids in item_orders}
    substitutes = find_substitutes(sales).predictions.collect()
    assert substitutes
    for row in substitutes:
        assert (
            row.shared_baskets
            == len(baskets[row.item] & baskets[row.substitute])
            < row.expected_baskets
        )
