"""Tests for the optimizations that keep memory and disk usage proportional to input size."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date

import pytest

from basketworks.learning import recommendations
from basketworks.operators import repeats
from basketworks.operators.baskets import (
    LARGE_BASKET_THRESHOLD,
    complete_baskets,
    next_purchases,
    shared_baskets,
)
from basketworks.operators.joins import GRID_CELL_SIZE, lookup, split_lookup
from basketworks.queries import (
    baskets,
    baskets_sql,
    learning,
    loads,
    loads_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)
from basketworks.sources.scratch import materialize
from tests.footprint import (
    assert_no_large_broadcast,
    assert_no_full_scan_sort,
    assert_no_partition_write_sort,
    no_scan_sorted,
    recorded_plans,
    write_shop_tables,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    make_basket_items,
    line,
    rows,
    write_tables,
)


def test_streaming_refresh_does_not_broadcast_large_dimensions(spark, tmp_path):
    assert_no_large_broadcast(
        spark,
        tmp_path,
        streams.stream_warehouse_refresh,
        streams_sql.STREAM_WAREHOUSE_REFRESH_SQL,
    )


def test_daily_refresh_does_not_broadcast_large_dimensions(spark, tmp_path):
    assert_no_large_broadcast(
        spark,
        tmp_path,
        loads.warehouse_daily_refresh,
        loads_sql.WAREHOUSE_DAILY_REFRESH_SQL,
    )


def test_refresh_tables_share_one_broadcast_budget(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("basketworks.operators.joins.MAX_BROADCAST_ROWS", 100)
    # Each synthetic order has a unique customer and a unique product, plus the shared best seller.
    lines = [
        line(
            order_id,
            name,
            customer_email=f"{order_id}@shop.example",
            load_date=date(2021, 2, 1),
        )
        for order_id in range(60)
        for name in ("soap", f"balm {order_id}")
    ]
    data_dir = write_tables(tmp_path, {"bronze_transactions": lines})
    with recorded_plans() as plans:
        counts = loads.warehouse_daily_refresh(spark, data_dir)
        assert_matches_sql(counts, data_dir, loads_sql.WAREHOUSE_DAILY_REFRESH_SQL)
    assert not re.search(
        r"BroadcastHashJoin \[[^]]*(order_id|customer_|product_id)", plans.getvalue()
    )
    assert re.search(
        r"SortMergeJoin \[coalesce\(product_name.*LeftOuter", plans.getvalue()
    )


def test_split_lookup_broadcasts_only_hot_keys_of_large_table(spark, monkeypatch):
    monkeypatch.setattr("basketworks.operators.joins.MAX_BROADCAST_ROWS", 100)
    facts = spark.range(1000).selectExpr(
        "CASE WHEN id < 300 THEN null WHEN id < 600 THEN 1 ELSE id END AS key", "id"
    )
    dimension = spark.range(900).selectExpr("nullif(id, 0) AS key", "-id AS label")
    calls = []
    monkeypatch.setattr(
        "basketworks.operators.joins.lookup",
        lambda *args: calls.append(args) or lookup(*args),
    )
    assert rows(split_lookup(facts, dimension, ["key"], 900)) == rows(
        lookup(facts, dimension, ["key"])
    )
    join_input_counts = [
        (args[0].count(), args[1].count()) for args in calls if len(args) == 3
    ]
    assert join_input_counts == [(1000, 2), (400, 900)]


def test_stepwise_refresh_and_pair_view_do_not_broadcast_large_dimensions(
    spark, tmp_path
):
    assert_no_large_broadcast(
        spark,
        tmp_path,
        loads.warehouse_stepwise_refresh,
        loads_sql.WAREHOUSE_STEPWISE_REFRESH_SQL,
    )


def test_duplicate_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(300_000).selectExpr("nullif(id % 290000, 7) AS key")
    candidates = keys.filter(repeats.is_possible_duplicate(keys, ["key"]))
    assert candidates.filter("key IS NULL OR key < 10000").count() == 20_000
    assert candidates.count() < 26_000


@pytest.mark.parametrize("words", [1, repeats.MAX_WORDS])
def test_cleaning_is_exact_regardless_of_prefilter_saturation(
    spark, odd_dir, monkeypatch, words
):
    monkeypatch.setattr(repeats, "MAX_WORDS", words)
    with no_scan_sorted():
        assert_matches_sql(
            tables.silver_transactions(spark, odd_dir),
            odd_dir,
            tables_sql.SILVER_TRANSACTIONS_SQL,
        )


def test_order_dimension_avoids_full_scan_sort(spark, tmp_path):
    assert_no_full_scan_sort(
        spark, tmp_path, tables.gold_dim_order, tables_sql.GOLD_DIM_ORDER_SQL
    )


def test_customer_reach_avoids_full_scan_sort(spark, tmp_path):
    with no_scan_sorted():
        reach = reports.approx_customer_reach(spark, write_shop_tables(tmp_path))
    assert rows(
        reach.filter("period_kind = 'all'"), "order_count", "customer_estimate"
    ) == [(24, 8)]


def test_recommendation_scores_are_exact_without_per_candidate_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "_STRETCH_PLACES", 4)
    rng = random.Random(0)
    names = list("abcdefghijklmn")
    history = {
        str(customer): rng.sample(names[:12], 1 + customer % 12)
        for customer in range(40)
    }
    holdout = {str(customer): set(rng.sample(names, 2)) for customer in range(5, 45)}
    rules = [
        (item, partner, rng.randint(1, 8) / 64)
        for item in names[:9]
        for partner in rng.sample(names[:12], 3)
    ]
    buyer_counts = Counter(item for items in history.values() for item in items)
    expected, outcomes = [], []
    for customer, items in history.items():
        scores = {
            candidate: sum(
                confidence
                for item, partner, confidence in rules
                if partner == candidate and item in items
            )
            + recommendations.POPULARITY_WEIGHT
            * (buyer_counts[candidate] / max(buyer_counts.values()))
            for candidate in sorted(buyer_counts.keys() - items)
        }
        recommended, baseline = (
            sorted(scores, key=metric.get, reverse=True)[:3]
            for metric in (scores, buyer_counts)
        )
        expected += [
            (customer, rank, item, scores[item])
            for rank, item in enumerate(recommended, 1)
        ]
        if recommended and (relevant := holdout.get(customer, set()) - set(items)):
            outcomes.append(
                (bool(relevant & set(recommended)), bool(relevant & set(baseline)))
            )

    def make_purchases(by_customer):
        pairs = [
            (customer, item)
            for customer, items in by_customer.items()
            for item in items
        ]
        return make_df(spark, "customer_email string, item string", pairs)

    train_df = make_purchases(history)
    rules_df = make_df(spark, "item string, partner string, confidence double", rules)
    popular_items = materialize(recommendations._rank_by_popularity(train_df))
    with recorded_plans() as plans:
        top_items = materialize(
            recommendations._recommend(train_df, rules_df, popular_items, 3)
        )
    assert rows(top_items) == sorted(expected)
    assert not re.search(
        r"hashpartitioning\(customer_email[^)]*(item|place)", plans.getvalue()
    )
    assert recommendations._compute_hit_rates(
        make_purchases(holdout), train_df, top_items, popular_items, 3
    ) == {
        "testable_customers": len(outcomes),
        "hit_rate": sum(hit for hit, _ in outcomes) / len(outcomes),
        "baseline_hit_rate": sum(hit for _, hit in outcomes) / len(outcomes),
    }


def test_basket_completion_shuffles_by_order_once(spark):
    rules = [
        ("a", "b", 0.9),
        ("b", "d", 0.6),
        ("b", "c", 0.6),
        ("a", "c", 0.6),
        ("a", "e", 0.7),
        ("b", "f", 0.1),
    ]
    rules = make_df(spark, "item string, partner string, confidence double", rules)
    with recorded_plans() as plans:
        actual = materialize(
            complete_baskets(
                make_basket_items(spark, ["abe", "bcdf", "g", "bc"]), rules, count=2
            )
        )
    assert rows(actual) == [
        (0, 1, "c", "a", 0.6),
        (0, 2, "d", "b", 0.6),
        (3, 1, "d", "b", 0.6),
        (3, 2, "f", "b", 0.1),
    ]
    assert plans.getvalue().count("hashpartitioning(order_id") == 1


def test_small_baskets_avoid_join_fan_out_per_partner(spark, monkeypatch):
    names = [f"item {i}" for i in range(LARGE_BASKET_THRESHOLD + 20)]
    orders = [names[:-5], *([names[0], names[i % 30]] for i in range(200))]
    target_pairs = make_df(
        spark, "item string, partner string", [(names[0], partner) for partner in names]
    )
    joins = []
    monkeypatch.setattr(
        "basketworks.operators.baskets.lookup",
        lambda *args: joins.append(lookup(*args)) or joins[-1],
    )
    items = make_basket_items(spark, orders)
    actual = rows(shared_baskets(items, target_pairs, "shared"), "partner", "shared")
    assert actual == sorted(
        (name, sum(name in order for order in orders)) for name in names
    )
    assert max(joined.count() for joined in joins) <= items.count()


def test_streaming_ingest_and_upsert_avoid_partition_write_sort(spark, tmp_path):
    assert_no_partition_write_sort(
        spark,
        tmp_path,
        streams.stream_silver_upsert,
        streams_sql.STREAM_SILVER_UPSERT_SQL,
    )


def test_next_purchases_repartitions_chunks_instead_of_individual_items(
    spark, monkeypatch
):
    names = [f"item {i}" for i in range(GRID_CELL_SIZE + 10)]
    items = make_basket_items(spark, [names] * 3).selectExpr(
        "*",
        "'an@shop.example' AS customer_email",
        "date_add(date'2021-01-01', int(order_id) * 4) AS order_date",
    )
    inputs, repartition = [], type(items).repartition
    monkeypatch.setattr(
        type(items),
        "repartition",
        lambda df, *args: inputs.append(df) or repartition(df, *args),
    )
    actual = (
        next_purchases(items)
        .groupBy("step_count", "customer_count", "avg_gap_days")
        .count()
    )
    assert rows(actual) == [(2, 1, 4.0, len(names) ** 2)]
    assert inputs[-1].count() == 8


def test_scorecard_does_not_shuffle_full_rows_with_unique_keys(spark, odd_dir):
    with no_scan_sorted() as plans:
        assert_matches_sql(
            quality.quality_scorecard(spark, odd_dir),
            odd_dir,
            quality_sql.QUALITY_SCORECARD_SQL,
        )
    assert "hashpartitioning(manufacturer" not in plans.getvalue()


def test_audit_finds_all_duplicates_with_prefilter_enabled(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(repeats, "MIN_SIFTED_ROWS", 0)
    assert_matches_sql(
        quality.bronze_quality_audit(spark, odd_dir),
        odd_dir,
        quality_sql.BRONZE_QUALITY_AUDIT_SQL,
    )


def test_incremental_basket_pairs_avoid_partition_write_sort(spark, tmp_path):
    assert_no_partition_write_sort(
        spark,
        tmp_path,
        baskets.basket_pairs_incremental,
        baskets_sql.BASKET_PAIRS_INCREMENTAL_SQL,
    )


def test_integrity_audit_does_not_broadcast_large_dimensions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("basketworks.operators.joins.MAX_BROADCAST_ROWS", 3)
    with recorded_plans() as plans:
        assert (
            rows(loads.gold_integrity(spark, write_shop_tables(tmp_path)), "violations")
            == [(0,)] * 60
        )
    assert not re.search(
        r"BroadcastHashJoin \[[^]]*(order_id|customer_id|product_id)", plans.getvalue()
    )


def test_dated_feeds_avoid_partition_write_sort(spark, tmp_path):
    assert_no_partition_write_sort(
        spark,
        tmp_path,
        preparation.feed_csv_round_trip,
        preparation_sql.FEED_CSV_ROUND_TRIP_SQL,
    )


def test_gold_load_for_pair_view_avoids_full_scan_sort(spark, tmp_path):
    assert_no_full_scan_sort(
        spark,
        tmp_path,
        baskets.basket_pair_metrics,
        baskets_sql.BASKET_PAIR_METRICS_SQL,
    )


def test_customer_segments_avoid_full_scan_sort(spark, tmp_path):
    with no_scan_sorted():
        assert (
            rows(
                learning.learn_customer_segments(spark, write_shop_tables(tmp_path)),
                "order_count",
            )
            == [(3,)] * 8
        )


def test_frequent_itemsets_avoid_full_scan_sort(spark, tmp_path):
    assert_no_full_scan_sort(
        spark, tmp_path, baskets.frequent_itemsets, baskets_sql.FREQUENT_ITEMSETS_SQL
    )


def test_order_value_quantiles_avoid_full_scan_sort(spark, tmp_path):
    with no_scan_sorted():
        quantiles = reports.approx_order_value_quantiles(
            spark, write_shop_tables(tmp_path)
        )
        assert rows(quantiles.filter("pct = 99"), "order_count", "order_value") == [
            (24, 400)
        ]


def test_date_profile_avoids_full_scan_sort(spark, tmp_path):
    assert_no_full_scan_sort(
        spark, tmp_path, quality.date_profile, quality_sql.DATE_PROFILE_SQL
    )


def test_duplicate_conflicts_avoid_full_scan_sort(spark, tmp_path):
    assert_no_full_scan_sort(
        spark,
        tmp_path,
        quality.duplicate_conflicts,
        quality_sql.DUPLICATE_CONFLICTS_SQL,
    )


def test_order_products_avoid_full_scan_sort(spark, tmp_path):
    assert_no_full_scan_sort(
        spark, tmp_path, reports.order_products, reports_sql.ORDER_PRODUCTS_SQL
    )


def test_customer_revenue_avoids_full_scan_sort(spark, tmp_path):
    assert_no_full_scan_sort(
        spark,
        tmp_path,
        reports.revenue_by_customer,
        reports_sql.REVENUE_BY_CUSTOMER_SQL,
    )


def test_daily_revenue_avoids_full_scan_sort(spark, tmp_path):
    assert_no_full_scan_sort(
        spark, tmp_path, reports.revenue_by_day, reports_sql.REVENUE_BY_DAY_SQL
    )
