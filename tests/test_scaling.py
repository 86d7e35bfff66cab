"""Tests for scalability, data skew handling and recovery from task failures."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from basketworks.operators.baskets import LARGE_BASKET_THRESHOLD, pair_counts
from basketworks.operators.joins import grid_join, lookup
from basketworks.operators.ranking import add_row_numbers_to_stored
from basketworks.queries import baskets, preparation, quality, reports, tables
from basketworks.sources.scratch import materialize_observed
from tests.support import configured, make_df, make_basket_items, rows


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_against_aggregate_uses_skew_join(spark, capsys, how):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "50",
    }
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    with configured(spark, skew_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
        aggregated_df = joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
        assert len(aggregated_df.collect()) == 1000
    assert "skew=true" in get_query_plan(aggregated_df, capsys)


def test_lookup_is_null_safe_and_never_broadcasts_left_side(spark, capsys):
    small_df = make_df(spark, "key bigint", [(None,), (1,), (-1,)])
    large_df = spark.range(10_000).selectExpr("id AS key", "id AS label")
    assert rows(lookup(small_df, large_df, ["key"])) == [(1, 1)]
    assert rows(lookup(small_df, large_df.replace(0, None, "key"), ["key"])) == [
        (None, 0),
        (1, 1),
    ]
    assert "BuildLeft" not in get_query_plan(
        lookup(small_df, large_df, ["key"]), capsys
    )


def test_grid_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(600).selectExpr("if(id < 200, 0, id) AS key", "id DIV 2 AS a")
    right_df = spark.range(450).selectExpr("if(id < 150, 0, id) AS key", "id AS b")
    joined_df = grid_join(left_df, right_df, ["key"], cell_side=16)
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    partition_sizes = [
        count for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 2 * min(partition_sizes)


def test_grid_join_avoids_quadratic_replication_on_one_sided_skew(spark):
    skewed_df = spark.range(400_000).selectExpr("id DIV 400000 AS key", "id AS a")
    single_row_df = spark.range(1).selectExpr("id AS key", "id AS b")
    assert grid_join(skewed_df, single_row_df, ["key"], cell_side=2).count() == 400_000


def test_grid_join_does_not_shuffle_unmatched_hot_key(spark, monkeypatch):
    skewed_df = spark.range(1000).selectExpr("if(id = 1, 1, 0) AS key", "id AS a")
    shuffled = []
    repartition = type(skewed_df).repartition
    monkeypatch.setattr(
        type(skewed_df),
        "repartition",
        lambda df, *args: shuffled.append(df) or repartition(df, *args),
    )
    assert rows(
        grid_join(skewed_df, spark.range(1, 2).toDF("key"), ["key"], cell_side=16)
    ) == [(1, 1)]
    assert [df.count() for df in shuffled] == [1, 1]


@pytest.mark.parametrize("min_orders", [1, 2, 3, 6, 40])
def test_pair_counts_are_exact_with_large_baskets(spark, min_orders):
    rng = random.Random(min_orders)
    catalogue = [f"item {i}" for i in range(400)]
    sizes = [300, 280, *[LARGE_BASKET_THRESHOLD + 5] * 40, *[3] * 200]
    orders = [rng.sample(catalogue[: size + 6], size) for size in sizes]
    expected = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    actual = rows(pair_counts(make_basket_items(spark, orders), min_orders=min_orders))
    assert actual == sorted(
        (*pair, count) for pair, count in expected.items() if count >= min_orders
    )


def test_row_numbers_are_ordered_across_ranges_despite_task_failures(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up loss of this task")

    df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 500, 1)) AS value"
    )
    materialized_df, metrics = materialize_observed(
        df.mapInArrow(fail_on_first_attempt, df.schema)
    )
    assert metrics["rows"] == 3000
    numbered_df = add_row_numbers_to_stored(
        materialized_df, 3000, [F.desc("value")], "place", slice_rows=200
    )
    assert rows(numbered_df, "place", "value") == [
        (row_num, *row) for row_num, row in enumerate(rows(df)[::-1], 1)
    ]
    assert len(numbered_df.inputFiles()) == 15


@pytest.mark.parametrize(
    "query",
    [
        preparation.prepare_sale_feed,
        preparation.approx_taxonomy_matches,
        quality.revenue_reconciliation,
        baskets.basket_item_support,
        baskets.basket_pairs_by_month,
        baskets.gift_item_affinity,
        reports.revenue_by_day,
        reports.revenue_by_customer,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, sample_dir, capsys, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow",
        get_query_plan(query(spark, sample_dir), capsys),
    )


def test_pair_view_shuffles_lines_four_times_with_broadcast_disabled(
    spark, sample_dir, capsys
):
    baskets.basket_pair_metrics(spark, sample_dir)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_query_plan(spark.table("basket_pairs"), capsys)
    shuffles = set(re.findall(r"- Exchange (\S+).*plan_id=(\d+)", plan))
    keys = Counter(
        key
        for partitioning, _ in shuffles
        for key in re.findall("order_id|product_id|Robin", partitioning)
    )
    # The dimension tables account for one product_id shuffle and one order_id shuffle.
    assert keys == {"product_id": 2, "order_id": 3, "Robin": 1}


def test_lines_are_deduplicated_map_side_before_single_shuffle(
    spark, sample_dir, capsys
):
    plan_nodes = re.findall(
        r"Exchange|Partial",
        get_query_plan(tables.silver_transactions(spark, sample_dir), capsys),
    )
    assert plan_nodes == ["Exchange", "Partial"]


def test_feed_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = get_query_plan(preparation.prepare_shipping_feed(spark, sample_dir), capsys)
    assert "PushedFilters: [EqualNullSafe(product_name,--)]" in plan
    assert "struct<order_id:bigint,product_name:string,shipping_fee:int>" in plan
