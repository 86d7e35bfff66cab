"""Tests comparing itemsets, co-purchase graph algorithms, name matching and sketches with brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from basketworks.operators.graph import connected_components, item_centrality
from basketworks.operators.itemsets import find_frequent_itemsets
from basketworks.operators.similarity import find_similar_names
from basketworks.operators.sketches import IDENTIFYING_COLUMNS
from basketworks.queries import baskets, quality, reports
from basketworks.queries.baskets_sql import BASKET_ITEMS_SQL
from basketworks.queries.context_sql import SINGLE_LOAD_CTES
from tests.support import assert_same_rows, make_df, make_basket_items, rows, run_sql


@pytest.fixture(params=["larger sample", "odd_dir", "empty_dir"])
def data_dir(request, data_root) -> str:
    return (
        f"{data_root}/sf0.01"
        if request.param == "larger sample"
        else request.getfixturevalue(request.param)
    )


def test_itemsets_match_brute_force_subset_counts(spark):
    rng = random.Random(0)
    orders = [rng.sample("abcdefgh😀～", rng.randint(1, 9)) for _ in range(60)]
    counts = Counter(
        subset
        for order in orders
        for size in range(1, 10)
        for subset in combinations(sorted(order), size)
    )
    expected = [
        (list(subset), len(subset), count, count / 60)
        for subset, count in counts.items()
        if count >= 5
    ]
    assert max(size for _, size, _, _ in expected) >= 6
    assert_same_rows(
        find_frequent_itemsets(make_basket_items(spark, orders)).collect(), expected
    )


def test_itemset_mining_handles_basket_with_1000_frequent_items(spark):
    catalogue = [f"{i:04}" for i in range(1000)]
    orders = [catalogue, *[catalogue[:3]] * 4, *([item] for item in catalogue * 4)]
    assert rows(
        find_frequent_itemsets(make_basket_items(spark, orders))
        .groupBy("item_count")
        .count()
    ) == [(1, 1000), (2, 3), (3, 1)]


def test_each_long_chain_forms_one_connected_component(spark):
    vertices = [f"{i:03}" for i in range(200)]
    chains = [
        vertices[:100],
        random.Random(0).sample(vertices[100:198], 98),
        vertices[198:],
    ]
    edges = [sorted(edge) for chain in chains for edge in pairwise(chain)]
    expected = sorted(
        (item, min(chain)) for chain in chains for item in chain if item != min(chain)
    )
    assert (
        rows(connected_components(make_df(spark, "anchor string, item string", edges)))
        == expected
    )


def test_centrality_matches_pagerank_fixed_point(spark, sample_dir):
    _, basket_items = run_sql(sample_dir, BASKET_ITEMS_SQL)
    orders, items = (
        np.unique(column, return_inverse=True)
        for column in zip(*basket_items, strict=True)
    )
    incidence = np.zeros((len(orders[0]), len(items[0])))
    incidence[orders[1], items[1]] = 1
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    degrees = (weights > 0).sum(axis=0)
    assert (degrees == 0).any()
    weights[:, degrees == 0] = 1
    size = len(weights)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * weights / weights.sum(axis=0), np.full(size, 0.15 / size)
    )

    actual = {
        item: metrics
        for item, *metrics in baskets.item_centrality(spark, sample_dir).collect()
    }
    assert len(actual) == size
    np.testing.assert_allclose(
        [actual[item] for item in items[0]],
        np.column_stack([degrees, scores]),
        rtol=2e-7,
    )


@pytest.mark.parametrize(
    ("orders", "scores"), [([], []), (["a", "b"], [0.5, 0.5]), (["ab"], [0.5, 0.5])]
)
def test_centrality_handles_empty_and_two_vertex_graphs(spark, orders, scores):
    assert [
        score
        for (score,) in rows(item_centrality(make_basket_items(spark, orders)), "score")
    ] == pytest.approx(scores)


def test_similar_names_match_brute_force_jaccard_similarity(spark):
    rng = random.Random(0)
    unknown, known = (
        {"".join(rng.choices("ab😀", k=rng.randrange(12))) for _ in range(250)}
        for _ in range(2)
    )
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in unknown | known
    }
    overlaps = [
        (a, b, len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]))
        for a, b in product(unknown, known)
    ]
    expected = [
        (a, b, shared / union)
        for a, b, shared, union in overlaps
        if shared and 5 * shared >= 3 * union
    ]
    assert 0.6 in {similarity for _, _, similarity in expected}
    actual_df = find_similar_names(
        *(make_df(spark, "name string", zip(names)) for names in (unknown, known))
    )
    assert_same_rows(actual_df.collect(), expected)


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    count_exprs = ", ".join(f"count(DISTINCT {name})" for name in IDENTIFYING_COLUMNS)
    _, (exact,) = run_sql(data_dir, f"SELECT {count_exprs} FROM bronze_transactions")
    estimates = dict(quality.approx_cardinalities(spark, data_dir).collect())
    assert estimates == pytest.approx(
        dict(zip(IDENTIFYING_COLUMNS, exact, strict=True)), rel=0.03
    )


def test_approx_reach_counts_returning_customers_once(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""WITH {SINGLE_LOAD_CTES}
        SELECT traffic_source, kind, date_trunc(nullif(kind, 'all'), order_date)::DATE,
               count(*), count(DISTINCT customer_email)
        FROM dated_orders, unnest(['month', 'year', 'all']) kinds(kind)
        WHERE active AND customer_email IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row[4]
        for row in reports.approx_customer_reach(spark, data_dir).collect()
    }
    assert estimates == pytest.approx({row[:4]: row[4] for row in exact}, rel=0.03)


def test_approx_quantiles_are_order_values_within_rank_tolerance(spark, data_dir):
    _, values_by_source = run_sql(
        data_dir,
        f"""WITH {SINGLE_LOAD_CTES}
        SELECT traffic_source, list(value ORDER BY value)
        FROM (SELECT traffic_source, order_id, sum(amount_received) AS value FROM order_lines WHERE active GROUP BY ALL)
        GROUP BY ALL""",
    )
    estimates = reports.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(values_by_source)
    for source, pct, count, value in estimates:
        values = dict(values_by_source)[source]
        rank = values.index(value)
        assert count == len(values)
        assert rank <= (pct + 0.5) / 100 * count
        assert rank + values.count(value) >= (pct - 0.5) / 100 * count
