"""Test the inverted multi-index against brute-force nearest neighbor search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketworks.llm import multi_index, queries
from basketworks.llm.multi_index import (
    MultiIndex,
    cells_by_distance,
    filter_valid_vectors,
)
from tests.support import rows


def embeddings(spark, records):
    df = spark.createDataFrame(records, "vec_id long, embedding array<double>")
    return filter_valid_vectors(
        df.selectExpr(
            "*", "'clash' AS cell", "'clash' AS vector", "'clash' AS score"
        ).coalesce(2)
    )


def reference_nearest_neighbors(
    records: list[tuple], query_stride: int
) -> dict[tuple[int, int], float]:
    """Return each query's top five cosine similarities, keyed by (query_id, vec_id), nearest first."""
    ids, vectors = map(np.array, zip(*records))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbors = {}
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        scores = (unit_vectors * unit_vectors[query_idx]).sum(axis=1)
        top_k = [idx for idx in np.lexsort((ids, -scores))[:6] if idx != query_idx][:5]
        neighbors |= {(ids[query_idx], ids[idx]): scores[idx] for idx in top_k}
    return neighbors


def test_cells_are_ordered_by_summed_distance():
    first_distances, second_distances = (
        np.random.default_rng(0).integers(6, size=(2, 9)).astype(float)
    )
    cells = list(cells_by_distance(first_distances, second_distances[:7]))
    assert sorted(cells) == list(range(63))
    assert (
        np.diff(np.add.outer(first_distances, second_distances[:7]).ravel()[cells]) >= 0
    ).all()


def test_sample_search_has_high_recall_and_exact_scores(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = reference_nearest_neighbors(
        rows(
            spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding"
        ),
        50,
    )
    actual = queries.nearest_neighbours(spark, data_dir).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected)
    assert len(hits) / len(expected) == actual[0].sample_recall >= 0.95
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], abs=1e-14)
        for row in hits
    )


def test_clustered_vectors_need_few_candidates_even_outside_calibration_sample(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 15))[rng.integers(60, size=6000)] + rng.normal(
        0, 0.2, (6000, 15)
    )
    records = list(enumerate(points.tolist()))
    vectors_df = embeddings(spark, records)
    index = MultiIndex.build(vectors_df, sample_rows=1000)
    query_df = vectors_df.filter("vec_id % 10 = 0")
    calibration = index.calibrate(query_df, 5, sample_rows=50)
    actual = rows(
        index.search(query_df, 5, calibration.candidates), "query_id", "vec_id"
    )
    expected = reference_nearest_neighbors(records, 10)
    assert index.cell_sizes.sum() == 6000 and calibration.candidates < 600
    assert len(expected.keys() & actual) >= 0.9 * len(expected)


def test_duplicate_vectors_across_shards_break_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "QUERY_BLOCK_ROWS", 16)
    monkeypatch.setattr(multi_index, "MAX_SHARD_ROWS", 64)
    points = np.random.default_rng(1).normal(size=(900, 8))
    points[::3] = points[0]
    records = list(enumerate(points.tolist()))
    vectors_df = embeddings(spark, records)
    neighbors_df = MultiIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), 5, candidates=900
    )
    assert [
        (query_id, vec_id) for query_id, _, vec_id, _ in rows(neighbors_df)
    ] == list(reference_nearest_neighbors(records, 20))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    valid_records = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (2, [-1e-200, 0.0]),
        (2, [-1e-200, 0.0]),
    ]
    vectors_df = embeddings(
        spark,
        [
            *valid_records,
            (None, [1.0, 0.0]),
            *((50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
        ],
    )
    index = MultiIndex.build(vectors_df)
    query_df = vectors_df.filter("vec_id % 50 = 0")
    neighbors_df = index.search(query_df, 5, index.calibrate(query_df, 5).candidates)
    assert rows(neighbors_df) == [(0, 1, 1, pytest.approx(0.6)), (0, 2, 2, -1)]


@pytest.mark.parametrize(
    "records", [[], [(0, [2.0])], [(1, [1.0, 2.0]), (2, [2.0, 1.0])]]
)
def test_search_is_empty_without_queries_or_candidates(spark, records):
    vectors_df = embeddings(spark, records)
    index = MultiIndex.build(vectors_df)
    query_df = vectors_df.filter("vec_id = 0")
    assert index.search(query_df, 5, index.calibrate(query_df, 5).candidates).isEmpty()
