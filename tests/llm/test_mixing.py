"""Test temperature sampling: the exponent solver and the resulting per-source token budgets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from basketworks.llm import mixing, queries
from basketworks.llm.mixing import (
    MixtureConfig,
    sample_mixture,
    mix_sources,
    solve_exponent,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, reference_token_ids
from tests.support import assert_same_rows, make_df, rows

SIZES = np.array([100.0, 1000.0, 10_000.0])
SOURCES = np.array([2.0, 1.0, 1.0])
TOKEN_COUNT_SCHEMA = "key bigint, source string, n_tokens bigint"


def weights(exponent: float) -> np.ndarray:
    raw_weights = np.array([100.0, 100, 1000, 10_000]) ** exponent
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy():
    source_weights = weights(
        solve_exponent(SIZES, SOURCES, 1000, MixtureConfig(target_entropy=1.5))
    )
    assert -(source_weights * np.log2(source_weights)).sum() == pytest.approx(1.5)


def test_max_epochs_takes_precedence_over_target_entropy():
    source_weights = weights(
        solve_exponent(
            SIZES, SOURCES, 11_200, MixtureConfig(target_entropy=2, max_epochs=3)
        )
    )
    assert source_weights[0] * 11_200 == pytest.approx(3 * 100)


@pytest.mark.parametrize(("bits", "exponent"), [(0.1, 1), (5, 0)])
def test_out_of_range_target_clamps_exponent(bits, exponent):
    assert (
        solve_exponent(SIZES, SOURCES, 10, MixtureConfig(target_entropy=bits))
        == exponent
    )


def test_sampling_meets_budgets_evenly_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(0)
    sources = ["hot"] * 3000 + ["middling"] * 300 + [None] * 40 + ["single"]
    records = [(key, source, rng.randint(1, 200)) for key, source in enumerate(sources)]
    token_counts_df = make_df(
        spark, TOKEN_COUNT_SCHEMA, [*records, (-1, "hot", 0), (-2, "blank", None)]
    )
    config = MixtureConfig(
        budget_tokens=200_000, target_entropy=1.2, max_epochs=100, block_tokens=1500
    )
    samples = sample_mixture(token_counts_df, config).collect()

    total_tokens = Counter()
    sampled_tokens = Counter()
    sample_counts = Counter(row.key for row in samples)
    for key, source, n_tokens in records:
        total_tokens[source] += n_tokens
        sampled_tokens[source] += n_tokens * sample_counts[key]
    raw_weights = {
        source: n_tokens ** samples[0].exponent
        for source, n_tokens in total_tokens.items()
    }
    for source, weight in raw_weights.items():
        assert sampled_tokens[source] == pytest.approx(
            200_000 * weight / sum(raw_weights.values()), abs=101
        )
        counts_in_source = [
            sample_counts[key] for key, doc_source, _ in records if doc_source == source
        ]
        assert max(counts_in_source) - min(counts_in_source) <= 1
    assert (
        sampled_tokens["hot"] < total_tokens["hot"]
        and sampled_tokens[None] > total_tokens[None]
        and min(sample_counts) >= 0
    )
    first_half_tokens = sum(
        row.n_tokens for row in samples if row.source == "hot" and row.position < 0.5
    )
    assert first_half_tokens == pytest.approx(sampled_tokens["hot"] / 2, rel=0.25)

    monkeypatch.setattr(mixing, "_STRETCH_BLOCKS", 8)
    assert_same_rows(
        sample_mixture(token_counts_df.repartition(5), config).collect(), samples
    )


def test_edge_case_rows_are_returned_unchanged_once_per_epoch(spark):
    docs = documents(
        spark, [(*record, None) for record in EDGE_CASE_ROWS], ", source string"
    )
    mixed_df = mix_sources(
        docs,
        queries.load_training_encoder(spark),
        MixtureConfig(budget_tokens=10**9, max_epochs=2),
    )
    assert mixed_df.dtypes == docs.dtypes
    assert_same_rows(mixed_df.select("doc_id", "text").collect(), EDGE_CASE_ROWS * 2)


def test_mixture_token_count_is_close_to_input_token_count(spark, sample_dir):
    records = rows(queries.read_documents(spark, sample_dir), "doc_id", "text")
    token_counts = {
        doc_id: len(reference_token_ids("byte_bpe_50k.json", text)) + 1
        for doc_id, text in records
    }
    samples = rows(queries.source_mixture(spark, sample_dir), "doc_id", "n_tokens")
    assert set(samples) < set(token_counts.items())
    assert sum(count for _, count in samples) == pytest.approx(
        sum(token_counts.values()), rel=0.05
    )


def test_empty_input_returns_no_samples(spark):
    assert sample_mixture(make_df(spark, TOKEN_COUNT_SCHEMA, [])).isEmpty()
