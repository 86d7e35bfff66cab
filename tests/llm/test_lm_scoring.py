"""Test the GRU against a reference loop and finite differences, and check its scores on held-out documents."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketworks.llm import queries
from basketworks.llm.gru import END_UNIT, Gru
from basketworks.llm.lm_scoring import TrainingConfig, build_vocabulary, score_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    fail_first_task_attempts,
    generate_words,
    split_words,
)
from tests.support import rows


@pytest.fixture
def network() -> Gru:
    return Gru(3, 4, np.random.default_rng(0).normal(0, 0.7, len(Gru(3, 4).vector)))


def reference_log_likelihood(network: Gru, units: list[int]) -> float:
    state = np.zeros(network.width)
    previous = END_UNIT
    total = 0.0
    for unit in units:
        input_proj = np.split(
            network.from_input @ network.embeddings[:, previous]
            + network.gate_bias[:, 0],
            3,
        )
        hidden_proj = np.split(network.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(unit, network.classes)
        class_exp = np.exp(network.to_class @ state + network.class_bias[:, 0])
        member_exp = np.exp(
            network.to_member[class_id] @ state + network.member_bias[class_id, :, 0]
        )
        total += math.log(
            class_exp[class_id]
            / class_exp.sum()
            * member_exp[member_id]
            / member_exp.sum()
        )
        previous = unit
    return total


def test_hidden_state_carries_across_windows(network):
    rng = random.Random(0)
    sequences = [
        [*rng.choices(range(1, 9), k=length), END_UNIT]
        for length in [0, 5000, *range(1, 4)] + [12] * 600
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    actual = network.log_likelihoods(
        np.concatenate(sequences).astype(np.uint16), offsets
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, units) for units in sequences], rel=1e-9
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    (inputs, targets), state = rng.integers(9, size=(2, 6, 5)), rng.normal(size=(4, 5))

    def loss(delta: np.ndarray) -> float:
        return network.with_vector(network.vector + delta).backpropagate(
            inputs, targets, state
        )[0]

    numerical_grads = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.vector))
    ]
    assert network.backpropagate(inputs, targets, state)[1].vector == pytest.approx(
        numerical_grads, abs=1e-6
    )


def assert_exact_counts(scored_rows: list, records: list[tuple], is_held_out) -> None:
    tokenized = [
        (doc_id, is_held_out(doc_id), [*split_words(text), None])
        for doc_id, text in records
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for doc_id, held_out, tokens in tokenized
    ]
    actual = sorted(((row[:5], row.base_score) for row in scored_rows), key=repr)
    assert actual == [
        (fields, pytest.approx(baseline, rel=1e-9))
        for fields, baseline in sorted(expected, key=repr)
    ]
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, sample_dir
):
    scored_rows = queries.language_model_scores(spark, sample_dir).collect()
    records = rows(queries.read_documents(spark, sample_dir), "doc_id", "text")
    assert_exact_counts(
        scored_rows, records, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.8
    )


@pytest.mark.parametrize("broadcast_words", [3, 10_000])
def test_edge_case_counts_are_exact_across_broadcast_sizes_and_task_retries(
    spark, broadcast_words
):
    records = [
        *EDGE_CASE_ROWS,
        *((100 + n, " ".join(generate_words(n, 40))) for n in range(12)),
    ]
    docs = fail_first_task_attempts(documents(spark, records))
    config = TrainingConfig(broadcast_words=broadcast_words)
    scored_rows = score_documents(
        docs, F.col("doc_id").between(103, 106), config
    ).collect()
    assert_exact_counts(scored_rows, records, lambda doc_id: doc_id in range(103, 107))


def test_unit_weights_cover_all_tokens_and_reserve_mass_for_unseen_words(spark):
    docs = documents(spark, [(n, " ".join(generate_words(n, 300))) for n in range(4)])
    vocabulary = build_vocabulary(docs, TrainingConfig(classes=4, broadcast_words=50))
    assert vocabulary.unit_weights.sum() == vocabulary.tokens + vocabulary.distinct + 8


def test_averaged_replicas_learn_long_range_dependencies(spark):
    def make_bracket_text(seed: int, matched: bool) -> str:
        kinds = random.Random(seed).choices("abcd", k=100)
        return " ".join(
            f"open-{kind} x y close-{kind if matched else 'abcd'['bcda'.index(kind)]}"
            for kind in kinds
        )

    records = [
        (-1, make_bracket_text(-1, True)),
        (-2, make_bracket_text(-1, False)),
        *((n, make_bracket_text(n + 2, True)) for n in range(900)),
    ]
    scored_df = score_documents(
        documents(spark, records),
        F.col("doc_id") < 0,
        TrainingConfig(shard_tokens=80_000),
    )
    mismatched, matched = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert matched.score > 0.3 * matched.base_score
    assert mismatched.score < matched.score - 50


def test_handles_empty_training_set_and_empty_input(spark):
    assert_exact_counts(
        score_documents(documents(spark, EDGE_CASE_ROWS), F.lit(True)).collect(),
        EDGE_CASE_ROWS,
        lambda _: True,
    )
    assert score_documents(documents(spark, []), F.lit(False)).isEmpty()
