"""Test sequence packing: lossless round trips, and search quality against best-fit decreasing and brute force."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketworks.llm import queries
from basketworks.llm.grouping_ga import Island
from basketworks.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    fail_first_task_attempts,
    reference_token_ids,
)
from tests.support import assert_same_rows, make_df, rows


def reference_chunks(records: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in records:
        ids = np.array([*reference_token_ids("byte_bpe_50k.json", text), 0], "<u4")
        for chunk_idx, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            chunks.append(
                (doc_id, chunk_idx, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def count_gapless_sequences(placements: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


def test_sample_packs_into_minimum_number_of_sequences(spark, sample_dir):
    expected = reference_chunks(
        rows(queries.read_documents(spark, sample_dir), "doc_id", "text"), 2048
    )
    placements = queries.packed_sequences(spark, sample_dir).collect()
    assert_same_rows(
        [row[:5] for row in placements],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    assert count_gapless_sequences(placements, 2048) == math.ceil(
        sum(row.length for row in placements) / 2048
    )


def test_edge_case_rows_round_trip_with_task_retries(spark):
    records = [
        *EDGE_CASE_ROWS,
        (40, " a" * 63),
        (41, " a" * 64),
        (42, " a" * 127),
        *[(43, "the same row")] * 30,
    ]
    chunks_df = split_documents(
        fail_first_task_attempts(documents(spark, records)),
        queries.load_training_encoder(spark),
        64,
    )
    packed_df = pack_pieces(chunks_df, 64, EvolutionConfig(problem_pieces=16))
    placements = packed_df.collect()
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert count_gapless_sequences(placements, 64) == len(sequences)
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in placements
    ]
    assert_same_rows(unpacked, reference_chunks(records, 64))


def test_genetic_algorithm_beats_best_fit_decreasing(spark):
    lengths = np.sort(np.random.default_rng(0).integers(260, 500, 240))[::-1]
    greedy_bin_count = (
        Island(lengths, 1000, np.random.default_rng(0)).best_fit(np.full(240, -1)).max()
        + 1
    )
    chunks_df = make_df(
        spark,
        "length int, offset string, row string",
        [(int(n), "clash", "clash") for n in lengths],
    )
    assert (
        count_gapless_sequences(pack_pieces(chunks_df, 1000).collect(), 1000)
        <= greedy_bin_count - 3
    )


def test_crossover_injects_donor_bins_and_removes_conflicting_bins():
    island = Island(np.array([6, 5, 4, 3, 2]), 10, np.random.default_rng(0))
    child = island.crossover(
        receiver=np.array([0, 1, 2, 0, 1]), donor=np.array([0, 1, 0, 2, 2])
    )
    assert child.tolist() == [3, 1, 3, -1, 1]
    assert island.best_fit(child).tolist() == [1, 0, 1, 0, 0]


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 11), min_size=1, max_size=6), st.integers(11, 12))
def test_lower_bound_never_exceeds_optimum(lengths, capacity):
    island = Island(np.sort(lengths)[::-1], capacity, np.random.default_rng(0))
    assignments = product(*(range(idx + 1) for idx in range(len(lengths))))
    optimum = min(
        len(set(bin_ids))
        for bin_ids in assignments
        if island.fills(np.array(bin_ids)).max() <= capacity
    )
    bin_loads = island.fills(island.evolve([], 4, 30)[0])
    assert island.lower_bound() <= optimum <= len(bin_loads)
    assert bin_loads.min() > 0 and bin_loads.max() <= capacity


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert queries.build_packing_plan(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(make_df(spark, "length int", [(11,)]), 10)
