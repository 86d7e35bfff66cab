"""Test near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from basketworks.llm import near_dedup, queries, queries_sql
from basketworks.llm.minhash import shingle_hashes, compute_signature
from basketworks.llm.near_dedup import (
    drop_near_duplicates,
    mark_near_duplicates,
    star_edges,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows, make_df, rows


def shingles(text: str | None) -> set[str]:
    words = split_words(text)
    return {
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {""}


def reference_near_dedup(records: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets, labels = [shingles(text) for _, text in records], list(
        range(len(records))
    )
    for a, b in combinations(range(len(records)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    components = [
        {records[idx][0] for idx, label in enumerate(labels) if label == doc_label}
        - {None}
        for doc_label in labels
    ]
    canonical_ids = [min(ids, default=None) for ids in components]
    return [
        (doc_id, len(shingle_set), canonical_id, doc_id == canonical_id)
        for (doc_id, _), shingle_set, canonical_id in zip(
            records, shingle_sets, canonical_ids
        )
    ]


def make_edge_case_corpus() -> list[tuple]:
    """Build a corpus with transitive matches, pairs on both sides of the threshold, edited copies and a shared passage."""
    rng = random.Random(0)
    long_doc = generate_words(1, 400)
    passage = generate_words(2, 80)
    chain = [long_doc[start : start + 100] for start in range(0, 120, 6)]
    borderline = [
        generate_words(3, 104),
        generate_words(3, 104)[:89],
        generate_words(4, 104),
        generate_words(4, 104)[:88],
    ]
    edited = [
        [
            f"typo{n % 3}" if rng.random() < 0.012 else word
            for word in generate_words(5, 200)
        ]
        for n in range(60)
    ]
    shared_prefix = [
        passage + generate_words(100 + n, rng.randint(1, 40)) for n in range(60)
    ]
    texts = [
        " ".join(words)
        for words in chain
        + borderline
        + edited
        + shared_prefix
        + [generate_words(6, 30)] * 40
    ]
    rng.shuffle(texts)
    return [
        *EDGE_CASE_ROWS,
        (20, "WORD "),
        (21, "one two"),
        (22, "One\ttwo"),
        (23, "one two one"),
        *enumerate(texts, 100),
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        sample_dir,
        queries_sql.NEAR_DUPLICATES_SQL,
    )


def test_components_match_brute_force(spark):
    records = make_edge_case_corpus()
    assert_same_rows(
        mark_near_duplicates(documents(spark, records), 0.85).collect(),
        reference_near_dedup(records, 85),
    )


def test_prefix_filter_recovers_matches_missed_by_star_edges(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup,
        "star_edges",
        lambda members: star_edges(members).filter("node % 4 = 0"),
    )
    records = make_edge_case_corpus()
    assert_same_rows(
        mark_near_duplicates(documents(spark, records)).collect(),
        reference_near_dedup(records, 80),
    )


def test_star_edges_link_bucket_members_to_node_with_most_collisions(spark):
    members = [(0, node, 1000) for node in range(1000)] + [(1, 7, 2), (1, 1000, 2)]
    edges_df = star_edges(
        make_df(spark, "bucket bigint, node bigint, crowd bigint", members)
    )
    assert rows(edges_df) == [(node, 7) for node in range(1001) if node != 7]


def test_hashing_preserves_shingle_set_cardinality():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b c d",
        "a b c d e",
        "a b c d e f",
        "a a a a a a a",
    ]
    assert list(map(len, shingle_hashes(pa.array(texts), 5))) == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(200):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        first = np.sort(hashes[: size * 3 // 4])
        second = np.sort(hashes[size // 4 :])
        estimates.append(
            np.mean(compute_signature(first, 256) == compute_signature(second, 256))
        )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.std(estimates) < 0.05


def test_keeps_one_unchanged_row_per_component(spark):
    text = " ".join(generate_words(0, 200))
    docs = documents(
        spark,
        [(5, text), *[(3, text + " more")] * 2, (None, text), (3, "other"), (8, None)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(3, text + " more"), (3, "other"), (8, None)],
    )


def test_empty_input_has_no_components(spark):
    assert mark_near_duplicates(documents(spark, [])).isEmpty()
