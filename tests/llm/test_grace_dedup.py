"""Tests for exact deduplication against dictionary-based and SQL reference implementations."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from basketworks.llm import grace_dedup, queries, queries_sql
from basketworks.llm.grace_dedup import (
    ContentHashTable,
    DuplicateGroup,
    drop_exact_duplicates,
    mark_exact_duplicates,
    merge_groups,
)
from basketworks.sources.folders import SharedFolder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    fail_first_task_attempts,
)
from tests.support import assert_same_rows, rows


def reference_dedup(records: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[(text or "").encode().lower()].append(doc_id)
    keep_ids = {
        content: max(set(ids) - {None}, default=None) for content, ids in groups.items()
    }
    return [
        (
            doc_id,
            keep_ids[content],
            len(ids),
            doc_id == keep_ids[content],
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        sample_dir,
        queries_sql.EXACT_DUPLICATES_SQL,
    )


@pytest.mark.parametrize("table_bytes", [2000, grace_dedup.TABLE_BYTES])
def test_edge_cases_and_hot_key_match_reference_across_memory_limits_with_task_retries(
    spark, table_bytes
):
    skewed = [
        (100 + n, "Hot Text" if n % 3 == 0 else f"text {n % 200}") for n in range(900)
    ]
    records = [
        *EDGE_CASE_ROWS,
        (50, "É"),
        (51, "é"),
        (None, "hot text"),
        (52, "word "),
        *skewed,
    ]
    marked_df = mark_exact_duplicates(
        fail_first_task_attempts(documents(spark, records)), table_bytes
    )
    assert_same_rows(marked_df.collect(), reference_dedup(records))


def test_spill_files_are_recursively_partitioned_and_cleaned_up(tmp_path, monkeypatch):
    levels, original_spill = [], grace_dedup._spill
    monkeypatch.setattr(
        grace_dedup,
        "_spill",
        lambda *args: levels.append(args[-1]) or original_spill(*args),
    )
    records = (DuplicateGroup(b"%d" % (n % 400), n, 1) for n in range(1200))
    merged = list(merge_groups(records, 2000, SharedFolder(tmp_path.as_uri())))
    assert sorted((group.keep_id, group.size) for group in merged) == [
        (n, 3) for n in range(800, 1200)
    ]
    assert max(levels) >= 2
    assert not list(tmp_path.iterdir())


def test_hash_collisions_do_not_merge_distinct_texts(monkeypatch):
    monkeypatch.setattr(grace_dedup, "xxh3_64_intdigest", lambda *_: 15)
    table = ContentHashTable()
    for n in range(100):
        table.add(DuplicateGroup(b"x" * 999 + bytes([n % 50]), n, 1))
    assert sorted((group.keep_id, group.size) for group in table.drain()) == [
        (n, 2) for n in range(50, 100)
    ]


def test_keeps_one_full_row_per_distinct_text(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (2, "A"),
            (2, "A"),
            (2, "a"),
            (2, "b"),
            (3, None),
            (4, ""),
            (None, "c"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df.selectExpr("doc_id", "lower(text)")) == [
        (None, "c"),
        (2, "a"),
        (2, "b"),
        (4, ""),
    ]


@pytest.mark.parametrize("table_bytes", [40_000, grace_dedup.TABLE_BYTES])
def test_preserves_values_of_any_type_across_memory_limits_with_task_retries(
    spark, table_bytes
):
    records = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, "Hot Text" if n % 3 == 0 else f"Text {n % 200}")
            for n in range(900)
        ),
    ]
    docs = fail_first_task_attempts(documents(spark, records)).selectExpr(
        "*",
        "timestamp_seconds(doc_id % 1000) AS `seen.at`",
        "array(named_struct('price', cast(doc_id % 7 AS decimal(9, 2))), null) AS lot",
        "cast(text AS binary) AS content_hash",
    )
    keep_ids = {
        doc_id for doc_id, _, _, is_kept, _ in reference_dedup(records) if is_kept
    }
    expected = {row.doc_id: row for row in docs.collect() if row.doc_id in keep_ids}
    actual = drop_exact_duplicates(docs, table_bytes).collect()
    assert len(actual) == len(expected)
    assert {row.doc_id: row for row in actual} == expected


def test_id_tie_break_is_independent_of_input_order(spark):
    records = [(7, "Same" if n % 2 else "same", f"source {n}") for n in range(20)]
    forward_result, reversed_result = (
        drop_exact_duplicates(
            documents(spark, ordered_records, ", source string")
        ).collect()
        for ordered_records in (records, records[::-1])
    )
    assert len(forward_result) == 1
    assert forward_result == reversed_result


def test_deduplication_scans_and_shuffles_corpus_once(spark, sample_dir, capsys):
    drop_exact_duplicates(queries.read_documents(spark, sample_dir)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_empty_input_returns_empty_result(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
