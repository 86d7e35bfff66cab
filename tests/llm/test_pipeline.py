"""Test the corpus pipeline end to end on synthetic documents with injected duplicates and edge cases."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from basketworks.sources.scratch import materialize
from tests.llm.support import documents, reference_token_ids, generate_words
from tests.support import rows

METADATA_COLUMNS_DDL = ", lang string, source string"


def text(seed: int, n_words: int = 150) -> str:
    return " ".join(
        generate_words(seed, n_words, ["ka ri to mu ne", "sch ung ei ber"][seed % 2])
    )


def test_each_stage_processes_previous_stage_output(spark):
    clean = [
        (n, text(n), ["aa", "bb"][n % 2], "small" if n < 10 else "large")
        for n in range(60)
    ]
    invalid = [
        (100, None, None, None),
        (101, "", "aa", "small"),
        (102, "12 34 !!", "bb", "large"),
    ]
    duplicates = [(200, text(0).upper(), "aa", "small"), clean[1]]
    near_duplicates = [
        (300, text(2) + " kari", "aa", "large"),
        (301, text(3).replace(" ", "\n"), None, "large"),
    ]
    edge_cases = [(None, text(400), None, None), (401, text(401, 4000), "bb", "large")]
    docs = documents(
        spark,
        clean + invalid + duplicates + near_duplicates + edge_cases,
        METADATA_COLUMNS_DDL,
    )

    id_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_docs = materialize(stage(spark, docs, "")), docs
        assert docs.dtypes == input_docs.dtypes
        id_counts[name] = Counter(doc_id for (doc_id,) in rows(docs, "doc_id"))
    assert id_counts["language_id"] == Counter(
        record[0] for record in clean + duplicates + near_duplicates + edge_cases
    )
    assert id_counts["language_id"] - id_counts["exact_dedup"] == {0: 1, 1: 1}
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == {300: 1, 301: 1}
    assert (
        id_counts["mixing"].keys() < id_counts["near_dedup"].keys()
        and id_counts["mixing"][None] > 1
    )

    packed_tokens = Counter()
    for doc_id, length in rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, ""), "doc_id", "length"
    ):
        packed_tokens[doc_id] += length
    lengths = {
        doc_id: len(reference_token_ids("byte_bpe_50k.json", doc_text)) + 1
        for doc_id, doc_text in rows(docs, "doc_id", "text")
    }
    assert packed_tokens == {
        doc_id: count * lengths[doc_id] for doc_id, count in id_counts["mixing"].items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], METADATA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
