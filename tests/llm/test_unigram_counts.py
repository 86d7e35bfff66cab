"""Test unigram token counts against exhaustive segmentation and the tokenizers library."""

from __future__ import annotations

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from basketworks.llm import queries
from basketworks.llm.tokenizing import resolve_tokenizer_path
from basketworks.llm.unigram_counts import (
    WORD_START,
    ReversedPieceTrie,
    PrefixTrie,
    UnigramModel,
    count_tokens,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, rows


def enumerate_segmentations(
    word: str, pieces: dict[str, float], byte_score: float
) -> list[tuple[float, int]]:
    """Return the score and token count of every possible segmentation of the word."""
    if not word:
        return [(0.0, 0)]
    prefixes = [
        (len(piece), score, 1)
        for piece, score in pieces.items()
        if word.startswith(piece)
    ]
    if word[0] not in pieces:
        prefixes.append((1, byte_score * len(word[0].encode()), len(word[0].encode())))
    return [
        (score + suffix_score, n_tokens + n_suffix_tokens)
        for length, score, n_tokens in prefixes
        for suffix_score, n_suffix_tokens in enumerate_segmentations(
            word[length:], pieces, byte_score
        )
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-12, -1).map(float),
        max_size=10,
    ),
    st.lists(st.text("abé", min_size=1, max_size=8), min_size=1, max_size=10),
)
def test_terminal_nodes_store_optimal_segmentation(pieces, words):
    trie = PrefixTrie(ReversedPieceTrie.of(pieces), -9.0)
    for word, node in zip(words, [trie.insert(word) for word in words], strict=True):
        segmentations = enumerate_segmentations(word, pieces, -9.0)
        assert trie.scores[node] == max(segmentations)[0]
        assert (trie.scores[node], trie.counts[node]) in segmentations
    assert len(trie.scores) == len(
        {word[:end] for word in words for end in range(len(word) + 1)}
    )


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )


def reference_token_counts(model: UnigramModel, records: list[tuple]) -> list[tuple]:
    byte_fallbacks = [(f"<0x{byte:02X}>", -1e3) for byte in range(256)]
    tokenizer = Unigram(
        [("<unk>", -1e3), *byte_fallbacks, *model.pieces.items()], 0, True
    )
    pretokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text in records
    ]
    return [
        (
            doc_id,
            len(words),
            sum(len(tokenizer.tokenize(WORD_START + word)) for word in words),
        )
        for doc_id, words in pretokenized
    ]


def test_piece_probabilities_sum_to_one(model):
    assert math.fsum(map(math.exp, model.pieces.values())) == pytest.approx(1)


def test_sample_counts_match_reference_unigram_model(spark, sample_dir, model):
    records = rows(queries.read_documents(spark, sample_dir), "doc_id", "text")
    assert rows(
        queries.token_counts(spark, sample_dir).drop("log_prob")
    ) == reference_token_counts(model, records)


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS, [(1, None)], []])
def test_counts_tokens_for_each_edge_case_row(spark, model, records):
    counts_df = count_tokens(documents(spark, records), model)
    assert_same_rows(
        counts_df.select("doc_id", "n_pretokens", "n_tokens").collect(),
        reference_token_counts(model, records),
    )
