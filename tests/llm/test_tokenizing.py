"""Test that encoding deduplicated fragments matches the tokenizers library's IDs for the full text."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from basketworks.llm.texts import WordCache, chunks
from basketworks.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids, generate_words

TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,.,'aZs7Σé七\u0301\u00a0\u0085\u2003\u3000\u180e\x1c",
    "'ll",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [
    *"!?(-_$<«×İ\u212a\u0120\u1100\u1161",
    "</w>",
    " word",
    " Émile",
    "\nLine",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def named_encoder(request) -> tuple[str, Encoder]:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return request.param, Encoder(SimpleNamespace(value=tokenizer_json), end_id=7)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT | st.text(max_size=12), max_size=30))
@example(EDGE_CASE_TEXTS[1:])
def test_token_ids_match_reference_tokenizer(named_encoder, texts):
    name, encoder = named_encoder
    assert encode_texts(encoder, texts) == [
        [*reference_token_ids(name, text), 7] for text in texts
    ]


def test_batched_encoding_recovers_word_boundaries(named_encoder):
    name, encoder = named_encoder
    letters = [chr(code) for code in range(0x800) if chr(code).isalpha()]
    texts = [
        " ".join(generate_words(1, 1000)),
        "".join(f" {letter}a{letter}!" for letter in letters),
    ]
    assert encode_texts(encoder, texts) == [
        [*reference_token_ids(name, text), 7] for text in texts
    ]


def test_vocabulary_without_boundary_markers_encodes_words_individually():
    tokenizer = Tokenizer(
        models.WordPiece({"?": 0, "one": 1, "two": 2, "##s": 3, ",": 4}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encoder = Encoder(SimpleNamespace(value=tokenizer.to_str()), end_id=9)
    assert encode_texts(encoder, ["one twos, three ones", ""]) == [
        [1, 2, 3, 4, 0, 1, 3, 9],
        [9],
    ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(SimpleNamespace(value=tokenizer.to_str()), end_id=0)
    assert encode_texts(encoder, ["One, two. Three"]) == [
        [*tokenizer.encode("One, two. Three").ids, 0]
    ]


def test_full_cache_evicts_rare_words_and_returns_correct_values():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.utf8_upper(words),
        max_bytes=400,
    )
    for seed in range(20):
        words = ["the", *generate_words(seed, 30)]
        assert cache.look_up(pa.array(words)).to_pylist() == [
            word.upper() for word in words
        ]
    assert cache_misses.count("the") == 1
    assert len(cache_misses) > len(set(cache_misses))


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["ab", None, "c" * 50, "", "de", "fgh", "ijk"])
    actual = [texts[row_slice].to_pylist() for row_slice in chunks(texts, 10)]
    assert actual == [["ab", None], ["c" * 50, "", "de", "fgh"], ["ijk"]]
    assert not list(chunks(texts[:0]))
