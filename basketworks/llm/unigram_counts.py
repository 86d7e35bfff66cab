"""Count tokens under a unigram model (Kudo, ACL 2018) without segmenting any prefix twice.

The best segmentation of a prefix is independent of what follows it. Each chunk's distinct pre-tokens
are therefore inserted into a trie, where each node's forward score is computed once, on creation.
A pre-token's terminal node holds its token count. No shuffle is required.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from basketworks.llm.documents import with_computed_columns
from basketworks.llm.texts import WordCache, segment_sums, split_words
from basketworks.tasks import Columns

WORD_START = "\u2581"
_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class UnigramModel:
    """Natural-log probabilities for each piece and for each fallback byte of an out-of-vocabulary character."""

    pieces: Mapping[str, float]
    byte_score: float

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load pieces and their scores from a SentencePiece model file.

        Unigram scores are used unchanged. BPE models store ranks instead, which are converted to
        probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in ids
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            harmonic_sum = math.fsum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores, min(scores.values()) - 10)


class ReversedPieceTrie:
    """A trie of reversed vocabulary pieces, used to find all pieces ending at a given position in a word."""

    __slots__ = ("longer", "score")

    def __init__(self):
        self.longer: dict[str, ReversedPieceTrie] = {}
        self.score = -math.inf

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> ReversedPieceTrie:
        root = cls()
        for piece, score in pieces.items():
            node = root
            for character in reversed(piece):
                node = node.longer.get(character) or node.longer.setdefault(
                    character, cls()
                )
            node.score = score
        return root


class PrefixTrie:
    """A trie of pre-tokens that stores the score and token count of each prefix's best segmentation."""

    def __init__(self, piece_trie: ReversedPieceTrie, byte_score: float):
        self._endings = piece_trie
        self._byte_score = byte_score
        self._children: dict[int, int] = {}
        self.scores, self.counts = [0.0], [0]

    def insert(self, word: str) -> int:
        """Insert a word and return its terminal node. Only previously unseen prefixes are scored."""
        children, path, node = self._children, [0], 0
        for character in word:
            edge = node << 21 | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._extend(word, path)
            path.append(node)
        return node

    def _extend(self, word: str, path: list[int]) -> int:
        """Create and score the node that extends ``path`` by one character. Ties prefer the longer final piece."""
        scores, start = self.scores, len(path) - 1
        suffix_node = self._endings.longer.get(word[start])
        best_score = -math.inf
        prev_node = path[start]
        n_tokens = 1
        if suffix_node is None or suffix_node.score == best_score:
            n_tokens = len(word[start].encode())
            best_score = scores[prev_node] + n_tokens * self._byte_score
        while suffix_node is not None:
            score = scores[path[start]] + suffix_node.score
            if score >= best_score:
                best_score = score
                prev_node = path[start]
                n_tokens = 1
            start -= 1
            suffix_node = suffix_node.longer.get(word[start]) if start >= 0 else None
        scores.append(best_score)
        self.counts.append(self.counts[prev_node] + n_tokens)
        return len(scores) - 1


@dataclass(frozen=True)
class _TokenCounter:
    model: Broadcast = field(compare=False)
    identity: uuid.UUID = field(default_factory=uuid.uuid4)

    def count(self, texts: pa.Array) -> Columns:
        words, offsets = split_words(texts)
        counts, scores = (
            column.to_numpy()
            for column in _get_word_cache(self).look_up(words).flatten()
        )
        return (
            np.diff(offsets),
            segment_sums(counts, offsets, np.int64),
            segment_sums(scores, offsets, np.float64),
        )


@lru_cache(maxsize=1)
def _get_word_cache(counter: _TokenCounter) -> WordCache:
    """Return the Python worker's word cache. The prefix trie is rebuilt per chunk, but its results stay cached."""
    model = counter.model.value
    piece_trie = ReversedPieceTrie.of(model.pieces)

    def segment(words: pa.Array) -> pa.Array:
        trie = PrefixTrie(piece_trie, model.byte_score)
        terminal_nodes = [trie.insert(WORD_START + word) for word in words.to_pylist()]
        columns = [
            np.array(trie.counts, np.int32)[terminal_nodes],
            np.array(trie.scores)[terminal_nodes],
        ]
        return pa.StructArray.from_arrays(columns, ["count", "score"])

    return WordCache(segment)


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add n_pretokens, plus the n_tokens and log_prob of each text's most probable segmentation.

    A pre-token is a word of any length, delimited by ASCII whitespace and prefixed with ``WORD_START``.
    Out-of-vocabulary characters count as one token per byte. Texts without words get 0 in all three
    columns. Rows are processed independently, so duplicates and null ids need no special handling.
    """
    counter = _TokenCounter(docs.sparkSession.sparkContext.broadcast(model))
    return with_computed_columns(
        docs,
        counter.count,
        "n_pretokens long, n_tokens long, log_prob double",
        _CHUNK_BYTES,
    )
