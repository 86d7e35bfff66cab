"""Tokenize text with the ``tokenizers`` library, encoding each distinct word once.

BPE never merges across pre-token boundaries. Texts are therefore split at guaranteed boundaries,
the library encodes each distinct fragment, and the token ids are concatenated. The result is
identical to encoding the whole text, but takes a fraction of the time.
"""

from __future__ import annotations

import os
import string
from array import array
from dataclasses import dataclass
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from basketworks.llm.texts import WordCache, chunks, raw_bytes

ID_TYPE = np.dtype("<u4")
"""The dtype of token ids packed contiguously in a binary column."""
# Larger chunks need fewer distinct-fragment lookups per byte.
ENCODING_CHUNK_BYTES = 1 << 22

_RUN_WORDS = 32
# The characters that represent a space in byte-level and SentencePiece-style vocabularies.
_SPACE_MARKERS = ("\u0120", "\u2581")
# The leading UTF-8 bytes of all whitespace and control characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
# Exclude the apostrophe and underscore because some tokenizers treat them as part of a word.
_PUNCTUATION = string.punctuation.replace("'", "").replace("_", "")
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
# Indexed by code point, for 1- and 2-byte characters. Letters must stay alphabetic when normalized; U+0130 doesn't.
_IS_LETTER = np.array(
    [
        (char + normalize("NFKC", char).lower()).isalpha()
        for char in map(chr, range(0x800))
    ]
)
# Fragment encoding is enabled only if it matches whole-text encoding on this text, which covers every split rule.
_PROBE_TEXT = (
    "It's one, two.\nThree  four,five.com... \n\n 6 é\u0301, ΟΔΟΣ. a.Σ 七 (x).\r\n\tthe end.\n\nA\nb "
    + " ".join(f"a{mark}b é{mark}{mark}" for mark in _PUNCTUATION)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _follows_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position in UTF-8 data directly follows a 1- or 2-byte letter."""
    lead_byte, last_byte = (
        data.take(positions - lookback, mode="clip").astype(np.intp)
        for lookback in (2, 1)
    )
    two_byte_code_points = np.where(
        lead_byte >> 5 == 0b110, (lead_byte & 0x1F) << 6 | last_byte & 0x3F, 0
    )
    return _IS_LETTER[np.where(last_byte < 0x80, last_byte, two_byte_code_points)]


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts and return the flattened fragments and per-text offsets.

    Splits occur before a space that precedes a word, on both sides of a newline that precedes one, and
    between a letter and punctuation, so a word yields the same fragment regardless of what follows it.
    """
    data, offsets = raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    punctuation = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    is_boundary[punctuation] = _follows_letter(data, punctuation)
    spaces, newlines = (np.flatnonzero(data[:-1] == byte) for byte in b" \n")
    is_boundary[spaces] = ~_MAY_START_SPACE.take(data[1:].take(spaces))
    newlines = newlines[~_MAY_START_SPACE[data[newlines + 1]]]
    is_boundary[newlines] = is_boundary[newlines + 1] = True
    is_boundary[offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return _to_string_array(data, fragment_offsets), np.searchsorted(
        fragment_offsets, offsets
    )


def _word_boundary_mask(
    vocabulary: dict[str, int], end_suffix: str | None
) -> np.ndarray:
    """Return a mask of the token ids that end a word, or that start one if there is no end-of-word suffix."""
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[list(vocabulary.values())] = [
        token.endswith(end_suffix) if end_suffix else token.startswith(_SPACE_MARKERS)
        for token in vocabulary
    ]
    return mask


class _LoadedTokenizer:
    def __init__(self, definition: str):
        # Disable parallelism by default because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._marks_word = _word_boundary_mask(
            self._tokenizer.get_vocab(), self._word_end
        )
        probe = pa.array([_PROBE_TEXT])
        self._takes_fragments = (
            self.encode_fragments(_split_fragments(probe)[0]).values
            == self._encode_each(probe).values
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        ids = array("I")
        offsets = array("i", [0])
        # Encoding objects are large, so use small batches that fit in the CPU cache.
        for chunk in chunks(texts, 1 << 9):
            for encoding in self._tokenizer.encode_batch_fast(
                strings[chunk], add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids, ID_TYPE))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed words in concatenated runs, which is much faster than one at a time.

        The ids are split back into words at the vocabulary's boundary markers, which requires exactly one per word.
        """
        data, offsets = raw_bytes(words)
        runs = self._encode_each(
            _to_string_array(data, np.append(offsets[:-1:_RUN_WORDS], offsets[-1]))
        )
        boundaries = np.flatnonzero(self._marks_word.take(runs.values.to_numpy()))
        if len(boundaries) != len(words):
            return self._encode_each(words)
        token_offsets = (
            np.append(0, boundaries + 1)
            if self._word_end
            else np.append(boundaries, len(runs.values))
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), runs.values)

    def encode_fragments(self, fragments: pa.Array) -> pa.Array:
        is_word = pc.and_(
            pc.starts_with(fragments, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(fragments, 1)),
        )
        is_word = is_word.to_numpy(zero_copy_only=False)
        parts = [
            self._encode_each(fragments.filter(~is_word)),
            self._encode_words(fragments.filter(is_word)),
        ]
        indices = (
            np.where(is_word, len(parts[0]) + np.cumsum(is_word), np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def encode(
        self, texts: pa.Array, cache: WordCache
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._takes_fragments:
            fragments, offsets = _split_fragments(texts)
            ids = cache.look_up(fragments)
        else:
            ids = self._encode_each(texts)
            offsets = np.arange(len(texts) + 1)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer for Spark tasks. The only special token it adds is ``end_id``, after each text.

    Special-token strings in the input are encoded as ordinary text.
    """

    definition: Broadcast
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> Encoder:
        """Load and broadcast a tokenizer definition. The file only needs to exist on the driver."""
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        ids, offsets = _encode(self.definition, texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        return np.diff(_encode(self.definition, texts)[1]) + 1


def _encode(definition: Broadcast, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts, reusing the encoder's tokenizer and word cache across tasks on a Python worker.

    Both are stored on the broadcast variable, which the worker releases at the first task that doesn't use it.
    """
    if not hasattr(definition, "loaded_tokenizer"):
        tokenizer = _LoadedTokenizer(definition.value)
        definition.loaded_tokenizer = tokenizer, WordCache(tokenizer.encode_fragments)
    tokenizer, cache = definition.loaded_tokenizer
    return tokenizer.encode(texts, cache)


def ids_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack token ids into a binary column, with one value per pair of consecutive offsets."""
    byte_offsets = pa.py_buffer((offsets * ID_TYPE.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(ids)]
    )
