"""Working on Arrow arrays of texts inside a task, a bounded chunk at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive rows with about ``limit`` bytes of text between them. No text is cut."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values in a row, and the bounds of each among them."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray, dtype: type) -> np.ndarray:
    """The sum of each run of values between two bounds; 0 for an empty run."""
    filled = np.diff(bounds) > 0
    sums = np.zeros(len(filled), dtype)
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts in a row, and the bounds of each text among them."""
    fields = pc.ascii_split_whitespace(texts)
    words = fields.values
    bounds = fields.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), bounds - np.searchsorted(
        np.flatnonzero(~is_word), bounds
    )


class WordCache:
    """Computes a value once per distinct word, and remembers it for the words met most often.

    Forgetting a word only costs the time to compute its value again.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int32)

    def look_up(self, words: pa.Array) -> pa.Array:
        """The value of each of the words."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        places = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(places >= 0)
        self._uses[hits] += 1

        slots = np.full(len(distinct), -1)
        slots[places[hits]] = hits
        is_new = slots < 0
        new = distinct.filter(is_new)
        slots[is_new] = len(self._words) + np.arange(len(new))
        self._values = pa.concat_arrays([self._values, self._compute(new)])
        self._words = pa.concat_arrays([self._words, new])
        self._uses = np.concatenate([self._uses, np.ones(len(new), np.int32)])

        values = self._values.take(slots).take(encoded.indices)
        while self._words.nbytes + self._values.nbytes > self._max_bytes:
            kept = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) * 3 // 4]
            )
            self._words, self._values, self._uses = (
                self._words.take(kept),
                self._values.take(kept),
                self._uses[kept],
            )
        return values
