"""Word shingles and their MinHash signatures, using one-permutation hashing.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, NIPS 2012). An empty bin copies the first non-empty bin in its own random probe sequence,
which is the optimal densification of Shrivastava (ICML 2017).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from basketworks.llm.texts import split_words
from basketworks.tasks import Columns

# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_MAX_BAND_WIDTH = 32


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased ``width``-word shingles. A shorter text has one shingle; a blank text has none."""
    words = text.lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(width, len(words)))), strict=False)
    )


def shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's ``shingle_set`` as sorted 64-bit hashes."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]

    # Zero-pad each text so that shingles don't cross text boundaries and short texts fill one shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], width), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes += padded[shift : shift + len(window_hashes)]
        window_hashes *= _MULTIPLIERS[0]
        window_hashes ^= window_hashes >> 32
    for i, (start, stop) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + i * width
        num_shingles = max(stop - start - width + 1, min(stop - start, 1))
        text_hashes = np.sort(window_hashes[padded_start : padded_start + num_shingles])
        yield np.concatenate(
            [text_hashes[:1], text_hashes[1:][text_hashes[1:] != text_hashes[:-1]]]
        )


@lru_cache(maxsize=2)
def _densification_order(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``probe_order[bin, rank]`` and its inverse ``probe_ranks[source, bin]``. A bin probes itself first."""
    sort_keys = _mix_bits(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    np.fill_diagonal(sort_keys, 0)
    probe_order = np.argsort(sort_keys, axis=1)
    return probe_order, np.argsort(probe_order, axis=1).T.astype(np.int16, order="C")


def compute_signature(hashes: np.ndarray, bins: int) -> np.ndarray:
    """Compute the densified MinHash signature of a non-empty set of hashes in ascending order."""
    bin_ids = ((hashes >> 32) * np.uint64(bins) >> 32).astype(np.intp)
    is_bin_min = np.concatenate([[True], bin_ids[1:] != bin_ids[:-1]])
    non_empty_bins = bin_ids[is_bin_min]
    min_hashes = np.zeros(bins, np.uint64)
    min_hashes[non_empty_bins] = hashes[is_bin_min]
    probe_order, probe_ranks = _densification_order(bins)
    return min_hashes[
        probe_order[np.arange(bins), probe_ranks[non_empty_bins].min(axis=0)]
    ]


@dataclass(frozen=True)
class LshBanding:
    """LSH banding of MinHash signatures. Texts that match on a whole band share a bucket."""

    shingle_words: int
    bands: int
    band_width: int

    @classmethod
    def for_threshold(
        cls, threshold: float, shingle_words: int, false_negative_rate: float
    ) -> LshBanding:
        """Choose the widest band in which a pair at the threshold collides at least 25% of the time, and
        enough bands that such a pair shares no bucket with probability at most ``false_negative_rate``.
        """
        width = max(
            (
                width
                for width in range(1, _MAX_BAND_WIDTH + 1)
                if threshold**width >= 0.25
            ),
            default=1,
        )
        collision_prob = min(threshold**width, 0.999)
        return cls(
            shingle_words,
            math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob)),
            width,
        )

    def sketch(self, texts: pa.Array) -> Columns:
        """Return each text's shingle count, a digest of its shingle set, and its bucket in every band."""
        shingle_counts, digests = [], []
        signatures = np.zeros((len(texts), self.band_width * self.bands), np.uint64)
        for i, hashes in enumerate(shingle_hashes(texts, self.shingle_words)):
            shingle_counts.append(len(hashes))
            digests.append(hashlib.blake2b(hashes, digest_size=20).digest())
            if len(hashes):
                signatures[i] = compute_signature(hashes, signatures.shape[1])
        buckets = _mix_bits(np.arange(self.bands, dtype=np.uint64))
        for values in np.split(signatures, self.band_width, axis=1):
            buckets = _mix_bits(buckets + values)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.bands
        return (
            shingle_counts,
            digests,
            pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel()),
        )
