"""Score whole documents with a recurrent language model trained on the corpus itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The network
in ``gru`` predicts units. The most frequent tokens each have a dedicated unit; all others are hashed
into shared units, and split a unit's probability in proportion to their training counts plus one.
Each shared unit also reserves one pseudocount for out-of-vocabulary words. Probabilities therefore
sum to 1 over the whole vocabulary, and rare words incur their full log loss.

Every training token is counted and trained on. Counts stay in a distributed table: a bounded head
of frequent tokens is broadcast, which also removes all hot keys from the join with the tail. Model
replicas train on one shard each, and their parameters are averaged after each of a few phases
(McDonald, Hall and Mann, NAACL 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.llm.documents import document_id, sanitize_text
from basketworks.llm.gru import Gru
from basketworks.llm.texts import chunks, raw_bytes, segment_sums
from basketworks.sources.scratch import materialize
from basketworks.tasks import Batches, Columns, map_batches, iter_rows

END_TOKEN = ""

_UNIT_TYPE = np.dtype("<u2")
_CHUNK_BYTES = 1 << 22
_PENDING_COUNTS = 1 << 20
_AVERAGING_FAN_IN = 256
_REPLICA_SCHEMA = "tokens long, parameters binary"
_DOCUMENT_SCHEMA = "serial long, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    width: int = 16
    """The size of the network's hidden state and embeddings."""
    classes: int = 32
    """The network has the square of this many units, half of them dedicated to single tokens. At most 256."""
    shard_tokens: int = 1 << 20
    """Training tokens per replica. A smaller corpus is trained for up to ``max_passes`` epochs."""
    max_passes: int = 3
    max_shards: int = 1 << 15
    """A corpus that would need more shards than this gets larger ones, which replicas read in batches."""
    phases: int = 3
    """The first phase trains a single replica, which gives later replicas a shared warm start."""
    learning_rate: float = 0.02
    broadcast_words: int = 1 << 18
    """The maximum number of word counts to broadcast. This doesn't affect counts or base scores."""


def _tokenize(texts: pa.Array) -> pa.Array:
    """Split each text into tokens. The empty string after an appended space serves as the end token."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), " ", ""
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    def merge_counts(partial_counts: list[pa.Array]) -> Columns:
        words, counts = pa.concat_arrays(partial_counts).flatten()
        encoded = words.dictionary_encode()
        return encoded.dictionary, np.bincount(
            encoded.indices.to_numpy(), counts.to_numpy()
        ).astype(np.int64)

    pending = []
    for batch in batches:
        for chunk in chunks(batch["text"]):
            pending.append(_tokenize(batch["text"][chunk]).values.value_counts())
            if sum(map(len, pending)) >= _PENDING_COUNTS:
                yield merge_counts(pending)
                pending = []
    if pending:
        yield merge_counts(pending)


def _assign_shared_units(words: pa.Array, shared_units: range) -> np.ndarray:
    """Hash each word to a shared unit by its first two bytes and whether it ends a sentence."""
    data, offsets = raw_bytes(words)
    data = np.append(data, np.uint8(0))
    first, last = offsets[:-1], offsets[1:] - 1
    second_byte = np.where(first < last, data.take(first + 1, mode="clip"), 0)
    hash_key = (
        data[first]
        + 256 * second_byte.astype(np.int64)
        + 65536 * np.isin(data[last], list(b".!?"))
    )
    return (
        shared_units.start + (hash_key * 0x9E3779B1 >> 16) % len(shared_units)
    ).astype(_UNIT_TYPE)


@dataclass(frozen=True)
class _VocabularyHead:
    """The most frequent tokens with their counts and units. The end token comes first."""

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray
    shared_units: range


@dataclass(frozen=True)
class Vocabulary:
    """Token counts and unit assignments for the training corpus."""

    tokens: int
    distinct: int
    head: Broadcast
    tail: DataFrame
    """(word, count) for the tokens that aren't in the head."""
    unit_weights: np.ndarray
    """The sum of count + 1 over the tokens of each unit."""


def build_vocabulary(docs: DataFrame, config: TrainingConfig) -> Vocabulary:
    """Count all tokens in the documents and assign them to units."""
    partial_counts = map_batches(
        docs.select(sanitize_text()), _count_tokens, "word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    count_values, words_per_count = (column.to_numpy() for column in histogram.columns)
    count_cutoff = int(
        count_values[np.cumsum(words_per_count) > config.broadcast_words].max(initial=0)
    )
    in_head = ((F.col("count") > count_cutoff) & (F.octet_length("word") <= 64)) | (
        F.col("word") == END_TOKEN
    )

    frequent = (
        counts.filter(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    is_end = pc.equal(frequent["word"], END_TOKEN)
    end_count = frequent.filter(is_end)["count"].to_numpy().sum()
    frequent = frequent.filter(pc.invert(is_end))
    words = pa.concat_arrays(
        [pa.array([END_TOKEN]), *frequent["word"].cast(pa.string()).chunks]
    )
    frequencies = np.concatenate([[end_count], frequent["count"].to_numpy()])

    num_dedicated = min(len(words), config.classes**2 // 2)
    num_classes = min(
        math.isqrt(num_dedicated + int(words_per_count.sum()) // 16) + 1, config.classes
    )
    shared = range(num_dedicated, num_classes**2)
    units = np.concatenate(
        [
            np.arange(num_dedicated, dtype=_UNIT_TYPE),
            _assign_shared_units(words, shared)[num_dedicated:],
        ]
    )

    def sum_weights(batches: Batches) -> Iterator[Columns]:
        sums = np.zeros(shared.stop)
        for batch in batches:
            sums += np.bincount(
                _assign_shared_units(batch["word"], shared),
                batch["count"].to_numpy() + 1,
                shared.stop,
            )
        yield np.arange(shared.stop), sums

    tail = counts.filter(~in_head)
    weights = np.bincount(units, frequencies + 1, shared.stop)
    weights[num_dedicated:] += 1
    for unit, weight in (
        map_batches(tail, sum_weights, "unit long, weight double")
        .groupBy("unit")
        .sum("weight")
        .collect()
    ):
        weights[unit] += weight
    head = docs.sparkSession.sparkContext.broadcast(
        _VocabularyHead(words, frequencies, units, shared)
    )
    return Vocabulary(
        int(count_values @ words_per_count),
        int(words_per_count.sum()),
        head,
        tail,
        weights,
    )


def _encode_batches(shared_head: Broadcast, batches: Batches) -> Iterator[Columns]:
    head = shared_head.value
    # Append a sentinel entry for tokens outside the head, which get index -1.
    counts = np.append(head.counts, 0)
    units = np.append(head.units, 0).astype(_UNIT_TYPE)
    log_counts = np.log10(counts + 1)
    is_known = counts > 0
    for batch in batches:
        for chunk in chunks(batch["text"], _CHUNK_BYTES):
            tokens = _tokenize(batch["text"][chunk])
            offsets = tokens.offsets.to_numpy()
            head_indices = (
                pc.index_in(tokens.values, head.words)
                .fill_null(-1)
                .to_numpy()
                .astype(np.intp)
            )
            rare_positions = np.flatnonzero(head_indices < 0)
            rare_tokens = tokens.values.take(rare_positions)
            sequence = units[head_indices]
            sequence[rare_positions] = _assign_shared_units(
                rare_tokens, head.shared_units
            )
            buffers = [
                None,
                pa.py_buffer(offsets * _UNIT_TYPE.itemsize),
                pa.py_buffer(sequence),
            ]
            yield (
                *(batch[name][chunk] for name in ("serial", "doc_id", "held_out")),
                np.diff(offsets),
                segment_sums(is_known[head_indices], offsets, np.int64),
                segment_sums(log_counts[head_indices], offsets, np.float64),
                pa.Array.from_buffers(pa.binary(), len(tokens), buffers),
                pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, offsets).astype(np.int32),
                    rare_tokens,
                ),
            )


def _encode(docs: DataFrame, held_out: Column, vocabulary: Vocabulary) -> DataFrame:
    """Encode each document as a unit sequence, aggregates over its head tokens, and a list of its other tokens."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("serial"),
        document_id(),
        held_out.alias("held_out"),
        sanitize_text(),
    )
    schema = f"{_DOCUMENT_SCHEMA}, units binary, rare array<string>"
    return materialize(
        map_batches(rows, partial(_encode_batches, vocabulary.head), schema)
    )


def _unit_sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(column)
    return data.view(_UNIT_TYPE), offsets // _UNIT_TYPE.itemsize


def _train_replica(
    start: Gru, passes: int, rate: float, batches: Batches
) -> Iterator[Columns]:
    model = start.with_vector(start.vector.copy())
    num_tokens = 0
    for batch in batches:
        units, _ = _unit_sequences(batch["units"])
        model.train(units, passes, rate)
        num_tokens += len(units)
    if num_tokens:
        yield [num_tokens], [model.vector.tobytes()]


def _average_replicas(batches: Batches) -> Iterator[Columns]:
    total, weighted_sum = 0, 0.0
    for num_tokens, params in iter_rows(batches, at_once=1):
        total = total + num_tokens
        weighted_sum = weighted_sum + num_tokens * np.frombuffer(
            params, np.float32
        ).astype(float)
    if total:
        yield [total], [(weighted_sum / total).astype(np.float32).tobytes()]


def _train(encoded: DataFrame, vocabulary: Vocabulary, config: TrainingConfig) -> Gru:
    """Train with each document in one shard. Replicas are averaged by tree aggregation, so only one is collected."""
    model = Gru.untrained(vocabulary.unit_weights, config.width)
    num_shards = min(
        math.ceil(vocabulary.tokens / config.shard_tokens), config.max_shards
    )
    epochs = min(
        math.ceil(config.shard_tokens / max(vocabulary.tokens, 1)), config.max_passes
    )
    train_docs = encoded.filter("NOT held_out").select(
        "units", F.xxhash64("doc_id", "units").alias("draw")
    )
    start_shard = 0
    for phase, stop_shard in enumerate(
        np.unique(np.linspace(1, num_shards, config.phases).round())
        if num_shards
        else []
    ):
        num_replicas = int(stop_shard) - start_shard
        replica_id = (F.pmod("draw", F.lit(num_shards)) - start_shard).cast("int")
        phase_docs = train_docs.filter(
            replica_id.between(0, num_replicas - 1)
        ).repartitionById(num_replicas, replica_id)
        train = partial(
            _train_replica, model, epochs, config.learning_rate / (1 + phase)
        )
        replicas = map_batches(
            phase_docs.sortWithinPartitions("draw"), train, _REPLICA_SCHEMA
        )
        while num_replicas > 1:
            num_replicas = math.ceil(num_replicas / _AVERAGING_FAN_IN)
            replicas = map_batches(
                replicas.repartition(num_replicas), _average_replicas, _REPLICA_SCHEMA
            )
        for _, params in replicas.collect():
            model = model.with_vector(np.frombuffer(params, np.float32))
        start_shard = int(stop_shard)
    return model


def _score(encoded: DataFrame, vocabulary: Vocabulary, model: Gru) -> DataFrame:
    log_weights = np.log(vocabulary.unit_weights)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            units, offsets = _unit_sequences(batch["units"])
            log_weight_sums = [
                log_weights.take(sequence).sum()
                for sequence in np.split(units, offsets[1:-1])
            ]
            yield *batch.columns[:-1], (
                model.log_likelihoods(units, offsets) - log_weight_sums
            ) / math.log(10)

    scored = map_batches(
        encoded.drop("rare"), score_batches, f"{_DOCUMENT_SCHEMA}, log_shares double"
    )
    rare_sums = (
        encoded.select("serial", F.explode("rare").alias("word"))
        .join(vocabulary.tail, "word", "left")
        .groupBy("serial")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0))
    return scored.join(rare_sums, "serial", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens")
            * math.log10(vocabulary.tokens + vocabulary.distinct + 1)
        ).alias("base_score"),
        (log_counts + F.col("log_shares")).alias("score"),
    )


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig | None = None
) -> DataFrame:
    """Train on the rows that aren't ``held_out``, and score all rows.

    Returns doc_id, held_out, n_tokens, n_known (the tokens seen in training), train_tokens, and two
    log10 probabilities of the whole text: base_score, from a unigram model with add-one smoothing,
    and score, from the network. The network's per-token perplexity is 10 ** (-score / n_tokens).

    A null or empty text is just the end token. Duplicate rows and rows without an id are all counted
    and scored. A null ``held_out`` is treated as false. With no training data, every base score is 0
    and the scores come from the untrained network.
    """
    config = config or TrainingConfig()
    if not 2 <= config.classes <= 256 or config.phases < 2:
        raise ValueError("the model needs 2 to 256 classes and at least 2 phases")
    held_out = F.coalesce(held_out, F.lit(False))
    vocabulary = build_vocabulary(docs.filter(~held_out), config)
    encoded = _encode(docs, held_out, vocabulary)
    return _score(encoded, vocabulary, _train(encoded, vocabulary, config))
