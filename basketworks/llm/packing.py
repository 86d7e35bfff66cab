"""Bin-pack tokenised documents into sequences without splitting any document that fits in one.

Pieces are hash-partitioned into subproblems of a few thousand, each with the corpus's length
distribution. A subproblem is solved by several ``grouping_ga`` islands in different tasks. After each
epoch, a shuffle migrates every island's best packing to the next island in its ring. The search uses
only lengths; token data is not shuffled until the placements are known.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.llm.documents import document_id, sanitize_text
from basketworks.llm.grouping_ga import Island
from basketworks.llm.texts import lengths_to_offsets, chunks
from basketworks.llm.tokenizing import ENCODING_CHUNK_BYTES, Encoder, ids_column
from basketworks.sources.scratch import materialize, materialize_observed
from basketworks.tasks import Batches, Columns, map_batches

CAPACITY = 2048

_ISLANDS_PER_TASK = 256


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings that control the search effort for a packing."""

    problem_pieces: int = 4096
    islands: int = 4
    population: int = 4
    epochs: int = 3
    children: int = 48
    """Number of offspring per island per epoch."""
    seed: int = 0


def split_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise documents into (doc_id, piece, start, length, ids), splitting only those over ``capacity``.

    All pieces except a document's first are full. A null or empty text yields one piece containing
    only the EOS token. Duplicate rows and rows with a null id each produce their own pieces.
    """

    def encode_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in chunks(batch["text"], ENCODING_CHUNK_BYTES):
                ids, doc_offsets = encoder.encode(batch["text"][chunk])
                full_pieces, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
                doc_indices = np.repeat(np.arange(len(remainders)), full_pieces + 1)
                piece_indices = (
                    np.arange(len(doc_indices))
                    - lengths_to_offsets(full_pieces + 1)[doc_indices]
                )
                lengths = np.where(
                    piece_indices == 0, remainders[doc_indices] + 1, capacity
                )
                piece_offsets = lengths_to_offsets(lengths)
                doc_ids = batch["doc_id"][chunk].take(doc_indices)
                yield doc_ids, piece_indices, piece_offsets[:-1] - doc_offsets[
                    doc_indices
                ], lengths, ids_column(ids, piece_offsets)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select(document_id(), sanitize_text()), encode_and_split, schema
    )


def _run_epoch(
    capacity: int, evolution: EvolutionConfig, epoch: int, batches: Batches
) -> Iterator[Columns]:
    """Evolve each island and emit its population, plus a copy of its best packing for the next island."""
    for batch in batches:
        for problem_id, island_id, lengths, packings in zip(
            *batch.columns, strict=True
        ):
            problem_id = problem_id.as_py()
            island_id = island_id.as_py()
            rng = np.random.default_rng([evolution.seed, problem_id, island_id, epoch])
            island = Island(lengths.values.to_numpy(), capacity, rng)
            initial_population = [
                np.frombuffer(packing, np.int32) for packing in packings.as_py()
            ]
            population = island.evolve(
                initial_population, evolution.population, evolution.children
            )
            output_packings = [*population, population[0]]
            yield (
                [problem_id] * len(output_packings),
                [island_id] * len(population) + [(island_id + 1) % evolution.islands],
                [lengths.values.to_numpy()] + [None] * len(population),
                [packing.tobytes() for packing in output_packings],
                [island.cost(packing) for packing in output_packings],
            )


def _find_best_packings(
    problems: DataFrame, n_problems: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return (problem, packing). Seeds vary only by problem, island and epoch, so retries are deterministic."""
    parallelism = problems.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_problems * evolution.islands, parallelism),
        math.ceil(n_problems * evolution.islands / _ISLANDS_PER_TASK),
    )
    island_id = F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1)))
    state = problems.select(
        "problem",
        island_id.alias("island"),
        "lengths",
        F.lit(None).cast("binary").alias("packing"),
    )
    for epoch in range(evolution.epochs):
        islands = (
            state.repartition(n_tasks, "problem", "island")
            .groupBy("problem", "island")
            .agg(
                F.first("lengths", ignorenulls=True).alias("lengths"),
                F.sort_array(F.collect_list("packing")),
            )
        )
        schema = (
            "problem long, island int, lengths array<int>, packing binary, cost double"
        )
        state = map_batches(
            islands, partial(_run_epoch, capacity, evolution, epoch), schema
        )
    return state.groupBy("problem").agg(
        F.min(F.struct("cost", "packing"))["packing"].alias("packing")
    )


def _compute_offsets(batches: Batches) -> Iterator[Columns]:
    """Yield each piece's row id, the row id of the first piece in its bin, and its token offset in the bin."""
    for batch in batches:
        for row_ids, lengths, packing in zip(*batch.columns, strict=True):
            bins = np.frombuffer(packing.as_py(), np.int32)
            order = np.argsort(bins, kind="stable")
            row_ids = row_ids.values.to_numpy()[order]
            offsets = lengths_to_offsets(lengths.values.to_numpy()[order])
            bin_starts = np.searchsorted(bins[order], bins[order])
            yield row_ids, row_ids[bin_starts], offsets[:-1] - offsets[bin_starts]


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    evolution: EvolutionConfig | None = None,
) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length``, so that each sequence is contiguous from offset 0.

    Every row is assigned once, including duplicates. The placement of equal-length pieces depends on
    their input order. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    evolution = evolution or EvolutionConfig()
    length = F.col("length")
    numbered = pieces.select(
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("serial"),
        length,
    )
    materialized, metrics = materialize_observed(
        numbered,
        partial=F.count_if(length < capacity),
        fitting=F.count_if(length.between(1, capacity)),
    )
    if metrics["fitting"] != metrics["rows"]:
        raise ValueError(f"every length must be between 1 and {capacity}")

    n_problems = max(math.ceil(metrics["partial"] / evolution.problem_pieces), 1)
    longest_first = F.sort_array(
        F.collect_list(F.struct(length.cast("int").alias("length"), "serial")),
        asc=False,
    )
    problems = materialize(
        materialized.filter(length < capacity)
        .groupBy(F.pmod(F.xxhash64("serial"), F.lit(n_problems)).alias("problem"))
        .agg(
            longest_first["serial"].alias("serials"),
            longest_first["length"].alias("lengths"),
        )
    )
    solutions = problems.join(
        _find_best_packings(problems, n_problems, capacity, evolution).hint("merge"),
        "problem",
    )
    placements = map_batches(
        solutions.select("serials", "lengths", "packing"),
        _compute_offsets,
        "serial long, sequence_id long, offset long",
    )
    partial_pieces = (
        materialized.filter(length < capacity)
        .join(placements.hint("merge"), "serial")
        .select("row", "sequence_id", "offset")
    )
    full_pieces = materialized.filter(length == capacity).select(
        "row", "serial", F.lit(0)
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return partial_pieces.union(full_pieces).select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return (sequence_id, ids, doc_ids, offsets): each sequence's tokens and document start offsets."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
